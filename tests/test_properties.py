"""Property checks with generated rows: results do not depend on how rows are chunked or
partitioned, counts add up to totals, shares add up to 100, upserts are idempotent, and the
line, key-pattern and range rules agree with direct Python readings of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helixline.operators import distribution as dist
from helixline.operators.keyed import counter_totals, rank_slice

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up counter rows: few keys so that one key often holds most rows; distinct seq per key.
counter_rows = st.lists(
    st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(-10**6, 10**6), st.integers(-10**12, 10**12)),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]),
)


@SETTINGS
@given(rows=counter_rows, chunks=st.integers(1, 9), parts=st.integers(1, 5))
def test_running_totals_ignore_chunking(spark, rows, chunks, parts):
    df = spark.createDataFrame(rows, "key string, seq bigint, delta bigint").repartition(parts)
    got = {(r["key"], r["seq"]): r["value"] for r in counter_totals(df, chunks).collect()}
    want, totals = {}, {}
    for key, seq, delta in sorted(rows, key=lambda r: (r[0], r[1])):
        totals[key] = totals.get(key, 0) + delta
        want[(key, seq)] = totals[key]
    assert got == want


member_rows = st.lists(
    st.tuples(st.sampled_from(["hot", "x"]), st.text("abc", min_size=1, max_size=3), st.sampled_from([-1.5, 0.0, 2.0, 2.0, 7.25])),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]),
)


@SETTINGS
@given(rows=member_rows, start=st.integers(-6, 4), end=st.integers(-6, 4), chunks=st.integers(1, 6))
def test_rank_slice_matches_sorted_lists(spark, rows, start, end, chunks):
    df = spark.createDataFrame(rows, "key string, member string, score double")
    got = sorted((r["key"], r["member"], r["rank"]) for r in rank_slice(df, start, end, chunks).collect())
    want = []
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        n = len(ordered)
        lo = max(start if start >= 0 else n + start, 0)
        hi = min(end if end >= 0 else n + end, n - 1)
        want += [(key, m, i) for i, (_, m, _) in enumerate(ordered) if lo <= i <= hi]
    assert got == sorted(want)


item_rows = st.lists(
    st.tuples(st.sampled_from(["i1", "i2", "i3"]), st.sampled_from(["n", "N", "n "]), st.sampled_from(["low", "high", ",x"])),
    min_size=1, max_size=50,
)


@SETTINGS
@given(rows=item_rows, parts=st.integers(1, 6))
def test_distribution_adds_up(spark, rows, parts):
    items = spark.createDataFrame(rows, "item_id string, name string, result string").repartition(parts)
    shares = dist.result_distribution(items).collect()
    per_item = {}
    for r in shares:
        per_item.setdefault(r["item_id"], []).append(r)
    for item_id, group in per_item.items():
        occurrences = [x for x in rows if x[0] == item_id]
        assert sum(r["count"] for r in group) == group[0]["total"] == len(occurrences)
        assert abs(sum(r["ratio"] for r in group) - 100) < 1e-9
        assert {r["name"] for r in group} == {max(x[1] for x in occurrences)}


history_rows = st.lists(
    st.tuples(st.sampled_from(["hot", "k"]), st.integers(0, 500), st.sampled_from(["a", "b", "c"])),
    min_size=1, max_size=50, unique_by=lambda r: (r[0], r[1]),
)


@SETTINGS
@given(rows=history_rows, width=st.integers(1, 200))
def test_chunked_previous_equals_lag(spark, rows, width):
    from helixline.operators.ordered import chunked_previous

    df = spark.createDataFrame(rows, "key string, t bigint, v string")
    got = {(r["key"], r["t"]): r["prev"] for r in chunked_previous(
        df, ["key"], F.col("t"), "v", F.floor(F.col("t") / width), "prev").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        prev = None
        for _, t, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            want[(key, t)] = prev
            prev = v
    assert got == want


batches = st.lists(
    st.lists(st.tuples(st.sampled_from(["k1", "k2", "hot"]), st.integers(0, 5), st.sampled_from(["a", "b", "c"])),
             min_size=1, max_size=8, unique_by=lambda r: r[0]),
    min_size=1, max_size=4,
)


@SETTINGS
@given(batches=batches, replays=st.lists(st.integers(0, 3), max_size=3))
def test_upserts_are_idempotent_and_newest_wins(spark, tmp_path_factory, batches, replays):
    from helixline.sinks.versioned import read_current, upsert

    path = str(tmp_path_factory.mktemp("versioned"))
    schema = "key string, version bigint, value string"
    frames = [spark.createDataFrame(b, schema) for b in batches]
    for i, df in enumerate(frames):
        upsert(df, path, batch_id=i, version="version")
    for i in replays:
        if i < len(frames):
            upsert(frames[i], path, batch_id=i, version="version")
    got = {r["key"]: r["value"] for r in read_current(spark, path, ["key"]).collect()}
    want = {}
    for b in batches:
        for key, version, value in b:
            if key not in want or (version, value) > want[key]:
                want[key] = (version, value)
    assert got == {k: v for k, (_, v) in want.items()}


@SETTINGS
@given(
    ids=st.lists(st.one_of(st.none(), st.integers(-50, 50), st.just(7)), min_size=1, max_size=40),
    lower=st.integers(-60, 60), width=st.integers(0, 80), parts=st.integers(1, 9),
)
def test_range_reads_return_every_row_once(spark, ids, lower, width, parts):
    from helixline.sources.jdbc import range_predicates, read_ranges

    # Made-up ids: nulls, values outside the bounds and one heavily repeated value.
    rows = [(i, v) for i, v in enumerate(ids)]
    table = spark.createDataFrame(rows, "row bigint, id bigint")
    chosen = " + ".join(f"int(coalesce({p}, false))" for p in range_predicates("id", lower, lower + width, parts))
    assert [r["n"] for r in table.selectExpr(f"{chosen} AS n").collect()] == [1] * len(ids)
    assert sorted(r["row"] for r in read_ranges(table, "id", parts).collect()) == list(range(len(ids)))


# Made-up status lines: short keys, empty fields, trailing tabs and extra fields.
bulk_lines = st.lists(
    st.lists(st.sampled_from(["", "k1", "k2", "old", "new", "中"]), min_size=0, max_size=5).map(
        lambda parts: "\t".join(parts)
    ),
    min_size=1, max_size=25,
)


@SETTINGS
@given(lines=bulk_lines)
def test_bulk_cells_follow_the_line_rules(spark, lines):
    from helixline.operators.cells import before_after_cells, before_after_lines

    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    got = {(r["rowkey"], r["qualifier"]): r["value"] for r in before_after_cells(before_after_lines(df), 1).collect()}
    want = {}
    for line in lines:
        fields = line.rstrip("\t").split("\t") if line.rstrip("\t") else []
        if len(fields) < 3 or fields[0] == "":
            continue
        for qualifier, value in (("before", fields[1]), ("after", fields[2])):
            key = (fields[0], qualifier)
            want[key] = max(want.get(key, value), value)
    assert got == want


# Made-up person lines: numbers with signs, padding, overflow and words; missing fields.
person_fields = st.sampled_from(["1", "+2", "-3", " 4", "5 ", "2147483647", "2147483648", "-2147483648", "x", "", "Ann", "٣"])
person_lines = st.lists(st.lists(person_fields, min_size=0, max_size=4).map(lambda f: ",".join(f)), min_size=1, max_size=20)


def _strict(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -2**31 <= value < 2**31 else None


@SETTINGS
@given(lines=person_lines)
def test_person_lines_type_strictly(spark, lines):
    from helixline.sources.delimited import read_delimited

    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    typed, rejects = read_delimited(df, [("id", "int"), ("name", "string"), ("age", "int")])
    want_typed, want_rejects = [], {}
    for line_id, line in enumerate(lines):
        fields = line.rstrip(",").split(",") if line.rstrip(",") else []
        if len(fields) < 3:
            want_rejects[line_id] = "too_few_fields"
        elif _strict(fields[0]) is None:
            want_rejects[line_id] = "bad_id"
        elif _strict(fields[2]) is None:
            want_rejects[line_id] = "bad_age"
        else:
            want_typed.append((_strict(fields[0]), fields[1], _strict(fields[2])))
    assert sorted(tuple(r) for r in typed.collect()) == sorted(want_typed)
    assert {r["line_id"]: r["reason"] for r in rejects.collect()} == want_rejects


def _glob_match(pattern: str, text: str) -> bool:
    """Direct glob matcher: * any run, ? one character, [..] classes with ranges and ^, \\ escapes."""
    if not pattern:
        return not text
    head = pattern[0]
    if head == "*":
        return any(_glob_match(pattern[1:], text[i:]) for i in range(len(text) + 1))
    if head == "\\" and len(pattern) > 1:
        return bool(text) and text[0] == pattern[1] and _glob_match(pattern[2:], text[1:])
    if head == "[":
        end = pattern.find("]", 2 if pattern[1:2] == "^" else 1)
        if end > 0:
            body, negate = pattern[1:end], pattern[1:2] == "^"
            if negate:
                body = body[1:]
            if body:
                if not text:
                    return False
                ok = any(
                    (body[i + 1:i + 2] == "-" and i + 2 < len(body) and body[i] <= text[0] <= body[i + 2]) or body[i] == text[0]
                    for i in range(len(body))
                )
                return (ok != negate) and _glob_match(pattern[end + 1:], text[1:])
    if head == "?":
        return bool(text) and _glob_match(pattern[1:], text[1:])
    return bool(text) and text[0] == head and _glob_match(pattern[1:], text[1:])


glob_patterns = st.lists(st.sampled_from(["a", "b", ":", "*", "?", "[ab]", "[^a]", "[a-c]", "\\*"]), max_size=5).map("".join)
glob_keys = st.lists(st.text("abc:*", max_size=6), min_size=1, max_size=12)


@SETTINGS
@given(pattern=glob_patterns, keys=glob_keys)
def test_key_patterns_match_like_globs(spark, pattern, keys):
    from helixline.operators.keyed import match_keys

    entries = spark.createDataFrame([(k,) for k in keys], "key string")
    got = sorted(r["key"] for r in match_keys(entries, pattern).collect())
    assert got == sorted({k for k in keys if _glob_match(pattern, k)})


# Made-up log lines: a few barcodes and items, empty fields, carriage returns, trailing tabs.
log_fields = st.sampled_from(["B1", "b1", "", "m1", "x", "\r", "中"])
log_lines = st.lists(
    st.tuples(st.sampled_from([7, 8, 9, 13, 3]), st.lists(log_fields, min_size=13, max_size=13), st.integers(0, 2)).map(
        lambda t: "\t".join(t[1][: t[0]]) + "\t" * t[2]
    ),
    min_size=1, max_size=25,
)


@SETTINGS
@given(lines=log_lines)
def test_log_documents_follow_the_layouts(spark, lines):
    import json

    from helixline.operators import logs as L

    layouts = {13: ("item_count", 0, None), 8: ("remove", 1, 4), 9: ("inherit", 1, 3)}
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    got = {r["uniq_id"]: (r["type"], r["barcode"], r["item_id"], json.loads(r["content"]), r["line_id"])
           for r in L.latest_documents(L.documents(L.classify(df)), "line_id").collect()}
    want = {}
    for line_id, line in enumerate(lines):
        stripped = line.rstrip("\t")
        fields = stripped.split("\t") if stripped else []
        if len(fields) not in layouts:
            continue
        kind, b, i = layouts[len(fields)]
        item = fields[i] if i is not None else None
        want[fields[b] + kind + (item or "")] = (kind, fields[b], item, fields, line_id)
    assert got == want


# Made-up removal lines: barcodes with '&', empty and lower-case values, repeated items.
removal_fields = st.sampled_from(["KT1", "kt1", "A&B", "", "Aspirin", "Earwax", " x"])
removal_lines = st.lists(
    st.tuples(st.integers(5, 13), st.lists(removal_fields, min_size=13, max_size=13), st.integers(0, 2)).map(
        lambda t: "\t".join(t[1][: t[0]]) + "\t" * t[2]
    ),
    min_size=1, max_size=25,
)


@SETTINGS
@given(lines=removal_lines)
def test_removal_summaries_follow_the_pair_rule(spark, lines):
    from helixline.operators import logs as L

    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    got = {r["barcode"]: (r["count"], r["items"]) for r in L.removal_summaries(L.removal_pairs(df)).collect()}
    want = {}
    for line in lines:
        stripped = line.rstrip("\t")
        fields = stripped.split("\t") if stripped else []
        if len(fields) >= 7:
            want.setdefault(fields[1], set()).add(fields[5])
    assert got == {b: (len(items), sorted(items)) for b, items in want.items()}
