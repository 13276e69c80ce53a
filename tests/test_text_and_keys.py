"""Column helpers, SQL function, decoding, JSON round trip and estimates on built inputs."""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helixline.functions import count_fields, glob_to_regex, non_blank, split_fields, strict_int, utf16_length
from helixline.operators.ordered import CHUNK, chunked_positions, chunked_running_sum, ordered_chunks
from helixline.plans import keyed, logs, relational, reports
from tests.compare import duckdb_rows


def test_split_fields_drops_trailing_separators(spark):
    rows = [("a\tb\t\t",), ("",), ("\t\t",), ("a\t\tb",), ("a\tb\r",), ("x\t\n",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(split_fields("v")).collect()]
    assert got == [["a", "b"], [], [], ["a", "", "b"], ["a", "b\r"], ["x", "\n"]]


def test_count_fields_matches_split(spark):
    rows = [("a\tb\t\t",), ("",), ("\t\t",), ("a\t\tb",), ("a\tb\r",), ("x\t\n",), ("\tlead",), (" ",), ("中\t文\t",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    for sep in ("\t", ","):
        got = df.select(count_fields("v", sep).alias("n"), F.size(split_fields("v", sep)).alias("m")).collect()
        assert all(r["n"] == r["m"] or (r["n"] is None and r["m"] in (None, -1)) for r in got), sep


def test_non_blank(spark):
    # Tabs, ideographic spaces and line breaks are all white space; null is blank.
    rows = [(None,), ("",), (" \t　",), ("\n",), (" a ",), ("中",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(non_blank("v")).collect()]
    assert got == [False, False, False, False, True, True]


def test_strict_int(spark):
    rows = [("12",), ("+7",), ("-3",), (" 4",), ("4 ",), ("2147483648",), ("-2147483648",), ("1e3",), ("",), ("٣",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(strict_int("v")).collect()]
    assert got == [12, 7, -3, None, None, None, -2147483648, None, None, None]


def test_utf16_length(spark):
    rows = [("abc",), ("",), ("a😀中",), ("é",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(utf16_length("v")).collect()]
    assert got == [3, 0, 4, 2, None]


@pytest.mark.parametrize(
    "pattern,yes,no",
    [
        ("report:hash:KT0?00000*", ["report:hash:KT0100000", "report:hash:KT0900000123"], ["report:hash:KT0100001", "Report:hash:KT0100000", "report:hash:KT010000"]),
        ("a[bc]d", ["abd", "acd"], ["aed", "abcd"]),
        ("a[^b]d", ["acd"], ["abd"]),
        ("a[a-c]*", ["ab", "acxyz"], ["ad"]),
        (r"a\*b", ["a*b"], ["axb"]),
        ("k.?", ["k.x"], ["kxx", "k."]),
    ],
)
def test_glob_to_regex(pattern, yes, no):
    # Java and Python agree on these regex features.
    rx = glob_to_regex(pattern).replace("\\A", "^").replace("\\z", "$")
    assert all(re.match(rx, s) for s in yes)
    assert not any(re.match(rx, s) for s in no)


def test_chunked_running_sum_and_positions_match_plain_windows(spark):
    # A hot key spread over many chunks, a key in one chunk, and negative orderings.
    rows = [("hot", i, (i * 7) % 11 - 5) for i in range(200)] + [("cold", i, i) for i in range(5)] + [("neg", -i, 1) for i in range(30)]
    df = spark.createDataFrame(rows, "key string, seq bigint, delta bigint")
    got = chunked_running_sum(df, ["key"], [F.col("seq")], F.col("delta"), F.floor(F.col("seq") / 8), "value")
    expect = {}
    for key in {r[0] for r in rows}:
        total = 0
        for _, seq, delta in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            total += delta
            expect[(key, seq)] = total
    assert {(r["key"], r["seq"]): r["value"] for r in got.collect()} == expect
    pos = chunked_positions(df, ["key"], [F.col("seq").desc()], -F.floor(F.col("seq") / 8))
    for key in {r[0] for r in rows}:
        seqs = sorted((r[1] for r in rows if r[0] == key), reverse=True)
        got_pos = {r["seq"]: r["position"] for r in pos.where(F.col("key") == key).collect()}
        assert got_pos == {s: i for i, s in enumerate(seqs)}


def test_word_lengths_count_utf16_units(spark, sf001):
    texts = pq.read_table(f"{sf001}/documents.parquet", columns=["text"]).column("text").to_pylist()
    words = {w for t in texts if t is not None for w in t.split(" ") if w}
    got = {r["word"]: r["length"] for r in relational.word_length_udf(spark, sf001).collect()}
    assert got == {w: len(w.encode("utf-16-le")) // 2 for w in words}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoded_bodies(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    events = pq.read_table(f"{tables}/flume_events.parquet", columns=["seq", "body"]).to_pylist()
    got = {r["seq"]: (r["line"], r["malformed"]) for r in logs.decoded_event_bodies(spark, tables).collect()}
    assert len(got) == len(events)
    for e in events:
        line, malformed = got[e["seq"]]
        try:
            assert (line, malformed) == (bytes(e["body"]).decode("utf-8"), False)
        except UnicodeDecodeError:
            assert malformed and "�" in line
            # Outside the malformed runs the text is kept as is.
            assert line.replace("�", "") == bytes(e["body"]).decode("utf-8", errors="ignore")


def test_distribution_json_parses_back(spark, sf001):
    nested = {r["item_id"]: r for r in reports.nested_distribution(spark, sf001).collect()}
    by_name = {}
    for item_id, r in nested.items():
        if r["name"] not in by_name or item_id > by_name[r["name"]]:
            by_name[r["name"]] = item_id
    published = {r["key"]: json.loads(r["value"]) for r in reports.distribution_json(spark, sf001).collect()}
    assert set(published) == set(by_name)
    for name, record in published.items():
        source = nested[by_name[name]]
        assert record["id"] == source["item_id"] and record["retioCount"] == source["total"]
        assert [(x["result"], x["count"]) for x in record["resultRetios"]] == [(x["result"], x["count"]) for x in source["results"]]
        assert abs(sum(x["ratio"] for x in record["resultRetios"]) - 100) < 1e-9


@pytest.mark.parametrize(
    "job,sql",
    [
        (reports.approx_item_barcodes, reports.EXACT_ITEM_BARCODES_SQL),
        (logs.approx_removed_item_barcodes, logs.EXACT_REMOVED_ITEM_BARCODES_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_estimates_within_bounds(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    exact = dict(duckdb_rows(tables, sql))
    got = {r[0]: r[1] for r in job(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_backfill_rerun_adds_nothing(spark, sf0001):
    first = {tuple(r[:5]) for r in logs.report_log_backfill(spark, sf0001).collect()}
    second = logs.report_log_backfill(spark, sf0001).collect()
    assert len(second) == len(first) and {tuple(r[:5]) for r in second} == first


def test_published_json_decodes_back(spark, sf001):
    """Round trip: records published by the distribution decode to the same typed rows."""
    from helixline.operators.keyed import decode_distribution_json

    published = reports.distribution_json(spark, sf001)
    entries = published.select(F.concat(F.lit("report:json:"), "key").alias("key"), "value")
    decoded = {r["name"]: r for r in decode_distribution_json(entries).collect()}
    nested = {r["item_id"]: r for r in reports.nested_distribution(spark, sf001).collect()}
    assert decoded and all(r["valid"] for r in decoded.values())
    for name, r in decoded.items():
        source = nested[r["item_id"]]
        assert source["name"] == name and r["retio_count"] == source["total"]
        assert [(x["result"], x["count"]) for x in r["result_ratios"]] == [(x["result"], x["count"]) for x in source["results"]]


def test_freshly_published_records_are_current(spark, sf001):
    from helixline.plans.keyed import distribution_drift

    published = reports.distribution_json(spark, sf001)
    entries = published.select(
        F.concat(F.lit("report:json:"), "key").alias("key"), F.lit(None).cast("string").alias("field"), "value"
    )
    statuses = {r["status"] for r in distribution_drift(entries, spark.read.parquet(f"{sf001}/reports.parquet")).collect()}
    assert statuses == {"current"}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_kit_turnaround_counts_and_percentiles(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    hours = {}
    for product, h in duckdb_rows(tables, logs.KIT_TURNAROUND_HOURS_SQL):
        hours.setdefault(product, []).append(h)
    got = {r["product_id"]: r for r in logs.kit_turnaround(spark, tables).collect()}
    assert set(got) == set(hours)
    for product, values in hours.items():
        row, n = got[product], len(values)
        assert row["kits"] == n and row["reported_before_logs"] == sum(h < 0 for h in values)
        for p, v in ((0.5, row["median_hours"]), (0.9, row["p90_hours"])):
            # The returned value is an input value whose rank is within 1/accuracy of p.
            at_most = sum(h <= v + 1e-9 for h in values) / n
            below = sum(h < v - 1e-9 for h in values) / n
            assert at_most >= p - 1e-4 and below <= p + 1e-4


def test_chunks_stay_small_with_an_outlier_and_a_shared_score(spark):
    score = F.when(F.col("id") == 0, 1e9).when(F.col("id") % 4 == 0, F.col("id") / 100).otherwise(7.0)
    members = spark.range(8000).select(F.lit("k").alias("key"), score.alias("score"), F.col("id").cast("string").alias("member"))
    sizes = [r["count"] for r in ordered_chunks(members, ["key", "score", "member"], 8).groupBy(CHUNK).count().collect()]
    assert sum(sizes) == 8000 and max(sizes) < 2000
