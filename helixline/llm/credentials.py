"""Secrets in texts: known forms of credentials, and random strings told by a character model."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind, pattern, the group that must be long enough, and its least length; in the order in which
# spans that start together are listed. A match that is too short is dropped after the search,
# so it still hides what it covers. Only texts in which the last pattern occurs are searched.
FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, "[:=]"),
    ("access", r"AKIA[A-Z0-9]+", 0, 16, "AKIA"),
    ("hex", r"[0-9a-f]{32,}", 0, 32, "[0-9a-f]{32}"),
]
# Strings that the character model judges: runs of these characters with both letters and digits.
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# Its hyphens stand at fixed places and say nothing about the rest, so the model doesn't see them.
UUID = "(?i)([0-9a-f]{8})-([0-9a-f]{4})-([0-9a-f]{4})-([0-9a-f]{4})-([0-9a-f]{12})"
SPANS = "array<struct<start:int,end:int,value:string>>"
BLOCK = 200  # items of an array whose results are gathered together
SAMPLE_ROWS = 2000  # different texts whose words teach the model what ordinary strings look like
SMOOTHING = 10  # pairs of characters that the overall frequencies count for
LEAST_RATIO = 0.5  # mean log-likelihood ratio for each pair of characters from which a run is a secret


def running(items: Column, state: Column, advance: Callable, give: Callable, given: str) -> Column:
    """What ``give(state, item)`` says of each item of an array, ``advance(state, item)`` being the next item's state.

    ``given`` is the type of the array of results. Spark copies an array to append to it; so results are gathered in blocks, and an array
    of many thousand items takes little more time for each than a short one.
    """
    def in_block(done: Column, x: Column) -> Column:
        return F.struct(advance(done["state"], x).alias("state"), F.array_append(done["out"], give(done["state"], x)).alias("out"))

    def over_blocks(all_items: Column) -> Column:
        def add(done: Column, block: Column) -> Column:
            start = F.struct(done["state"].alias("state"), F.array().cast(given).alias("out"))
            own = F.aggregate(F.slice(all_items, block * BLOCK + 1, BLOCK), start, in_block)
            return _bound(own, lambda o: F.struct(o["state"].alias("state"), F.array_append(done["out"], o["out"]).alias("out")))

        blocks = F.sequence(F.lit(0), F.floor(F.size(all_items) / BLOCK).cast("int"))
        start = F.struct(state.alias("state"), F.array().cast(f"array<{given}>").alias("out"))
        return F.flatten(F.aggregate(blocks, start, add, lambda done: done["out"]))

    return _bound(items, over_blocks)


def _bound(value: Column, use: Callable) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: str, pattern: str, group: int = 0, least: int = 1, hint: str = "") -> Column:
    """``array<struct<start, end, value>>`` of a pattern's matches, in code points, end exclusive.

    The pieces between matches and the matches themselves alternate, which gives the positions.
    A text without a match of ``hint`` has no match of the pattern.
    """
    between = F.split(F.col(text), pattern, -1)
    whole = F.regexp_extract_all(F.col(text), F.lit(f"({pattern})"), F.lit(1))
    held = F.regexp_extract_all(F.col(text), F.lit(f"({pattern})"), F.lit(group + 1)) if group else whole
    parts = F.arrays_zip(between.alias("gap"), whole.alias("whole"), held.alias("held"))

    def end(at: Column, x: Column) -> Column:
        return at + F.length(x["gap"]) + F.coalesce(F.length(x["whole"]), F.lit(0))

    def span(at: Column, x: Column) -> Column:
        return F.when(F.length(x["held"]) >= least, F.struct((at + F.length(x["gap"])).alias("start"), end(at, x).alias("end"), x["held"].alias("value")))

    spans = F.array_compact(running(parts, F.lit(0), end, span, SPANS))
    return F.when(F.col(text).rlike(hint or pattern) & F.col(text).rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def character_model(docs: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of ASCII characters: random strings against ordinary ones.

    Both are first-order Markov models, smoothed by how frequent each second character is. Ordinary strings are what the
    words of ``SAMPLE_ROWS`` different texts give as paths, file names, dated and numbered identifiers; random ones
    are as many digests in hexadecimal, base 64 and its capitals.
    """
    hashed = docs.where("text is not null").select("text", F.xxhash64("text").alias("hash"))
    picked = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_ROWS)
    sample = hashed.join(F.broadcast(picked), "hash").dropDuplicates(["hash"])
    words = sample.select(F.filter(F.split("text", "[^A-Za-z]+"), lambda w: F.length(w) >= 2).alias("words"))
    plain = words.select(F.posexplode(F.arrays_zip("words", F.slice("words", 2, 1 << 30).alias("next"))).alias("at", "w")).select(
        _ordinary(F.lower("w.words"), F.lower(F.coalesce("w.next", "w.words")), F.xxhash64("w", "at")).alias("s"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    drawn = docs.sparkSession.range(5 * SAMPLE_ROWS).select(F.explode(F.array(
        digest, F.base64(F.unhex(digest)), F.upper(F.substring(F.translate(F.base64(F.unhex(digest)), "+/=", ""), 1, 20)),
    )).alias("s"))
    labelled = plain.select("s", F.lit(0).alias("random")).union(drawn.select("s", F.lit(1)))
    pairs = labelled.select("random", F.explode(_pairs("s")).alias("pair"))
    counts = {(r.random, r.pair): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    alphabet = [i for i in range(128) if chr(i).isalnum() or chr(i) in "+/_=-"]
    out = [0.0] * (128 * 128)
    for label, sign in ((0, -1), (1, 1)):
        ends = {b: sum(counts.get((label, a * 128 + b), 0) for a in alphabet) + 1 for b in alphabet}
        total = sum(ends.values())
        for a in alphabet:
            row = sum(counts.get((label, a * 128 + b), 0) for b in alphabet)
            for b in alphabet:
                share = (counts.get((label, a * 128 + b), 0) + SMOOTHING * ends[b] / total) / (row + SMOOTHING)
                out[a * 128 + b] += sign * log(share)
    return out


def _ordinary(a: Column, b: Column, number: Column) -> Column:
    """Two words as part of a path, file name or identifier with a date or number; ``number`` picks which."""
    def date(form: str) -> Column:
        return F.date_format(F.date_add(F.lit("1995-01-01").cast("date"), F.pmod(F.shiftright(number, 8), F.lit(15000)).cast("int")), form)

    def digits(most: int) -> Column:
        return F.substring(F.abs(F.shiftright(number, 8)).cast("string"), 2, most)

    forms = [
        ("%s/%s-%s/", date("yyyy/MM/dd"), a, b), ("%s/%s/%s/", a, b, date("yyyy/MM")), ("%s-%s-%s/", date("yyyy-MM-dd"), a, b), ("%s_%s_%s", a, b, date("yyyyMMdd")),
        ("%s/%s-%s", a, b, digits(8)), ("%s-%s-%s-", a, digits(1), digits(2)), ("%s_%s_%s", a, b, digits(1)), ("%s%s/%s", a, digits(2), b), ("%s=%s/%s=", a, digits(5), b),
        ("%s%s%s", F.initcap(a), F.initcap(b), digits(1)), ("%s_%s_%s", F.upper(a), F.upper(b), digits(3)), ("%s_%s_%s", F.upper(F.substring(a, 1, 3)), date("yyyyMMdd"), digits(6)),
    ]
    which = F.pmod(number, F.lit(len(forms)))
    return F.coalesce(*(F.when(which == at, F.format_string(form, *parts)) for at, (form, *parts) in enumerate(forms)))


def _pairs(text: str | Column) -> Column:
    """Codes of all neighbouring ASCII characters of a string."""
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c))
    return F.transform(F.arrays_zip(codes.alias("a"), F.slice(codes, 2, 1 << 30).alias("b")),
                       lambda p: F.when((p.a < 128) & (p.b < 128), p.a * 128 + p.b)).cast("array<int>")


def _listed(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda m: F.struct(
        m.start.alias("start"), F.lit(rank).alias("rank"), m.end.alias("end"), F.lit(kind).alias("kind")))


def _apart(runs: str, forms: str) -> Column:
    """The runs that no form overlaps. Runs don't overlap each other.

    Walking through the starts of forms and the ends of runs in order, a run is free if no form begun so far ends after the run's start.
    """
    events = F.sort_array(F.concat(
        F.transform(forms, lambda f: F.struct(f.start.alias("at"), F.lit(True).alias("form"), f.start.alias("start"), f.end.alias("end"), F.lit("").alias("value"))),
        F.transform(runs, lambda m: F.struct(m.end.alias("at"), F.lit(False).alias("form"), m.start.alias("start"), m.end.alias("end"), m.value.alias("value")))))
    free = running(
        events, F.lit(0), lambda furthest, x: F.when(x["form"], F.greatest(furthest, x["end"])).otherwise(furthest),
        lambda furthest, x: F.when(~x["form"] & (furthest <= x["start"]), F.struct(x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"))), SPANS)
    return F.when((F.size(runs) > 0) & (F.size(forms) > 0), F.array_compact(free)).otherwise(F.col(runs))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: ``array<struct<start, rank, end, kind>>`` in order of position.

    ``rank`` is the place of the kind in ``FORMS``; ``random`` comes after them and never overlaps
    their spans. Null and empty texts have no secrets.
    """
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in character_model(docs))), ",").cast("array<double>")
    listed = [_listed(matches("text", pattern, group, least, hint), rank, kind) for rank, (kind, pattern, group, least, hint) in enumerate(FORMS)]
    docs = docs.withColumn("_forms", reduce(F.concat, listed)).withColumn("_runs", F.filter(
        matches("text", RUN, hint="[0-9]"), lambda m: m.value.rlike("[0-9]") & m.value.rlike("[A-Za-z]")))

    def likely_random(m: Column) -> Column:
        pairs = F.filter(_pairs(F.regexp_replace(m.value, UUID, "$1$2$3$4$5")), lambda p: p.isNotNull())
        return F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.get(ratios, p)) >= LEAST_RATIO * F.size(pairs)

    free = F.filter(_apart("_runs", "_forms"), likely_random)
    more = _listed(free, len(FORMS), "random")
    return docs.withColumn("secrets", F.coalesce(F.array_sort(F.concat("_forms", more)), F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))).drop("_forms", "_runs")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, matches of each known form, a digest of their spans, and all spans.

    A span is written ``kind:start:end``; spans are joined by commas in order of position.
    """
    found = find_secrets(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    known = F.filter("secrets", lambda s: s["rank"] < len(FORMS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in FORMS]
    return found.select("doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(spark.read.parquet(f"{tables}/documents.parquet"))
