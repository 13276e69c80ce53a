"""Document fingerprints: the word-shingle hashes that fall below a fixed fraction of all hashes.

Whether a hash below the fraction is kept depends on nothing but the hash, so fingerprints can be
merged, and a short text can be found inside a long one. Every text also keeps its smallest hashes,
or a short one might keep none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixline.llm.storage import stored

# One hash in so many is kept; more for closer estimates, fewer for smaller fingerprints.
ONE_IN = 8
# The smallest hashes that a text keeps in any case.
LEAST = 32
_KEPT_BELOW = -(2**63) + 2**64 // ONE_IN


def with_sketch(df: DataFrame, text: str, out: str, width: int = 5) -> DataFrame:
    """Add the array ``out``: the sorted distinct kept hashes of the text's ``width``-word shingles.

    Words are split at white space and lower-cased; a shorter text is one shingle. The ``LEAST`` smallest
    hashes are kept even above the fraction. Null and wordless texts get an empty array.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")
    df = df.withColumn("_words", words)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - (width - 1), F.lit(1)))
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice("_words", at, width)))
    df = df.withColumn("_hashes", F.when(F.size("_words") > 0, hashes).otherwise(F.array().cast("array<bigint>")))
    df = df.withColumn("_kept", F.array_distinct(F.filter("_hashes", lambda h: h < _KEPT_BELOW)))
    smallest = F.slice(F.sort_array(F.array_distinct("_hashes")), 1, LEAST)
    return df.withColumn(out, F.when(F.size("_kept") >= LEAST, F.sort_array("_kept")).otherwise(smallest)).drop("_words", "_hashes", "_kept")


def _known_to(sketch: str) -> Column:
    """The hash up to which a sketch holds all of its text's hashes; the greatest of all for a text with few."""
    return F.when(F.size(sketch) < LEAST, F.lit(2**63 - 1)).otherwise(F.greatest(F.try_element_at(sketch, F.lit(-1)), F.lit(_KEPT_BELOW - 1)))


def containment(a: str, b: str) -> Column:
    """The share of the smaller text's hashes that the other holds, by the hashes up to which both sketches are complete.

    1 for two empty sketches, 0 for one, and 0 if a text has no hash in that range.
    """
    end = F.least(_known_to(a), _known_to(b))
    sizes = [F.size(F.filter(sketch, lambda h: h <= end)) for sketch in (a, b)]
    smaller = F.least(*sizes)
    shared = F.size(F.filter(F.array_intersect(a, b), lambda h: h <= end))
    return F.when(smaller > 0, shared / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(sketch: str) -> Column:
    """A sketch as a string: twelve hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(F.shiftrightunsigned(h, 16)), 12, "0")), "")


def with_next(docs: DataFrame, columns: list[str], derived: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Add ``next_<column>`` of the next document in descending order of ``doc_id``, after the last the first.

    ``derived`` adds columns that are costly to compute; it sees each row about once. Ids are cut into ranges of about equal numbers of rows, so no task sorts the whole table; the
    first row of each range is the next one of the range before it. Equal ids follow each other by
    text, rows without an id come last.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or []
    cuts = F.split(F.lit(",".join(map(str, sorted(set(cuts))))), ",").cast("array<bigint>") if cuts else F.array().cast("array<bigint>")
    # Higher ids are in lower ranges; rows without an id are in a range of their own.
    within = F.size(cuts) - F.size(F.filter(cuts, lambda c: c <= F.col("doc_id")))
    docs = docs.withColumn("_range", F.when(F.col("doc_id").isNull(), F.size(cuts) + 1).otherwise(within))
    order = [F.desc_nulls_last("doc_id"), "text"]
    rows = Window.partitionBy("_range").orderBy(*order)
    record = F.struct(*columns)
    followed = derived(docs).withColumn("_next", F.lead(record).over(rows))
    # The first row of each range: its id first, then the row itself.
    tops = docs.groupBy(F.col("_range").alias("_at")).agg(F.max("doc_id").alias("_top"))
    first = docs.join(F.broadcast(tops), (F.col("_range") == F.col("_at")) & F.col("doc_id").eqNullSafe(F.col("_top")))
    first = derived(stored(first.select("_at", "doc_id", "text"), "tops"))
    first = first.select("_at", F.col("text").alias("_text"), record.alias("_first"))
    first = stored(first.groupBy("_at").agg(F.min_by("_first", F.struct(F.col("_text").isNotNull(), "_text")).alias("_first")), "ranges")
    at = sorted(r["_at"] for r in first.select("_at").collect())
    if not at:
        return derived(docs).select("*", *(F.col(c).alias(f"next_{c}") for c in columns)).drop("_range")
    before = spark.createDataFrame([(a, b) for a, b in zip(at, at[1:] + at[:1])], "_range int, _at int")
    ends = before.join(first, "_at").select("_range", "_first")
    chosen = F.coalesce("_next", "_first")
    joined = followed.join(ends, "_range", "left").withColumn("_chosen", chosen)
    return joined.select(*(c for c in followed.columns if c not in ("_range", "_next")), *(F.col("_chosen")[c].alias(f"next_{c}") for c in columns))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How a fingerprint follows an edit: each document's own, and that of the text with another ending.

    The last third of each text (``floor(n_chars / 3)`` code points) gives way to as many from the
    start of the next document in descending order of ``doc_id``. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``; the last two tell how
    near the fingerprint is to the edited text's and to the next document's, from 0 to 1. Null texts
    count as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs, ["text", "sketch"], lambda df: with_sketch(df, "text", "sketch"))
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    docs = docs.withColumn("n_chars", size.cast("long")).withColumn("edited", edited).drop("text", "next_text")
    docs = with_sketch(docs, "edited", "edited_sketch")
    return docs.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text("sketch").alias("fingerprint"), as_text("edited_sketch").alias("edited_fingerprint"),
        containment("sketch", "edited_sketch").alias("near_edited"), containment("sketch", "next_sketch").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(spark.read.parquet(f"{tables}/documents.parquet"))
