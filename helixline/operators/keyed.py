"""Keyed-table operations over whole tables: cache lookups and deletes, expiry, key patterns,
counters and sorted sets. Each works on every key at once, as joins, filters and aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixline.functions.glob import glob_to_regex
from helixline.operators.ordered import CHUNK, chunked_positions, chunked_running_sum, ordered_chunks
from helixline.schemas import DISTRIBUTION_JSON_DDL



def alive(entries: DataFrame, as_of) -> DataFrame:
    """Entries not expired at ``as_of``: no expiry, or an expiry strictly later."""
    t = F.lit(as_of).cast("timestamp")
    return entries.where(F.col("expires_at").isNull() | (F.col("expires_at") > t))


def drop_expired(entries: DataFrame, as_of) -> DataFrame:
    return alive(entries, as_of)


def expire(entries: DataFrame, keys: DataFrame, ttl_seconds, as_of) -> DataFrame:
    """Give the listed keys a lifetime: their entries expire ``ttl_seconds`` after ``as_of``
    (every field of a hash together); a null ``ttl_seconds`` makes them never expire. Other
    entries keep their expiry. The keys are matched with a left join, so the key list may be
    as large as the table."""
    ends = (
        F.lit(None).cast("timestamp")
        if ttl_seconds is None
        else F.lit(as_of).cast("timestamp") + F.make_dt_interval(secs=F.lit(ttl_seconds))
    )
    marked = keys.select("key").distinct().withColumn("_expire", F.lit(True))
    joined = entries.join(marked, "key", "left")
    expires = F.when(F.col("_expire"), ends).otherwise(F.col("expires_at"))
    return joined.withColumn("expires_at", expires).drop("_expire")


def lookup(requests: DataFrame, entries: DataFrame, as_of) -> DataFrame:
    """One row per request: the alive value of its key (null field) or of its key and field."""
    live = alive(entries, as_of).select(F.col("key").alias("_k"), F.col("field").alias("_fd"), "value")
    cond = (requests["key"] == live["_k"]) & requests["field"].eqNullSafe(live["_fd"])
    return requests.join(live, cond, "left").select("request_id", "key", "field", "value")


def existing_keys(requests: DataFrame, entries: DataFrame, as_of) -> DataFrame:
    """Requests whose key has at least one alive entry (the field is ignored)."""
    keys = alive(entries, as_of).select("key").distinct()
    return requests.join(keys, "key", "left_semi")


def delete_keys(entries: DataFrame, deletes: DataFrame, member: str = "field") -> DataFrame:
    """Remove whole keys (deletes whose ``member`` is null) and single members: hash fields
    of cache entries, or set members of sorted sets with ``member="member"``."""
    whole = deletes.where(F.col(member).isNull()).select("key").distinct()
    single = deletes.where(F.col(member).isNotNull()).select("key", member).distinct()
    return entries.join(whole, "key", "left_anti").join(single, ["key", member], "left_anti")


def match_keys(entries: DataFrame, pattern: str) -> DataFrame:
    """Distinct keys matching a glob pattern over the whole key, case-sensitively."""
    return entries.select("key").distinct().where(F.col("key").rlike(glob_to_regex(pattern)))


def is_json_object(col: str) -> Column:
    """Whether a string is exactly one JSON object.

    The usual JSON functions stop after the first value and accept single quotes; as the only
    element of an array the text must parse strictly and to its end.
    """
    alone = F.concat(F.lit("["), F.col(col), F.lit("]"))
    strict = F.try_parse_json(alone).isNotNull() & (F.json_array_length(alone) == 1)
    return F.coalesce(strict & F.json_object_keys(col).isNotNull(), F.lit(False))


def decode_distribution_json(entries: DataFrame) -> DataFrame:
    """Typed rows from cached distribution records; text that is not one JSON object is invalid."""
    valid = is_json_object("value")
    parsed = F.from_json("value", DISTRIBUTION_JSON_DDL)
    d = entries.select("key", valid.alias("valid"), parsed.alias("_p"))
    def keep(c: Column) -> Column:
        return F.when(F.col("valid"), c)
    return d.select(
        "key",
        "valid",
        keep(F.col("_p.id")).alias("item_id"),
        keep(F.col("_p.name")).alias("name"),
        keep(F.col("_p.retioCount")).alias("retio_count"),
        keep(F.col("_p.resultRetios")).alias("result_ratios"),
    )


def counter_totals(deltas: DataFrame, chunks: int | None = None) -> DataFrame:
    """Each counter's value after every increment, applied in ``seq`` order from zero."""
    cut = ordered_chunks(deltas, ["key", "seq"], chunks)
    return chunked_running_sum(cut, ["key"], [F.col("seq")], F.col("delta"), F.col(CHUNK), "value").select(
        "key", "seq", "delta", "value"
    )


def counter_finals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("key").agg(
        F.sum("delta").alias("value"), F.count(F.lit(1)).alias("updates"), F.max("seq").alias("last_seq")
    )


def collection_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("key").agg(F.count(F.lit(1)).alias("size"))


def rank_slice(members: DataFrame, start: int, end: int, chunks: int | None = None) -> DataFrame:
    """Members whose rank (score, then member, ascending; 0-based) lies in ``[start, end]``.

    Negative positions count from the end of each set; the range is clipped to the set.
    """
    order = [F.col("score"), F.col("member")]
    cut = ordered_chunks(members, ["key", *order], chunks)
    ranked = chunked_positions(cut, ["key"], order, F.col(CHUNK), "rank", "size")

    def absolute(p: int) -> Column:
        return F.lit(p) if p >= 0 else F.col("size") + F.lit(p)

    lo = F.greatest(absolute(start), F.lit(0))
    hi = F.least(absolute(end), F.col("size") - 1)
    return ranked.where((F.col("rank") >= lo) & (F.col("rank") <= hi)).select("key", "member", "score", "rank")


def score_page(members: DataFrame, lo: float, hi: float, offset: int, count: int, descending: bool = True,
               chunks: int | None = None) -> DataFrame:
    """Per set, members scoring in ``[lo, hi]`` ordered by score then member, positions
    ``offset`` to ``offset + count - 1``."""
    in_range = members.where(F.col("score").between(lo, hi))
    if descending:
        order = [F.col("score").desc(), F.col("member").desc()]
    else:
        order = [F.col("score"), F.col("member")]
    cut = ordered_chunks(in_range, ["key", *order], chunks)
    ranked = chunked_positions(cut, ["key"], order, F.col(CHUNK), "position")
    return ranked.where((F.col("position") >= offset) & (F.col("position") < offset + count)).select(
        "key", "member", "score", "position"
    )


def drop_score_range(members: DataFrame, lo: float, hi: float) -> DataFrame:
    return members.where(~F.col("score").between(lo, hi))


def union_scores(members: DataFrame, sources: Column, destination: str) -> DataFrame:
    """Sum each member's scores over the source sets into one destination set."""
    return (
        members.where(sources)
        .groupBy("member")
        .agg(F.sum("score").alias("score"))
        .select(F.lit(destination).alias("key"), "member", "score")
    )
