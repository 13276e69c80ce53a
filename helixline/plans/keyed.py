"""Jobs over the keyed cache dump, counter increments and sorted sets."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.operators import distribution as dist
from helixline.operators import keyed as K
from helixline.operators.items import distribution_items
from helixline.plans.reports import NESTED_DISTRIBUTION_SQL as _NESTED_DISTRIBUTION_SQL
from helixline.session import input_tag, work_path
from helixline.sources.tables import read_table, table_path

# Default point in time at which the expiry-aware jobs decide whether entries are alive.
AS_OF = "2024-12-01T00:00:00Z"
KEY_PATTERN = "report:hash:KT0?00000*"


def _as_of(value: str = AS_OF):
    return F.to_timestamp(F.lit(value))


def counter_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counter's value after every increment, in sequence order."""
    return K.counter_totals(read_table(spark, tables_dir, "counter_deltas"))


def counter_final_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counter's final value, number of updates and last sequence number."""
    return K.counter_finals(read_table(spark, tables_dir, "counter_deltas"))


def collection_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per sorted set."""
    return K.collection_sizes(read_table(spark, tables_dir, "score_members"))


def sorted_set_rank_slice(spark: SparkSession, tables_dir: str, start: int = -10, end: int = -1) -> DataFrame:
    """Each set's members at ranks ``start..end`` (negative counts from the end)."""
    return K.rank_slice(read_table(spark, tables_dir, "score_members"), start, end)


def score_range_page(spark: SparkSession, tables_dir: str, lo: float = 100, hi: float = 500, descending: bool = True,
                     offset: int = 5, count: int = 20) -> DataFrame:
    """A page of each set's members scoring in ``[lo, hi]``, highest first by default."""
    return K.score_page(read_table(spark, tables_dir, "score_members"), lo, hi, offset, count, descending)


def score_range_drop(spark: SparkSession, tables_dir: str, lo: float = 0, hi: float = 10) -> DataFrame:
    """Every set without its members scoring in ``[lo, hi]``."""
    return K.drop_score_range(read_table(spark, tables_dir, "score_members"), lo, hi)


def score_union_store(spark: SparkSession, tables_dir: str, source_prefix: str = "rank:item:",
                      destination: str = "rank:union:items") -> DataFrame:
    """Union the sets whose key starts with ``source_prefix`` into ``destination``, replacing it.

    Each run writes a folder of its own, so an earlier run's result stays readable.
    """
    path = table_path(tables_dir, "score_members")
    union = K.union_scores(spark.read.parquet(path), F.col("key").startswith(source_prefix), destination)
    target = work_path(spark, "score_sets", input_tag(path), f"run-{time.time_ns()}")
    union.write.partitionBy("key").parquet(target)
    return spark.read.schema(union.schema).parquet(target).select("key", "member", "score")


def cache_lookup(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each request's alive cached value (of the key, or of one hash field), null on a miss."""
    requests = read_table(spark, tables_dir, "key_requests")
    return K.lookup(requests, read_table(spark, tables_dir, "cache_entries"), _as_of(as_of))


def cache_key_exists(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Requests whose key is present and unexpired."""
    requests = read_table(spark, tables_dir, "key_requests")
    return K.existing_keys(requests, read_table(spark, tables_dir, "cache_entries"), _as_of(as_of)).select(
        "request_id", "key"
    )


def cache_delete_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cache after deleting every requested key or hash field."""
    entries = read_table(spark, tables_dir, "cache_entries")
    return K.delete_keys(entries, read_table(spark, tables_dir, "key_requests")).select(
        "key", "field", "value", "expires_at"
    )


def cache_key_match(spark: SparkSession, tables_dir: str, pattern: str = KEY_PATTERN) -> DataFrame:
    """Cache keys matching a glob pattern, expired entries included."""
    return K.match_keys(read_table(spark, tables_dir, "cache_entries"), pattern)


def cache_expiry(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The cache without the entries expired at ``as_of``."""
    return K.drop_expired(read_table(spark, tables_dir, "cache_entries"), _as_of(as_of)).select(
        "key", "field", "value", "expires_at"
    )


def published_distribution_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each distribution record published in the cache against the current reports.

    One row per valid cached record with an item id: ``missing`` when the item has no
    accepted result any more, ``changed`` when its total or any result's count differs,
    ``current`` otherwise. Both sides are one row per item before they are joined.
    """
    entries = read_table(spark, tables_dir, "cache_entries")
    return distribution_drift(entries, read_table(spark, tables_dir, "reports"))


def distribution_drift(entries: DataFrame, reports: DataFrame) -> DataFrame:
    """Status of each cached distribution record (plain ``report:json:`` entries) against
    the distribution the reports give now."""
    plain = entries.where(F.col("field").isNull() & F.col("key").startswith("report:json:"))
    cached = K.decode_distribution_json(plain).where(F.col("valid") & F.col("item_id").isNotNull())
    counts = dist.result_counts(distribution_items(reports))
    current = dist.nest_distribution(counts).select(
        "item_id",
        F.col("total").alias("current_total"),
        F.transform("results", lambda r: F.struct(r["result"].alias("result"), r["count"].alias("count"))).alias("_now"),
    )
    joined = cached.join(current, "item_id", "left")
    before = F.array_sort(
        F.transform("result_ratios", lambda r: F.struct(r["result"].alias("result"), r["count"].alias("count")))
    )
    status = (
        F.when(F.col("current_total").isNull(), "missing")
        .when(
            ~F.col("retio_count").eqNullSafe(F.col("current_total")) | ~before.eqNullSafe(F.col("_now")),
            "changed",
        )
        .otherwise("current")
    )
    return joined.select(
        "key", "item_id", F.col("retio_count").alias("cached_total"), "current_total", status.alias("status")
    )


def cache_json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached JSON distribution records turned back into typed rows."""
    entries = read_table(spark, tables_dir, "cache_entries")
    plain = entries.where(F.col("field").isNull() & F.col("key").startswith("report:json:"))
    return K.decode_distribution_json(plain)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above, with their default parameters.
# ---------------------------------------------------------------------------------------

COUNTER_RUNNING_TOTALS_SQL = """
SELECT key, seq, delta, CAST(sum(delta) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS value
FROM counter_deltas"""

COUNTER_FINAL_VALUES_SQL = """
SELECT key, CAST(sum(delta) AS BIGINT) AS value, count(*) AS updates, max(seq) AS last_seq FROM counter_deltas GROUP BY key"""

COLLECTION_SIZES_SQL = "SELECT key, count(*) AS size FROM score_members GROUP BY key"

SORTED_SET_RANK_SLICE_SQL = """
WITH ranked AS (
  SELECT key, member, score, row_number() OVER (PARTITION BY key ORDER BY score, member) - 1 AS rank,
         count(*) OVER (PARTITION BY key) AS size
  FROM score_members)
SELECT key, member, score, rank FROM ranked
WHERE rank >= greatest(size - 10, 0) AND rank <= least(size - 1, size - 1)"""

SCORE_RANGE_PAGE_SQL = """
WITH ranked AS (
  SELECT key, member, score, row_number() OVER (PARTITION BY key ORDER BY score DESC, member DESC) - 1 AS position
  FROM score_members WHERE score BETWEEN 100 AND 500)
SELECT key, member, score, position FROM ranked WHERE position >= 5 AND position < 25"""

SCORE_RANGE_DROP_SQL = "SELECT key, member, score FROM score_members WHERE score < 0 OR score > 10"

SCORE_UNION_STORE_SQL = """
SELECT 'rank:union:items' AS key, member, sum(score) AS score
FROM score_members WHERE starts_with(key, 'rank:item:') GROUP BY member"""

_ALIVE = "(expires_at IS NULL OR expires_at > TIMESTAMPTZ '2024-12-01 00:00:00+00')"

CACHE_LOOKUP_SQL = f"""
SELECT r.request_id, r.key, r.field, e.value
FROM key_requests r LEFT JOIN (SELECT * FROM cache_entries WHERE {_ALIVE}) e
  ON e.key = r.key AND e.field IS NOT DISTINCT FROM r.field"""

CACHE_KEY_EXISTS_SQL = f"""
SELECT request_id, key FROM key_requests r
WHERE EXISTS (SELECT 1 FROM cache_entries e WHERE e.key = r.key AND {_ALIVE})"""

CACHE_DELETE_KEYS_SQL = """
SELECT key, field, value, expires_at FROM cache_entries e
WHERE NOT EXISTS (SELECT 1 FROM key_requests r WHERE r.key = e.key AND r.field IS NULL)
  AND NOT EXISTS (SELECT 1 FROM key_requests r WHERE r.key = e.key AND r.field = e.field)"""

CACHE_KEY_MATCH_SQL = """
SELECT DISTINCT key FROM cache_entries WHERE regexp_full_match(key, 'report:hash:KT0.00000.*', 's')"""

CACHE_EXPIRY_SQL = f"SELECT key, field, value, expires_at FROM cache_entries WHERE {_ALIVE}"

CACHE_JSON_DECODE_SQL = """
WITH plain AS (SELECT key, value FROM cache_entries WHERE field IS NULL AND starts_with(key, 'report:json:')),
checked AS (SELECT key, value, coalesce(json_valid(value), false) AS parses FROM plain),
objects AS (SELECT key, value::JSON AS j FROM checked WHERE parses),
decoded AS (
  SELECT key, json_type(j) = 'OBJECT' AS valid, j ->> '$.id' AS item_id, j ->> '$.name' AS name,
         TRY_CAST(j ->> '$.retioCount' AS BIGINT) AS retio_count,
         from_json(j -> '$.resultRetios', '[{"result": "VARCHAR", "count": "BIGINT", "ratio": "DOUBLE"}]') AS result_ratios
  FROM objects)
SELECT key, valid, CASE WHEN valid THEN item_id END AS item_id, CASE WHEN valid THEN name END AS name,
       CASE WHEN valid THEN retio_count END AS retio_count, CASE WHEN valid THEN result_ratios END AS result_ratios
FROM decoded
UNION ALL SELECT key, false, NULL, NULL, NULL, NULL FROM checked WHERE NOT parses"""

# Status of every valid cached distribution record against the current reports.
PUBLISHED_DISTRIBUTION_DRIFT_SQL = (
    "WITH cached AS (" + CACHE_JSON_DECODE_SQL + "),\ncurrent AS (" + _NESTED_DISTRIBUTION_SQL + ")" + """
SELECT c.key, c.item_id, c.retio_count AS cached_total, n.total AS current_total,
       CASE WHEN n.item_id IS NULL THEN 'missing'
            WHEN c.retio_count IS DISTINCT FROM n.total
              OR list_sort(list_transform(c.result_ratios, lambda x: {'result': x.result, 'count': x.count}))
                 IS DISTINCT FROM list_transform(n.results, lambda x: {'result': x.result, 'count': x.count})
            THEN 'changed' ELSE 'current' END AS status
FROM cached c LEFT JOIN current n ON n.item_id = c.item_id
WHERE c.valid AND c.item_id IS NOT NULL"""
)
