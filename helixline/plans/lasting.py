"""Jobs whose tables outlast the session: each run goes on from what earlier runs left.

The tables lie where the caller says. A run writes new batches and never changes older ones.
"""

from __future__ import annotations

import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.functions.columns import json_array, split_fields
from helixline.operators import distribution as dist
from helixline.operators import keyed as K
from helixline.operators import logs as L
from helixline.operators.items import distribution_items
from helixline.plans.logs import LOG_FIELDS_SQL
from helixline.session import input_tag, work_path
from helixline.sinks.keyed_store import read_entries, replace_keys
from helixline.sinks.versioned import read_batches, read_current, take_snapshot, upsert
from helixline.sources.folders import day_folders, read_day_lines
from helixline.sources.tables import read_table, table_path

SNAPSHOT_EVERY = 30  # loads between two snapshots of a nightly table


def _loads(table: str) -> str:
    return f"{table.rstrip('/')}-loads"


def loaded_days(spark: SparkSession, table: str) -> DataFrame:
    """The days whose folders earlier runs loaded into ``table``."""
    return read_batches(spark, _loads(table), "day string").select("day").distinct()


def load_day_folders(spark: SparkSession, source: str, table: str, before: str | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> list[str]:
    """Upsert the log documents of day folders not loaded yet; returns their days.

    ``source`` holds text files in folders named after days, of which those from ``before`` on may be left
    for later. Per document the line of the latest day wins, then the greatest line, so neither
    the order of loads nor their split matters. The list of loaded days grows after the documents are
    written: a run that fails in between loads its days again, with the same result. Every
    ``snapshot_every`` loads a snapshot spares readers the batches before it.
    """
    folders = day_folders(spark, source).join(loaded_days(spark, table), "day", "left_anti")
    if before:
        folders = folders.where(F.col("day") < before)
    new = sorted((row.day, row.folder) for row in folders.collect())  # one row a day
    if not new:
        return []
    documents = L.winning_documents(read_day_lines(spark, [folder for _, folder in new]), ["day"])
    batch = time.time_ns() // 1_000_000
    version = F.regexp_replace("day", "-", "").cast("bigint")
    upsert(documents.select("uniq_id", *L.DOCUMENT_FIELDS, "day"), table, batch, version)
    days = sorted({day for day, _ in new})
    upsert(spark.createDataFrame([(day,) for day in days], "day string").coalesce(1), _loads(table), batch)
    loads = read_batches(spark, _loads(table)).select("batch_id").distinct().count()
    if loads % snapshot_every == 0:
        take_snapshot(spark, table, ["uniq_id"])
    return days


def nightly_documents(spark: SparkSession, table: str) -> DataFrame:
    """The log documents that all runs so far left in ``table``."""
    return read_current(spark, table, ["uniq_id"], schema="uniq_id string, type string, barcode string, item_id string, content string, day string")


MONTHS_PER_SNAPSHOT = 6


def log_table_snapshots(spark: SparkSession, tables_dir: str, months_per_snapshot: int = MONTHS_PER_SNAPSHOT) -> DataFrame:
    """Load the log month by month, with a snapshot every few months, and tell how long each document was seen.

    The lasting table keeps each document's greatest line of every month, so a month that is loaded again changes
    nothing. Reads open the newest snapshot and the months after it.
    """
    lines = read_table(spark, tables_dir, "log_lines").withColumn("month", F.substring(F.regexp_extract("file_path", r"([^/]+)/[^/]+$", 1), 1, 7))
    table = work_path(spark, "log_months", input_tag(table_path(tables_dir, "log_lines")), f"run-{time.time_ns()}")
    months = sorted(row.month for row in lines.select("month").distinct().collect())  # one row a month
    for number, month in enumerate(months, 1):
        documents = L.winning_documents(lines.where(F.col("month") == month).select("value"), [])
        upsert(documents.select("uniq_id", F.lit(month).alias("month"), "value"), table, number)
        if number % months_per_snapshot == 0:
            take_snapshot(spark, table, ["uniq_id", "month"])
    kept = read_current(spark, table, ["uniq_id", "month"], schema="uniq_id string, month string, value string")
    seen = kept.groupBy("uniq_id").agg(
        F.min("month").alias("first_month"), F.count(F.lit(1)).alias("months"), F.max(F.struct("month", "value")).alias("_last"))
    return seen.select("uniq_id", "first_month", F.col("_last.month").alias("last_month"), "months", json_array(split_fields(F.col("_last.value"))).alias("content"))


def log_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log documents of files and of events in one table, with the sources (``found_in``) of each.

    Per document the line with the latest log time wins, then the greatest line. Both are in the
    lines themselves, so the result doesn't depend on which source is read, or delivered, first.
    """
    files = read_table(spark, tables_dir, "log_lines").select("value", F.lit(True).alias("in_files"), F.lit(False).alias("in_events"))
    events = L.decoded_bodies(read_table(spark, tables_dir, "flume_events")).select("value", F.lit(False).alias("in_files"), F.lit(True).alias("in_events"))
    timed = L.classify(files.unionByName(events)).where(F.col("type").isNotNull())
    lines = timed.select("value", "in_files", "in_events", L.log_time().alias("log_time"))
    found_in = F.when(F.col("in_files") & F.col("in_events"), "both").when(F.col("in_files"), "files").otherwise("events")
    merged = L.winning_documents(lines, ["log_time"], ["in_files", "in_events"])
    return merged.select("uniq_id", "type", "barcode", "item_id", "log_time", "content", found_in.alias("found_in"))


def refresh_distribution_cache(spark: SparkSession, reports: DataFrame, cache: str, as_of: datetime, lifetime: timedelta | None) -> None:
    """Publish every item's result distribution under its name in the lasting table ``cache``.

    A published key replaces all that was stored under it, hash fields included, and ends
    ``lifetime`` after ``as_of`` (never, if null). Entries that have ended by ``as_of`` leave the table.
    """
    nested = dist.nest_distribution(dist.result_counts(distribution_items(reports)))
    ends = F.lit(as_of + lifetime if lifetime is not None else None).cast("timestamp")
    published = dist.distribution_records(nested).select("key", F.lit(None).cast("string").alias("field"), "value", ends.alias("expires_at"))
    # Keys with an entry that has ended are written anew with what is left of them.
    stored = read_entries(spark, cache)
    ended = stored.where(F.col("expires_at") <= F.lit(as_of)).select("key").distinct()
    touched = ended.join(published.select("key"), "key", "left_anti")
    left = K.alive(stored, as_of).join(touched, "key", "left_semi")
    replace_keys(published.unionByName(left), touched, cache, time.time_ns() // 1_000_000)


def distribution_cache_refresh(spark: SparkSession, tables_dir: str, as_of: datetime = datetime.fromisoformat("2024-12-01T00:00:00+00:00"),
                               lifetime: timedelta | None = timedelta(days=30)) -> DataFrame:
    """The whole cache after item distributions were published into it and ended entries left it.

    Each call starts from ``cache_entries`` in a table of its own.
    """
    cache = work_path(spark, "cache", input_tag(table_path(tables_dir, "cache_entries")), f"run-{time.time_ns()}")
    entries = read_table(spark, tables_dir, "cache_entries").select("key", "field", "value", "expires_at")
    replace_keys(entries, None, cache, 0)
    refresh_distribution_cache(spark, read_table(spark, tables_dir, "reports"), cache, as_of, lifetime)
    return read_entries(spark, cache)


# The documents of each month's lines, and the months in which each document was seen.
LOG_TABLE_SNAPSHOTS_SQL = f"""
WITH parsed AS (SELECT value, left(regexp_extract(file_path, '([^/]+)/[^/]+$', 1), 7) AS month, {LOG_FIELDS_SQL} AS f FROM log_lines),
keyed AS (
  SELECT month, value, f, CASE len(f) WHEN 13 THEN f[1] || 'item_count' WHEN 8 THEN f[2] || 'remove' || f[5] ELSE f[2] || 'inherit' || f[4] END AS uniq_id
  FROM parsed WHERE len(f) IN (8, 9, 13))
SELECT uniq_id, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS months, to_json(arg_max(f, (month, value))) AS content
FROM keyed GROUP BY uniq_id"""
