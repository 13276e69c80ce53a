"""Streaming jobs over the delivered log events, run over everything delivered so far.

In service the jobs keep running with their processing-time triggers (20 seconds for log
documents, 3 minutes for removal summaries). The query functions here start the same
streams with an ``availableNow`` trigger, wait until the landed events are processed, and
return the resulting table. Each call uses a fresh table and checkpoint.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from helixline.session import input_tag, work_path
from helixline.sources.tables import table_path
from helixline.streaming import jobs as J
from helixline.streaming.sources import decoded_events, event_stream

DRAIN = {"availableNow": True}


def _run_folder(spark: SparkSession, job: str, path: str) -> str:
    return work_path(spark, job, input_tag(path), f"run-{time.time_ns()}")


def _drain(spark: SparkSession, tables_dir: str, job: str, start) -> str:
    path = table_path(tables_dir, "flume_events")
    root = _run_folder(spark, job, path)
    lines = decoded_events(event_stream(spark, path))
    query = start(lines, f"{root}/table", f"{root}/checkpoint", DRAIN)
    query.awaitTermination()
    return f"{root}/table"


def report_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log documents from the event stream, upserted by id each micro-batch."""
    return J.log_documents(spark, _drain(spark, tables_dir, "report_log_stream", J.stream_logs))


def removal_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per barcode, the removal summary of the latest 3-minute arrival interval naming it."""
    return J.removal_summaries_table(spark, _drain(spark, tables_dir, "removal_summary_stream", J.stream_removals))


def removal_stream_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per barcode, every item ever removed over the whole stream."""
    table = _drain(spark, tables_dir, "removal_stream_cumulative", J.stream_cumulative_removals)
    return J.cumulative_removals(spark, table)


def log_stream_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of events and distinct documents per log type."""
    return J.type_counts(spark, _drain(spark, tables_dir, "log_stream_type_counts", J.stream_type_counts))


def removals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removals per hour of the event and product, redeliveries counted once and late ones in their own hour."""
    return J.hourly_removals(spark, _drain(spark, tables_dir, "removals_by_hour", J.stream_hourly_removals))


def event_day_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event stream's lines as landed in day folders of text files, without redeliveries."""
    return J.day_file_lines(spark, _drain(spark, tables_dir, "event_day_files", J.stream_day_files))


# A removal's fields, from a body that is valid UTF-8 (the tables' removal lines that aren't keep their number of tabs).
REMOVALS_BY_HOUR_SQL = r"""
WITH lines AS (
  SELECT body, host, event_time, received_at, string_split(regexp_replace(replace(CAST(body AS VARCHAR), '\x09', chr(9)), '\t+$', ''), chr(9)) AS f
  FROM flume_events)
SELECT date_trunc('hour', event_time) AS hour, f[4] AS product, count(DISTINCT (body, event_time, coalesce(host, '<null>'))) AS removals
FROM lines WHERE len(f) = 8 AND received_at <= event_time + INTERVAL 3 DAY GROUP BY ALL"""
