"""Streaming sources of log events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a delivered log event.
EVENT_DDL = "seq bigint, received_at timestamp, event_time timestamp, host string, body binary"


def _stream_path(path: str) -> str:
    """File stream sources watch a folder or a glob; a single file is named by a one-file glob."""
    if path.endswith(".parquet") and "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log events landed as Parquet files under ``path``, read continuously."""
    reader = spark.readStream.schema(EVENT_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text files landing under ``path``, one row per line in ``value``."""
    return spark.readStream.text(path)


def decoded_events(events: DataFrame) -> DataFrame:
    """Event bodies as text in ``value``; malformed UTF-8 becomes U+FFFD instead of failing."""
    return events.withColumn("value", F.make_valid_utf8(F.col("body").cast("string")))
