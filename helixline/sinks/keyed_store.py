"""A lasting key-value table in which a write replaces whole keys.

A key's content is what the newest batch that names it holds; a removal mark there means that nothing
is left of it. Entries are ``key, field, value, expires_at``, with a null ``field`` for plain values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.sinks.versioned import read_batches, upsert

ENTRY_DDL = "key string, field string, value string, expires_at timestamp"


def replace_keys(entries: DataFrame, removed: DataFrame | None, table: str, batch_id: int) -> None:
    """Write ``entries`` as all that their keys hold from now on. Keys of ``removed`` that have no entry become empty."""
    rows = entries.select("key", "field", "value", "expires_at", F.lit(False).alias("removed"))
    if removed is not None:
        none = F.lit(None)
        marks = removed.select("key", none.cast("string").alias("field"), none.cast("string").alias("value"), none.cast("timestamp").alias("expires_at"), F.lit(True).alias("removed"))
        rows = rows.unionByName(marks)
    upsert(rows, table, batch_id)


def read_entries(spark: SparkSession, table: str) -> DataFrame:
    """All entries of the table, each key from the newest batch that names it."""
    rows = read_batches(spark, table, f"{ENTRY_DDL}, removed boolean")
    # One row per key and batch is enough to find a key's newest batch, however many fields it has.
    newest = rows.groupBy("key").agg(F.max("batch_id").alias("batch_id"))
    return rows.where(~F.col("removed")).join(newest, ["key", "batch_id"], "left_semi").select("key", "field", "value", "expires_at")
