"""Per-key running sums and positions that stay balanced when one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts each key's rows in a single task.
Here the rows are cut into chunks of about equal size along the key and its whole ordering;
each chunk is ordered on its own, and a small table of per-chunk totals supplies the offset
that earlier chunks contribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixline.session import checkpoint_root

CHUNK = "_part"


def ordered_chunks(df: DataFrame, order, chunks: int | None = None) -> DataFrame:
    """``df`` with ``_part``, the number of the row's chunk, which grows along ``order``.

    ``order`` starts with the key and goes on until ties are few, so that neither a hot key, an
    outlier nor a value that many rows share can fill a chunk. Spark sets the number of
    chunks by the data's size unless ``chunks`` does. The rows are checkpointed, since chunk
    numbers must be the same wherever they are used.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(chunks, *order) if chunks else df.repartitionByRange(*order)
    return ranged.withColumn(CHUNK, F.spark_partition_id()).checkpoint()


def chunked_running_sum(df: DataFrame, keys, order, value: Column, chunk: Column, out: str,
                        total_out: str | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one,
    and with ``total_out`` the key's whole sum.

    ``chunk`` must not decrease along ``order`` within a key, so chunks are contiguous runs
    of the key's ordering.
    """
    keys = list(keys)
    d = df.withColumn("_chunk", chunk).withColumn("_val", value)
    w_local = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.withColumn("_local", F.sum("_val").over(w_local))
    totals = d.groupBy(*keys, "_chunk").agg(F.sum("_val").alias("_t"))
    w_before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_t").over(Window.partitionBy(*keys)).alias(total_out)] if total_out else []
    offsets = totals.select(*keys, "_chunk", F.coalesce(F.sum("_t").over(w_before), F.lit(0)).alias("_off"), *extra)
    joined = local.join(offsets, [*keys, "_chunk"])
    return joined.withColumn(out, F.col("_local") + F.col("_off")).drop("_chunk", "_val", "_local", "_off")


def chunked_positions(df: DataFrame, keys, order, chunk: Column, out: str = "position",
                      size_out: str | None = None) -> DataFrame:
    """Add ``out``: the row's 0-based position within its key along ``order``, and with
    ``size_out`` the number of rows of its key."""
    counted = chunked_running_sum(df, keys, order, F.lit(1).cast("bigint"), chunk, "_n", size_out)
    return counted.withColumn(out, F.col("_n") - 1).drop("_n")


def chunked_previous(df: DataFrame, keys, order: Column, value: str, chunk: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key along ``order`` (null for the
    first row), without ordering a whole key in one task.

    Inside a chunk this is a plain ``lag``. The first row of a chunk takes the last value of
    the nearest earlier non-empty chunk of its key, found in a table with one row per
    (key, chunk). ``order`` must be unique within a key and ``chunk`` must not decrease
    along it.
    """
    keys = list(keys)
    d = df.withColumn("_chunk", chunk).withColumn("_order", order)
    local = d.withColumn("_prev", F.lag(value).over(Window.partitionBy(*keys, "_chunk").orderBy("_order")))
    local = local.withColumn(
        "_first", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy("_order")) == 1
    )
    tails = d.groupBy(*keys, "_chunk").agg(F.max(F.struct("_order", F.col(value).alias("_v"))).alias("_tail"))
    carried = tails.select(
        *keys, "_chunk", F.lag("_tail._v").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_carry")
    )
    joined = local.join(carried, [*keys, "_chunk"])
    previous = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn(out, previous).drop("_chunk", "_order", "_prev", "_first", "_carry")
