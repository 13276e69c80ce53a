"""Keyed tables kept as versioned Parquet batches.

An upsert appends a batch of whole records, each with a version; reading picks the newest
record per key. Each batch lives in its own ``batch_id=`` folder and is written with
overwrite, so replaying a batch (a restarted stream, a rerun job) replaces it instead of
adding duplicates. Spark's commit protocol makes every batch appear whole or not at all.

A snapshot holds the newest record of every key up to some batch. Reads then open the latest
snapshot and the batches after it, however many came before. Snapshots lie beside the table, in
``<table>-snapshots``, and count from the moment that a mark written after them names them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "_version"


def balance_for_write(df: DataFrame, writers: int | None = None) -> DataFrame:
    """Spread rows evenly over tasks however skewed their keys; without ``writers``, their size sets the number."""
    return df.repartition(writers) if writers else df.hint("rebalance")


def upsert(df: DataFrame, path: str, batch_id, version=None, partitions: int | None = None) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``.

    ``version`` gives each record's version: the name of a column of ``df`` (which becomes
    the version), a column expression, or a literal; without it the batch id is the version.
    ``partitions`` spreads the batch evenly over that many writers.
    """
    if isinstance(version, str):
        df = df.withColumnRenamed(version, VERSION)
        version = F.col(VERSION)
    elif version is None:
        version = F.lit(batch_id)
    elif not isinstance(version, Column):
        version = F.lit(version)
    out = df.withColumn(VERSION, version.cast("bigint"))
    if partitions:
        out = balance_for_write(out, partitions)
    out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet files at ``path``, or None if there are none."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}-snapshots"


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last batch that the table's latest complete snapshot covers."""
    marks = _read_or_none(spark, f"{_snapshots(path)}/complete", "upto bigint")
    return marks.agg(F.max("upto")).first()[0] if marks else None


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """What the batches of a table hold: its latest snapshot, if there is one, and all batches after it.

    An absent or empty table reads as empty when ``schema`` is given.
    """
    upto = latest_snapshot(spark, path)
    if upto is not None:
        whole = spark.read.parquet(f"{_snapshots(path)}/upto={upto}")
        return whole.unionByName(spark.read.schema(whole.schema).parquet(path).where(F.col("batch_id") > upto))
    found = _read_or_none(spark, path)
    if found is None and schema is None:
        return spark.read.parquet(path)
    return spark.createDataFrame([], f"{schema}, {VERSION} bigint, batch_id bigint") if found is None else found


def take_snapshot(spark: SparkSession, path: str, keys, order=(VERSION,)) -> int | None:
    """Write the newest record of every key up to the last batch as a snapshot; returns that batch.

    Only for tables that are read by ``newest`` with the same keys and order. A batch written
    meanwhile is not part of it, and a run that fails leaves no mark, so its files are never read.
    """
    rows = read_batches(spark, path)
    last = rows.agg(F.max("batch_id")).first()[0]
    if last is not None and last != latest_snapshot(spark, path):
        whole = newest(rows.where(F.col("batch_id") <= last), keys, order, drop=())
        whole.withColumn("batch_id", F.col("batch_id").cast("bigint")).write.mode("overwrite").parquet(f"{_snapshots(path)}/upto={last}")
        spark.range(1).select(F.lit(last).cast("bigint").alias("upto")).write.mode("append").parquet(f"{_snapshots(path)}/complete")
    return last


def newest(df: DataFrame, keys, order=(VERSION,), drop=(VERSION, "batch_id")) -> DataFrame:
    """The newest record per key: greatest ``order`` columns, then greatest remaining payload.

    This is a hash aggregate with partial aggregation, so a hot key never gathers all its
    versions in one task.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*order, *payload)).alias("_w")
    kept = [c for c in df.columns if c not in keys and c not in drop]
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in kept])


def read_current(spark: SparkSession, path: str, keys, order=(VERSION,), schema: str | None = None) -> DataFrame:
    return newest(read_batches(spark, path, schema), keys, order)
