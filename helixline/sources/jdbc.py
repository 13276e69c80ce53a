"""Relational tables read in parallel ranges of a numeric key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses splitting a key into ``partitions`` ranges that cover every value.

    The first range also takes nulls and everything below ``lower``, the last everything
    above ``upper``, so no row is lost or read twice however the keys are skewed.
    """
    partitions = max(1, min(partitions, upper - lower + 1))
    if partitions == 1:
        return ["1 = 1"]
    stride = (upper - lower) // partitions + 1
    bounds = [lower + stride * i for i in range(1, partitions)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, partitions: int,
              properties: dict | None = None, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Load a whole table over JDBC as ``partitions`` parallel range reads of ``column``.

    Without ``bounds`` the key's minimum and maximum are read first. Put the connection's
    charset and zero-date handling in the URL (for MySQL ``characterEncoding=...`` and
    ``zeroDateTimeBehavior=convertToNull``); a large ``fetchsize`` in ``properties`` keeps
    round trips few.
    """
    props = {"fetchsize": "2000", **(properties or {})}
    if bounds is None:
        probe = spark.read.jdbc(url, f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) b", properties=props)
        lo, hi = probe.first()
        bounds = (int(lo or 0), int(hi or 0))
    return spark.read.jdbc(url, table, predicates=range_predicates(column, *bounds, partitions), properties=props)


def read_ranges(table: DataFrame, column: str, partitions: int) -> DataFrame:
    """The same split of a table that Spark already reads, such as a Parquet mirror of the relational table: one scan, dealt by ranges of ``column``."""
    return table.repartitionByRange(partitions, column)
