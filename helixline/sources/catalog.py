"""The session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Names of the tables and temporary views of ``database`` (the current one by default)."""
    statement = "SHOW TABLES" if database is None else f"SHOW TABLES IN {database}"
    return spark.sql(statement).select("tableName")
