"""Reading the raw inputs: named Parquet tables, report documents and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.schemas import REPORT_DDL


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder holding one ``<name>.parquet`` per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_reports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a whole collection of report documents.

    Parquet keeps its own nested schema; JSON lines are read with the declared report
    schema, so no inference pass runs and every leaf arrives as a string (numbers keep
    their spelling). A document id exported in extended JSON (``{"$oid": "..."}``) is
    unwrapped to its hex string.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    docs = spark.read.schema(REPORT_DDL).format(fmt).load(path)
    oid = F.get_json_object(F.col("_id"), "$['$oid']")
    return docs.withColumn("_id", F.coalesce(oid, F.col("_id")))


def reports_since(reports: DataFrame, since) -> DataFrame:
    """Reports created at or after ``since``; a null creation time is never selected.

    The comparison is a plain filter, so Parquet pushes it into the scan.
    """
    return reports.where(F.col("creationTime") >= F.lit(since).cast("timestamp"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line, in a ``value`` column (the layout of ``log_lines``)."""
    return spark.read.text(path)
