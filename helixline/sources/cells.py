"""Reading the wide-column cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixline.operators.cells import newest_cells


def scan_cells(spark: SparkSession, *paths: str) -> DataFrame:
    """The cell table at ``paths`` as it stands: the newest version of every cell.

    A table may span several locations (a base table and the batches appended to it);
    all of them are read as one table.
    """
    cells = spark.read.parquet(*paths).select("rowkey", "family", "qualifier", "value", "version")
    return newest_cells(cells)
