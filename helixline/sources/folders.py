"""Day folders of text files, as a log collector leaves them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The last folder of a file's path, and the day that its name holds.
FOLDER = r"^(.*/)[^/]+$"
DAY = r"(\d{4}-\d{2}-\d{2})[^/]*/[^/]+$"


def day_folders(spark: SparkSession, root: str) -> DataFrame:
    """``folder`` and ``day`` of every folder under ``root`` that is named after a day and holds a file.

    Only names are listed; no file is opened.
    """
    paths = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    named = paths.select(F.regexp_extract("path", FOLDER, 1).alias("folder"), F.regexp_extract("path", DAY, 1).alias("day"))
    return named.where("day != ''").distinct()


def read_day_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The lines (``value``) of the files in ``folders``, ended by line feeds only, and their folders' ``day``."""
    lines = spark.read.option("lineSep", "\n").text(folders)
    return lines.select("value", F.regexp_extract(F.col("_metadata.file_path"), DAY, 1).alias("day"))
