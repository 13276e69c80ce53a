"""Dynamic partition overwrite of a partitioned catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MODE = "spark.sql.sources.partitionOverwriteMode"


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Insert ``df`` into ``table`` by column position, replacing only the partitions whose
    values occur in ``df``; every other partition stays untouched.

    ``insertInto`` honours the session setting (not a writer option), so it is set for the
    write and restored afterwards.
    """
    conf = df.sparkSession.conf
    previous = conf.get(_MODE, None)
    conf.set(_MODE, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        if previous is None:
            conf.unset(_MODE)
        else:
            conf.set(_MODE, previous)
