"""Histories: from daily rows to periods in which the values stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_periods(rows: DataFrame, keys: list[str], day: str, values: list[str]) -> DataFrame:
    """One row per key and period with equal ``values``: they hold from ``valid_from`` until ``valid_to``.

    Of several rows of a key and day the one with the greatest values counts. A day without a row ends nothing, and the
    last period's ``valid_to`` is null. Only one row a day is put in order, however often a key repeats.
    """
    days = rows.groupBy(*keys, day).agg(F.max(F.struct(*values)).alias("_now"))
    by_day = Window.partitionBy(*keys).orderBy(day)
    opening = days.withColumn("_before", F.lag("_now").over(by_day)).where(~F.col("_before").eqNullSafe(F.col("_now")))
    return opening.select(*keys, "_now.*", F.col(day).alias("valid_from"), F.lead(day).over(by_day).alias("valid_to"))
