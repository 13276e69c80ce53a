"""Joins that stay even when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_frequent(rows: DataFrame, table: DataFrame, keys: list[str], held_by: str, total: int, most: int) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key and counts in ``held_by`` the rows with that key.

    Keys of more than ``total / most`` rows are sent to every task: of ``total`` rows there can
    be fewer than ``most`` such keys, whatever the data. The rows of the other keys are shuffled,
    and no such key holds more than that small part of them.
    """
    frequent = F.col(held_by) * most > total
    common, rare = table.where(frequent).drop(held_by), table.where(~frequent).drop(held_by)
    rest = rows.join(F.broadcast(common.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(common), keys).unionByName(rest.join(rare, keys))
