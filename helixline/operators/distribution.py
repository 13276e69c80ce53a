"""Result distributions: how often each result occurs per item, and its share of the item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def result_counts(items: DataFrame, group=()) -> DataFrame:
    """Occurrences of each (item, result), with the greatest name seen for that pair.

    The occurrences are counted per (item, result, name) first: a hash aggregate with a
    partial step before the shuffle, so a hot item or kit costs one row per task rather
    than one per occurrence, and no input row is sorted. Picking the greatest name (a
    string maximum, which needs a sort-based aggregate) then runs only over those counts.
    """
    by_name = items.groupBy(*group, "item_id", "result", "name").agg(F.count(F.lit(1)).alias("count"))
    return by_name.groupBy(*group, "item_id", "result").agg(
        F.sum("count").alias("count"), F.max("name").alias("name")
    )


def result_shares(counts: DataFrame, group=()) -> DataFrame:
    """Add each item's total, its single (greatest) name and each result's percentage.

    The window runs over the already aggregated counts: one row per distinct result.
    """
    w = Window.partitionBy(*group, "item_id")
    total = F.sum("count").over(w)
    return counts.select(
        *group,
        "item_id",
        F.max("name").over(w).alias("name"),
        "result",
        "count",
        total.alias("total"),
        (F.col("count") * 100 / total).cast("double").alias("ratio"),
    )


def result_distribution(items: DataFrame, group=()) -> DataFrame:
    return result_shares(result_counts(items, group), group)


def nest_distribution(counts: DataFrame) -> DataFrame:
    """One record per item: total and its results sorted by result, with counts and ratios."""
    per_item = counts.groupBy("item_id").agg(
        F.max("name").alias("name"),
        F.sum("count").alias("total"),
        F.sort_array(F.collect_list(F.struct("result", "count"))).alias("_results"),
    )
    results = F.transform(
        "_results",
        lambda r: F.struct(
            r["result"].alias("result"),
            r["count"].alias("count"),
            (r["count"] * 100 / F.col("total")).cast("double").alias("ratio"),
        ),
    )
    return per_item.select("item_id", "name", "total", results.alias("results"))


def distribution_records(nested: DataFrame, key: str = "name") -> DataFrame:
    """Each item's distribution as a JSON record keyed by ``key`` (the item name by default).

    Items sharing a key collapse to one record: the greatest item id wins. Field names are
    those the key-value cache holds.
    """
    ratios = F.transform(
        "results",
        lambda r: F.struct(r["count"].alias("count"), r["ratio"].alias("ratio"), r["result"].alias("result")),
    )
    record = F.to_json(
        F.struct(
            F.col("item_id").alias("id"),
            F.col("name").alias("name"),
            ratios.alias("resultRetios"),
            F.col("total").alias("retioCount"),
        )
    )
    keyed = nested.select(F.col(key).alias("key"), "item_id", record.alias("value"))
    winner = keyed.groupBy("key").agg(F.max(F.struct("item_id", "value")).alias("w"))
    return winner.select("key", F.col("w.value").alias("value"))


def processed_names(counts: DataFrame) -> DataFrame:
    """The greatest name of every processed item, one row per distinct name."""
    return counts.groupBy("item_id").agg(F.max("name").alias("name")).select("name").distinct()
