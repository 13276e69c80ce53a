"""Erasure of item results whose consent was withdrawn, in every store that holds them."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.operators import logs as L
from helixline.operators.items import ALL_SECTIONS, DISEASE_SECTIONS, FITNESS_CATEGORIES, FITNESS_DETAILS, STANDARD_SECTIONS, flatten_items
from helixline.plans.logs import LOG_DOCUMENTS_SQL
from helixline.plans.reports import REPORT_ITEMS_SQL
from helixline.session import work_path
from helixline.sources.tables import read_table

WITHDRAWN = "consent withdrawn"  # the reason given in a removal line
REPORTS = "reports"
STORES = {REPORTS: "reports", "cells": "result_cells", "cache": "cache_entries", "scores": "score_members"}


def withdrawals(lines: DataFrame) -> DataFrame:
    """The distinct (barcode, item_id) whose consent the log's removal lines withdraw."""
    found = L.classify(lines.select("value")).where("type = 'remove'").where(F.get("_f", 6) == WITHDRAWN)
    return found.select(F.get("_f", 1).alias("barcode"), F.get("_f", 4).alias("item_id")).where("barcode != '' and item_id != ''").distinct()


def _address(store: str) -> dict[str, Column]:
    """The columns under which a store other than the reports keeps an item's result for a kit."""
    barcode, item = F.col("barcode"), F.col("item_id")
    return {
        "cells": {"rowkey": F.concat(item, F.lit(":"), barcode)},
        "cache": {"key": F.concat(F.lit("report:hash:"), barcode), "field": item},
        "scores": {"key": F.concat(F.lit("rank:item:"), item), "member": barcode},
    }[store]


def withdrawn_entries(store: str, rows: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """How many ``entries`` of a store each withdrawal concerns; withdrawals without any are left out."""
    if store == REPORTS:
        found = flatten_items(rows, ALL_SECTIONS, ("item_id",), {"barcode": "barCode"}, prune=True).join(withdrawn, ["barcode", "item_id"])
    else:
        address = _address(store)
        found = rows.join(withdrawn.select("barcode", "item_id", *[c.alias(name) for name, c in address.items()]), list(address))
    return found.groupBy("barcode", "item_id").agg(F.count(F.lit(1)).alias("entries"))


def erase_items(reports: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Reports without the withdrawn items of their kit.

    A withdrawn fitness category that still has details stays as a shell: only its details, all else null.
    """
    per_kit = withdrawn.groupBy(F.col("barcode").alias("barCode")).agg(F.collect_set("item_id").alias("_gone"))
    marked = reports.join(per_kit, "barCode", "left")

    def stays(item: Column) -> Column:
        return ~F.coalesce(F.array_contains("_gone", item["_id"]), F.lit(False))

    category_type = reports.select(F.explode(FITNESS_CATEGORIES).alias("c")).schema["c"].dataType

    def without_items(category: Column) -> Column:
        kept = category.withField(FITNESS_DETAILS, F.filter(category[FITNESS_DETAILS], stays))
        shell = F.struct(*[kept[f.name].alias(f.name) if f.name == FITNESS_DETAILS else F.lit(None).cast(f.dataType).alias(f.name) for f in category_type])
        return F.when(stays(category), kept).otherwise(shell)

    def holds_anything(category: Column) -> Column:
        return stays(category) | F.coalesce(F.exists(category[FITNESS_DETAILS], stays), F.lit(False))

    lists = {path: F.filter(path, stays) for _, path in DISEASE_SECTIONS + STANDARD_SECTIONS}
    lists[FITNESS_CATEGORIES] = F.transform(F.filter(FITNESS_CATEGORIES, holds_anything), without_items)
    detail = F.col("resultDetail")
    for path, items in lists.items():
        detail = detail.withField(path.removeprefix("resultDetail."), items)
    erased = F.when(F.col("_gone").isNull(), F.col("resultDetail")).otherwise(detail)
    return marked.withColumn("resultDetail", erased).select(reports.columns)


def erase_withdrawn(stores: dict[str, DataFrame], withdrawn: DataFrame, folder: str) -> DataFrame:
    """Write every store without its withdrawn entries to ``folder/<store>`` and list what was erased.

    The list, one row per store and withdrawal with entries, is also kept as ``folder/erased``. The job fails if
    a written store still holds a withdrawn entry.
    """
    spark = withdrawn.sparkSession
    withdrawn.write.parquet(f"{folder}/withdrawals")
    withdrawn = spark.read.parquet(f"{folder}/withdrawals")
    for store, rows in stores.items():
        if store == REPORTS:
            kept = erase_items(rows, withdrawn)
        else:
            address = _address(store)
            kept = rows.join(withdrawn.select(*[c.alias(name) for name, c in address.items()]), list(address), "left_anti").select(rows.columns)
        kept.write.parquet(f"{folder}/{store}")
        if not withdrawn_entries(store, spark.read.parquet(f"{folder}/{store}"), withdrawn).isEmpty():
            raise RuntimeError(f"{store} still holds withdrawn entries")
        erased = withdrawn_entries(store, rows, withdrawn).select(F.lit(store).alias("store"), "barcode", "item_id", "entries")
        erased.write.mode("append").parquet(f"{folder}/erased")
    return spark.read.parquet(f"{folder}/erased")


def consent_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase withdrawn results from copies of the reports, the cell table, the cache and the item rankings."""
    stores = {store: read_table(spark, tables_dir, table) for store, table in STORES.items()}
    folder = work_path(spark, "consent_erasure", f"run-{time.time_ns()}")
    return erase_withdrawn(stores, withdrawals(read_table(spark, tables_dir, "log_lines")), folder)


CONSENT_ERASURE_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + ",\n" + REPORT_ITEMS_SQL + f""",
gone AS (SELECT DISTINCT f[2] AS barcode, f[5] AS item_id FROM typed WHERE type = 'remove' AND f[7] = '{WITHDRAWN}' AND f[2] <> '' AND f[5] <> '')
SELECT 'reports' AS store, barcode, item_id, count(*) AS entries FROM report_items JOIN gone USING (barcode, item_id) GROUP BY ALL
UNION ALL SELECT 'cells', barcode, item_id, count(*) FROM gone JOIN result_cells ON rowkey = item_id || ':' || barcode GROUP BY ALL
UNION ALL SELECT 'cache', barcode, item_id, count(*) FROM gone JOIN cache_entries ON key = 'report:hash:' || barcode AND field = item_id GROUP BY ALL
UNION ALL SELECT 'scores', barcode, item_id, count(*) FROM gone JOIN score_members ON key = 'rank:item:' || item_id AND member = barcode GROUP BY ALL"""
)
