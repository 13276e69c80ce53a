"""The wide-column result table, kept as one row per cell version.

A cell is ``(rowkey, family, qualifier, value, version)``. Reports load into it one row
per item and kit (row key ``<item id>:<barcode>``), one cell per field and per genotype.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixline.functions.columns import count_fields, split_fields, stringify
from helixline.operators.items import ALL_SECTIONS, DISEASE_NAMES, accepted_for_load, flatten_items

FAMILY = "info"
CELL_KEY = ("rowkey", "family", "qualifier")

# Qualifiers written for items other than disease risks, and the item field each holds.
STANDARD_QUALIFIERS = (
    ("product", "product_id"),
    ("name", "name"),
    ("result", "result"),
    ("briefResult", "brief_result"),
)
# Qualifiers written for disease-risk items, and the item field each holds.
DISEASE_QUALIFIERS = (
    ("product", "product_id"),
    ("name", "name"),
    ("multiple", "multiple"),
    ("lr", "lr_num"),
    ("mutation", "mutation_advice"),
    ("result", "result_advice"),
)


def _pairs(qualifiers) -> Column:
    return F.array(
        *[F.struct(F.lit(q).alias("qualifier"), stringify(src).alias("value")) for q, src in qualifiers]
    )


def _gene_pairs() -> Column:
    genes = F.filter("genes", lambda g: g["point"].isNotNull() & g["genotype"].isNotNull())
    return F.transform(genes, lambda g: F.struct(g["point"].alias("qualifier"), g["genotype"].alias("value")))


def load_items(reports: DataFrame, sections=None) -> DataFrame:
    """Items the load accepts, from reports that carry a barcode."""
    items = flatten_items(reports.where(F.col("barCode").isNotNull()), sections or ALL_SECTIONS)
    return items.where(accepted_for_load())


def item_cells(items: DataFrame, fields: bool = True, genes: bool = True) -> DataFrame:
    """Candidate cells of accepted items, before collisions are resolved (repeats kept).

    Field cells and genotype cells are generated in one pass over the items.
    """
    is_disease = F.col("section").isin(*DISEASE_NAMES)
    arrays = []
    if fields:
        arrays.append(F.when(is_disease, _pairs(DISEASE_QUALIFIERS)).otherwise(_pairs(STANDARD_QUALIFIERS)))
    if genes:
        arrays.append(_gene_pairs())
    pairs = F.flatten(F.array_compact(F.array(*arrays)))
    rowkey = F.concat(F.col("item_id"), F.lit(":"), F.col("barcode"))
    return items.select(
        "report_id",
        rowkey.alias("rowkey"),
        F.lit(FAMILY).alias("family"),
        F.inline(pairs),
    )


def resolve_collisions(cells: DataFrame) -> DataFrame:
    """One value per cell: where loaded entries collide, the greatest value wins."""
    return cells.groupBy(*CELL_KEY).agg(F.max("value").alias("value"))


def newest_cells(cells: DataFrame) -> DataFrame:
    """The current table: per cell, the greatest version, ties broken by the greatest value."""
    w = F.max(F.struct("version", "value")).alias("w")
    return cells.groupBy(*CELL_KEY).agg(w).select(*CELL_KEY, "w.value", "w.version")


def _row_entries(cells: DataFrame) -> DataFrame:
    return cells.groupBy("rowkey").agg(
        F.sort_array(F.collect_list(F.struct("family", "qualifier", "value"))).alias("entries")
    )


def export_lines(current: DataFrame) -> DataFrame:
    """One text line per row key: the key, a tab, then every value followed by a tab.

    Values follow family and qualifier order; qualifier names are not written.
    """
    rows = _row_entries(current)
    values = F.array_join(F.transform("entries", lambda e: F.concat(e["value"], F.lit("\t"))), "")
    return rows.select("rowkey", F.concat(F.col("rowkey"), F.lit("\t"), values).alias("line"))


def row_maps(current: DataFrame) -> DataFrame:
    """Each row as a map from ``family:qualifier`` to its current value."""
    rows = current.groupBy("rowkey").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat("family", F.lit(":"), "qualifier"), F.col("value")))
        ).alias("cells")
    )
    return rows.select("rowkey", "cells", F.size("cells").alias("cell_count"))


def cell_drift(candidates: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells where a load and the table disagree: only_loaded, only_table or changed.

    ``candidates`` are a load's cells before collisions are resolved; ``cells`` are the
    table's stored cell versions. Both are unioned and reduced in one aggregation per cell:
    the load's value is the greatest candidate and the table's the newest version, so the
    comparison costs a single shuffle and no join.
    """
    newest_type = "struct<version:bigint,value:string>"
    loaded = candidates.select(
        *CELL_KEY, F.col("value").alias("_loaded"), F.lit(None).cast(newest_type).alias("_stored")
    )
    stored = cells.select(
        *CELL_KEY, F.lit(None).cast("string").alias("_loaded"), F.struct("version", "value").alias("_stored")
    )
    both = loaded.unionByName(stored).groupBy(*CELL_KEY).agg(
        F.max("_loaded").alias("loaded_value"), F.max("_stored").alias("_newest")
    )
    status = (
        F.when(F.col("_newest").isNull(), "only_loaded")
        .when(F.col("loaded_value").isNull(), "only_table")
        .when(F.col("loaded_value") != F.col("_newest.value"), "changed")
    )
    return both.select(
        *CELL_KEY, status.alias("status"), "loaded_value", F.col("_newest.value").alias("table_value")
    ).where(F.col("status").isNotNull())


def before_after_lines(lines: DataFrame) -> DataFrame:
    """Split before/after status lines: row key, before, after, the field count and a reject reason."""
    parsed = lines.withColumn("field_count", count_fields("value")).withColumn("_f", split_fields("value"))
    reason = F.when(F.col("field_count") < 3, "too_few_fields").when(F.get("_f", 0) == "", "empty_rowkey")
    return parsed.withColumn("reason", reason)


def before_after_cells(parsed: DataFrame, version) -> DataFrame:
    """Two cells per usable line; where row keys repeat, the greatest value wins per cell."""
    good = parsed.where(F.col("reason").isNull())
    cells = good.select(
        F.get("_f", 0).alias("rowkey"),
        F.lit(FAMILY).alias("family"),
        F.inline(
            F.array(
                F.struct(F.lit("before").alias("qualifier"), F.get("_f", 1).alias("value")),
                F.struct(F.lit("after").alias("qualifier"), F.get("_f", 2).alias("value")),
            )
        ),
    )
    return resolve_collisions(cells).withColumn("version", F.lit(version).cast("bigint"))


def sort_cells(cells: DataFrame, partitions: int | None = None) -> DataFrame:
    """Sort cells globally by row key then cell, into disjoint key ranges (one per file).

    Without ``partitions``, adaptive execution merges ranges until each has the advisory size.
    """
    order = ("rowkey", "family", "qualifier")
    ranges = cells.repartitionByRange(partitions, *order) if partitions else cells.repartitionByRange(*order)
    return ranges.sortWithinPartitions(*order)
