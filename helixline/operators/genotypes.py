"""Genotypes of kits, gathered from the items of all their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixline.functions.columns import non_blank
from helixline.operators.items import ALL_SECTIONS, flatten_items


def kit_genotypes(reports: DataFrame) -> DataFrame:
    """One row per locus (``point``) and kit with its least and greatest readable genotype.

    Genotypes are readable when they are two letters out of A, C, G and T; their order is ignored. ``low`` and
    ``high`` are null where a kit has none, and differ where it has several.
    """
    items = flatten_items(reports.where(F.col("barCode").isNotNull()), ALL_SECTIONS, ("genes",), {"barcode": "barCode"})
    entries = items.select("barcode", F.inline("genes")).where(non_blank("point"))
    first, second = F.substring("genotype", 1, 1), F.substring("genotype", 2, 1)
    readable = F.when(F.col("genotype").rlike(r"^[ACGT]{2}\z"), F.concat(F.least(first, second), F.greatest(first, second)))
    return entries.groupBy("point", "barcode").agg(F.min(readable).alias("low"), F.max(readable).alias("high"))
