"""Reports, items and genotype entries the jobs cannot use, each with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixline.functions.columns import non_blank
from helixline.operators.items import DISEASE_NAMES, disease_label, item_array

REJECT_COLUMNS = ("purpose", "report_id", "section", "item_id", "point", "reason")


def _null() -> Column:
    return F.lit(None).cast("string")


def _row(purpose: str, section: Column, item_id: Column, point: Column, reason: Column) -> Column:
    return F.struct(
        F.lit(purpose).alias("purpose"),
        section.alias("section"),
        item_id.alias("item_id"),
        point.alias("point"),
        reason.alias("reason"),
    )


def report_rejects(reports: DataFrame, purposes=("distribution", "load")) -> DataFrame:
    """Rejects of the distribution and of the cell load, from one scan with no shuffle.

    Report level: no_result_detail (both purposes), no_barcode (load). Item level, first
    reason that applies: blank_id, blank_name, blank_result (the distribution checks the
    labelled result of every item; the load checks the result of non-disease items only).
    Genotype level (load): bad_genotype for an entry of an accepted item whose point or
    genotype is null, a null entry included. Every reject of a report is generated from
    that report's row, so nothing is joined or grouped.
    """
    load = "load" in purposes
    distribution = "distribution" in purposes
    fields = ("section", "item_id", "name", "result", "mutation_advice", "result_advice") + (("genes",) if load else ())
    no_detail = F.col("resultDetail").isNull()
    no_barcode = F.col("barCode").isNull()

    def dist_reason(x: Column) -> Column:
        label = F.when(x["section"].isin(*DISEASE_NAMES), disease_label(x["mutation_advice"], x["result_advice"])).otherwise(
            x["result"]
        )
        return (
            F.when(~non_blank(x["item_id"]), "blank_id")
            .when(~non_blank(x["name"]), "blank_name")
            .when(~non_blank(label), "blank_result")
        )

    def load_reason(x: Column) -> Column:
        return (
            F.when(~non_blank(x["item_id"]), "blank_id")
            .when(~non_blank(x["name"]), "blank_name")
            .when(~x["section"].isin(*DISEASE_NAMES) & ~non_blank(x["result"]), "blank_result")
        )

    items = item_array(fields=fields)
    parts = []
    if distribution:
        parts.append(F.array(F.when(no_detail, _row("distribution", _null(), _null(), _null(), F.lit("no_result_detail")))))
        parts.append(
            F.transform(items, lambda x: F.when(dist_reason(x).isNotNull(), _row("distribution", x["section"], x["item_id"], _null(), dist_reason(x))))
        )
    if load:
        parts.append(
            F.array(
                F.when(no_detail, _row("load", _null(), _null(), _null(), F.lit("no_result_detail"))),
                F.when(no_barcode, _row("load", _null(), _null(), _null(), F.lit("no_barcode"))),
            )
        )
        loadable = F.when(~no_barcode, items)
        parts.append(
            F.transform(loadable, lambda x: F.when(load_reason(x).isNotNull(), _row("load", x["section"], x["item_id"], _null(), load_reason(x))))
        )

        def bad_genes(x: Column) -> Column:
            bad = F.filter(x["genes"], lambda g: g.isNull() | g["point"].isNull() | g["genotype"].isNull())
            rows = F.transform(bad, lambda g: _row("load", x["section"], x["item_id"], g["point"], F.lit("bad_genotype")))
            return F.when(load_reason(x).isNull(), rows)

        parts.append(F.flatten(F.array_compact(F.transform(F.filter(loadable, lambda x: load_reason(x).isNull()), bad_genes))))
    rows = F.array_compact(F.flatten(F.array_compact(F.array(*parts))))
    exploded = reports.select(F.col("_id").alias("report_id"), F.inline(rows))
    return exploded.select(*REJECT_COLUMNS)
