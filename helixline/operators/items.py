"""Unnesting report documents into flat item rows, and the rules that accept items.

A report holds nine item lists under ``resultDetail``: three disease-risk tiers, the drug,
trait, inherited and nutrition lists, the fitness categories, and each category's details.
All nine are unnested in one pass over the report (one scan, no union), and only the leaves
a job needs are carried, so the scan can skip the rest of each element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixline.functions.columns import non_blank

DISEASE_SECTIONS = (
    ("disease_high", "resultDetail.diseaseResult.highDiseaseResultDetails"),
    ("disease_avg", "resultDetail.diseaseResult.avgDiseaseResultDetails"),
    ("disease_low", "resultDetail.diseaseResult.lowDiseaseResultDetails"),
)
STANDARD_SECTIONS = (
    ("drug", "resultDetail.drugResult.drugResultDetails"),
    ("trait", "resultDetail.traitResult.traitResultDetails"),
    ("inherited", "resultDetail.inheritedResult.inheritedResultDetails"),
    ("nutrition", "resultDetail.nutritionResult.nutritionResultDetails"),
)
FITNESS_CATEGORIES = "resultDetail.fitnessResult.fitnessCategoryResults"
FITNESS_DETAILS = "fitnessResultDetails"

DISEASE_NAMES = tuple(name for name, _ in DISEASE_SECTIONS)
STANDARD_NAMES = tuple(name for name, _ in STANDARD_SECTIONS)
ALL_SECTIONS = DISEASE_NAMES + STANDARD_NAMES + ("fitness_category", "fitness_detail")

GENES_TYPE = "array<struct<point:string,genotype:string>>"

# Output field -> (source leaf in a disease element, source leaf in any other element).
_LEAVES = {
    "item_id": ("_id", "_id"),
    "name": ("name", "name"),
    "result": (None, "result"),
    "brief_result": (None, "changeBriefResult"),
    "multiple": ("multiple", None),
    "lr_num": ("lrNum", None),
    "mutation_advice": ("mutationAdvice", None),
    "result_advice": ("resultAdvice", None),
    "genes": ("myGnePoint", "myGnePoint"),
}
ITEM_FIELDS = ("section", "category_id") + tuple(_LEAVES)


def _not_null(x: Column) -> Column:
    return x.isNotNull()


def _typed_null(field: str) -> Column:
    return F.lit(None).cast(GENES_TYPE if field == "genes" else "string")


def _element_struct(element: Column, section: str, disease: bool, fields, category_id: Column | None):
    parts = []
    for field in fields:
        if field == "section":
            parts.append(F.lit(section).alias("section"))
        elif field == "category_id":
            parts.append((category_id if category_id is not None else _typed_null(field)).alias(field))
        else:
            leaf = _LEAVES[field][0 if disease else 1]
            parts.append((element[leaf] if leaf else _typed_null(field)).alias(field))
    return F.struct(*parts)


def _mapper(section: str, disease: bool, fields, category_id: Column | None = None):
    def build(element: Column) -> Column:
        return _element_struct(element, section, disease, fields, category_id)

    return build


def _details_mapper(fields):
    def per_category(category: Column) -> Column:
        details = F.filter(category[FITNESS_DETAILS], _not_null)
        return F.transform(details, _mapper("fitness_detail", False, fields, category["_id"]))

    return per_category


def _leaf_mapper(path: str, section: str, disease: bool, fields, category_id: Column | None = None):
    """Build an element's struct from the list's per-leaf arrays, by position."""

    def build(_anchor: Column, i: Column) -> Column:
        parts = []
        for field in fields:
            if field == "section":
                parts.append(F.lit(section).alias("section"))
            elif field == "category_id":
                parts.append((category_id if category_id is not None else _typed_null(field)).alias(field))
            else:
                leaf = _LEAVES[field][0 if disease else 1]
                parts.append((F.col(f"{path}.{leaf}")[i] if leaf else _typed_null(field)).alias(field))
        return F.struct(*parts)

    return build


def _anchor_leaf(disease: bool, fields) -> str:
    for field in fields:
        if field in _LEAVES and _LEAVES[field][0 if disease else 1]:
            return _LEAVES[field][0 if disease else 1]
    return "_id"


def item_array(sections=ALL_SECTIONS, fields=ITEM_FIELDS, prune: bool = False) -> Column:
    """One array holding every non-null element of the chosen lists, as uniform structs.

    Missing sections and null lists contribute nothing; a fitness detail is kept whatever its
    category holds. With ``prune`` each list is read through the per-leaf arrays of just the
    fields asked for, so Parquet skips every other leaf (genotype lists included); a null
    element then appears as a struct of nulls, which suits jobs that drop items without an
    id. Details inside categories are always read whole: a list nested in a list cannot be
    narrowed to single leaves.
    """
    arrays = []
    for name, path in DISEASE_SECTIONS + STANDARD_SECTIONS:
        if name not in sections:
            continue
        disease = name in DISEASE_NAMES
        if prune:
            anchor = F.col(f"{path}.{_anchor_leaf(disease, fields)}")
            arrays.append(F.transform(anchor, _leaf_mapper(path, name, disease, fields)))
        else:
            arrays.append(F.transform(F.filter(F.col(path), _not_null), _mapper(name, disease, fields)))
    if "fitness_category" in sections:
        if prune:
            anchor = F.col(f"{FITNESS_CATEGORIES}.{_anchor_leaf(False, fields)}")
            arrays.append(F.transform(anchor, _leaf_mapper(FITNESS_CATEGORIES, "fitness_category", False, fields)))
        else:
            categories = F.filter(F.col(FITNESS_CATEGORIES), _not_null)
            arrays.append(F.transform(categories, _mapper("fitness_category", False, fields)))
    if "fitness_detail" in sections:
        if prune:
            per_category = F.col(f"{FITNESS_CATEGORIES}.{FITNESS_DETAILS}")
            category_ids = F.col(f"{FITNESS_CATEGORIES}._id")

            def details_of(details: Column, i: Column) -> Column:
                return F.transform(
                    F.filter(details, _not_null), _mapper("fitness_detail", False, fields, category_ids[i])
                )

            arrays.append(F.flatten(F.array_compact(F.transform(per_category, details_of))))
        else:
            categories = F.filter(F.col(FITNESS_CATEGORIES), _not_null)
            arrays.append(F.flatten(F.array_compact(F.transform(categories, _details_mapper(fields)))))
    return F.flatten(F.array_compact(F.array(*arrays)))


def flatten_items(reports: DataFrame, sections=ALL_SECTIONS, fields=ITEM_FIELDS, report_cols=None,
                  prune: bool = False) -> DataFrame:
    """One row per item of the chosen sections, repeats kept (an implicit UNION ALL of the lists).

    ``report_cols`` maps output names to report-level columns carried onto every item;
    ``prune`` is as for ``item_array``.
    """
    report_cols = report_cols or {
        "report_id": "_id",
        "barcode": "barCode",
        "product_id": "productId",
    }
    carried = [F.col(src).alias(dst) for dst, src in report_cols.items()]
    return reports.select(*carried, F.inline(item_array(sections, fields, prune)))


def current_reports(reports: DataFrame) -> DataFrame:
    """Each kit's current report: the latest created, then that with the greatest id."""
    known = reports.where(F.col("barCode").isNotNull())
    latest = known.groupBy("barCode").agg(F.max(F.struct("creationTime", "_id")).alias("_c")).select("barCode", "_c._id")
    return known.join(latest, ["barCode", "_id"], "left_semi")


def disease_label(mutation_advice: Column, result_advice: Column) -> Column:
    """The result a disease item is counted under: mutation advice (null as empty), then a
    comma and the result advice when that is present. Advice alone keeps its leading comma."""
    return F.concat(
        F.coalesce(mutation_advice, F.lit("")),
        F.coalesce(F.concat(F.lit(","), result_advice), F.lit("")),
    )


LABEL_FIELDS = ("section", "item_id", "name", "result", "mutation_advice", "result_advice")


def labelled_items(reports: DataFrame, report_cols=None) -> DataFrame:
    """Items of all nine lists with the distribution's result label in ``result``.

    Only ids, names and result leaves are read (genotype lists are skipped by the scan); an
    item without an id is dropped by every job that uses the labels.
    """
    items = flatten_items(reports, ALL_SECTIONS, LABEL_FIELDS, report_cols, prune=True)
    is_disease = F.col("section").isin(*DISEASE_NAMES)
    label = F.when(is_disease, disease_label(F.col("mutation_advice"), F.col("result_advice"))).otherwise(
        F.col("result")
    )
    return items.withColumn("result", label).drop("mutation_advice", "result_advice")


def accepted_for_distribution() -> Column:
    """Items the distribution counts: non-blank id, name and (labelled) result."""
    return non_blank("item_id") & non_blank("name") & non_blank("result")


def accepted_for_load(section: Column | None = None) -> Column:
    """Items the cell load writes: non-blank id and name, and a non-blank result unless disease."""
    section = F.col("section") if section is None else section
    return (
        non_blank("item_id")
        & non_blank("name")
        & (section.isin(*DISEASE_NAMES) | non_blank("result"))
    )


def distribution_items(reports: DataFrame, report_cols=None, strict: bool = False) -> DataFrame:
    """Accepted, labelled items: the input of every result distribution.

    With ``strict`` the job fails on the first item that would be rejected, instead of
    leaving it out (the reasons are listed by ``operators.rejects.report_rejects``).
    """
    items = labelled_items(reports, report_cols)
    accepted = accepted_for_distribution()
    if strict:
        failure = F.raise_error(F.concat(F.lit("rejected item: "), F.coalesce(F.col("item_id"), F.lit("<null id>"))))
        return items.where(F.when(accepted, F.lit(True)).otherwise(failure.cast("boolean")))
    return items.where(accepted)
