"""Report-log lines: layouts by field count, keyed log documents and removal summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixline.functions.columns import count_fields, json_array, split_fields

# Log layouts, told apart by their number of tab-separated fields:
# (type, field count, barcode position, item id position or None).
LAYOUTS = (
    ("item_count", 13, 0, None),
    ("remove", 8, 1, 4),
    ("inherit", 9, 1, 3),
)
# A removal pair comes from any line with at least this many fields: barcode, item name positions.
REMOVAL_MIN_FIELDS = 7
REMOVAL_BARCODE = 1
REMOVAL_ITEM = 5


def classify(lines: DataFrame, col: str = "value", layouts=LAYOUTS) -> DataFrame:
    """Add ``_f`` (the fields), ``field_count`` and ``type`` (null for unknown layouts).

    The count and type come from a trim and a character count, so a filter on the type runs
    before, and without, the split; only kept lines are split into fields.
    """
    with_fields = lines.withColumn("field_count", count_fields(col)).withColumn("_f", split_fields(col))
    type_col: Column | None = None
    for name, count, _, _ in layouts:
        cond = F.col("field_count") == count
        type_col = F.when(cond, name) if type_col is None else type_col.when(cond, name)
    return with_fields.withColumn("type", type_col)


def _pick(layouts, index: int) -> Column:
    expr = None
    for name, _, barcode_pos, item_pos in layouts:
        pos = (barcode_pos, item_pos)[index]
        value = F.get("_f", pos) if pos is not None else F.lit(None).cast("string")
        cond = F.col("type") == name
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def documents(typed: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """One keyed document per typed line: ``uniq_id`` is barcode + type + item id, unseparated.

    Lines of unknown layout are dropped. ``content`` renders every field as a JSON array.
    """
    known = typed.where(F.col("type").isNotNull())
    barcode = _pick(layouts, 0)
    item = _pick(layouts, 1)
    return known.select(
        "*",
        barcode.alias("barcode"),
        item.alias("item_id"),
    ).select(
        "*",
        F.concat(F.col("barcode"), F.col("type"), F.coalesce(F.col("item_id"), F.lit(""))).alias("uniq_id"),
        json_array("_f").alias("content"),
    )


DOCUMENT_FIELDS = ("type", "barcode", "item_id", "content")


def latest_documents(docs: DataFrame, order: str, fields=DOCUMENT_FIELDS) -> DataFrame:
    """One document per ``uniq_id``: the one with the greatest ``order`` (line id or sequence).

    Only ``fields`` are shuffled and kept.
    """
    w = F.max(F.struct(F.col(order), *fields)).alias("w")
    return docs.groupBy("uniq_id").agg(w).select(
        "uniq_id", *[F.col(f"w.{c}").alias(c) for c in fields], F.col(f"w.{order}").alias(order)
    )


def winning_documents(lines: DataFrame, order, flags=()) -> DataFrame:
    """One document per ``uniq_id``: that of the line with the greatest ``order`` columns, then the greatest line.

    Only the id and the line are shuffled; the winner is parsed afterwards. ``flags`` are boolean
    columns that hold for a document if they do for any of its lines.
    """
    keyed = documents(classify(lines)).select("uniq_id", *order, "value", *flags)
    won = keyed.groupBy("uniq_id").agg(F.max(F.struct(*order, "value")).alias("_w"), *[F.bool_or(f).alias(f) for f in flags])
    return documents(classify(won.select("_w.*", *flags)))


# Own-time field of each layout.
TIME_POSITIONS = {"item_count": 12, "remove": 0, "inherit": 0}


def log_time() -> Column:
    """The time field of a classified line, as written."""
    return F.coalesce(*[F.when(F.col("type") == name, F.get("_f", at)) for name, at in TIME_POSITIONS.items()])


def removal_pairs(lines: DataFrame, col: str = "value") -> DataFrame:
    """(barcode, item) from every line with enough fields, whatever its layout."""
    return (
        lines.where(count_fields(col) >= REMOVAL_MIN_FIELDS)
        .withColumn("_f", split_fields(col))
        .withColumn("barcode", F.get("_f", REMOVAL_BARCODE))
        .withColumn("item", F.get("_f", REMOVAL_ITEM))
        .drop("_f")
    )


def distinct_removals(pairs: DataFrame, group=("barcode",)) -> DataFrame:
    """Each (barcode, item) pair once."""
    return pairs.select(*group, "item").dropDuplicates()


def removal_summaries(pairs: DataFrame, group=("barcode",)) -> DataFrame:
    """Per barcode: its distinct items sorted by code point, and how many there are.

    ``collect_set`` deduplicates map-side, and a barcode's set is bounded by the item catalog.
    """
    summary = pairs.groupBy(*group).agg(F.sort_array(F.collect_set("item")).alias("items"))
    return summary.select(*group, F.size("items").cast("int").alias("count"), "items")


def decoded_bodies(events: DataFrame) -> DataFrame:
    """Event bodies as text lines; malformed UTF-8 becomes U+FFFD instead of failing."""
    text = F.col("body").cast("string")
    return events.withColumn("value", F.make_valid_utf8(text)).withColumn("malformed", ~F.is_valid_utf8(text))
