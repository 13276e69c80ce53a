"""Delimited text without quoting, typed by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixline.functions.columns import count_fields, split_fields, strict_int


def read_delimited(lines: DataFrame, columns, sep: str = ",", col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split lines at every ``sep`` (no quoting; trailing separators dropped) and type fields
    by position. ``columns`` is a sequence of ``(name, type)`` with type ``int`` or ``string``;
    further fields are ignored.

    Returns ``(typed, rejects)``: rejects keep the line as given with the first reason that
    applies, ``too_few_fields`` or ``bad_<name>`` for an integer field that is not an optional
    sign followed by ASCII digits within the 32-bit range.
    """
    parsed = lines.withColumn("_f", split_fields(col, sep))
    typed_cols = []
    reason = F.when(count_fields(col, sep) < len(columns), F.lit("too_few_fields"))
    for i, (name, kind) in enumerate(columns):
        raw = F.get("_f", i)
        if kind == "int":
            value = strict_int(raw)
            reason = reason.when(value.isNull(), F.lit(f"bad_{name}"))
        else:
            value = raw.cast(kind)
        typed_cols.append(value.alias(name))
    checked = parsed.select("*", *typed_cols, reason.alias("reason"))
    typed = checked.where(F.col("reason").isNull()).select(*[name for name, _ in columns])
    rejects = checked.where(F.col("reason").isNotNull()).drop("_f", *[name for name, _ in columns])
    return typed, rejects
