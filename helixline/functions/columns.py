"""Scalar column expressions shared by the report, log and table jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class: any character that is not white space in Java's sense
# (space, tab, line breaks, U+3000 and the other Unicode space separators).
_NOT_WHITESPACE = r"\P{javaWhitespace}"

# A strict integer: optional sign, then ASCII digits only; the range check is the cast.
_STRICT_INT = r"^[+-]?[0-9]+\z"


def non_blank(col: Column | str) -> Column:
    """True when the value holds at least one non-white-space character; null counts as blank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(_NOT_WHITESPACE), F.lit(False))


def _strip_trailing(c: Column, sep: str) -> Column:
    """Remove every ``sep`` at the end of the text (a plain trim for one-character separators)."""
    if len(sep) == 1:
        return F.rtrim(c, F.lit(sep))
    return F.regexp_replace(c, f"(?:{re.escape(sep)})+\\z", "")


def split_fields(col: Column | str, sep: str = "\t") -> Column:
    """Split a line at every ``sep`` after removing all separators at its end.

    This mirrors a Java ``String.split`` without limit: trailing empty fields vanish, and a
    line that is empty after the removal has no fields at all. Everything else, carriage
    returns and spaces included, stays part of the fields.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = _strip_trailing(c, sep)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, re.escape(sep)))


def count_fields(col: Column | str, sep: str = "\t") -> Column:
    """How many fields ``split_fields`` gives, counted without splitting.

    Filters on the layout use this count, so lines are split only where their fields are
    used (a filter would otherwise repeat the split the projection does).
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = _strip_trailing(c, sep)
    separators = (F.length(stripped) - F.length(F.replace(stripped, F.lit(sep), F.lit("")))) / len(sep)
    return F.when(stripped == "", F.lit(0)).otherwise(separators + 1).cast("int")


def field_count(fields: Column | str) -> Column:
    c = F.col(fields) if isinstance(fields, str) else fields
    return F.size(c)


def stringify(col: Column | str) -> Column:
    """The value as text, with null becoming the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def json_array(fields: Column | str) -> Column:
    """Render an array of strings as a JSON array."""
    c = F.col(fields) if isinstance(fields, str) else fields
    return F.to_json(c)




def strict_int(col: Column | str) -> Column:
    """Type a text field as a 32-bit integer: padding, words and overflow give null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_STRICT_INT), c.try_cast("int"))


# Length in UTF-16 code units: a character outside the Basic Multilingual Plane counts 2.
utf16_length_sql = "CAST(octet_length(encode({arg}, 'UTF-16BE')) DIV 2 AS INT)"


def utf16_length(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")
