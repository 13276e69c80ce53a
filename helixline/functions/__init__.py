"""Column-level helpers: built-in Spark expressions only, so they stay inside generated code."""

from helixline.functions.columns import (
    count_fields,
    field_count,
    json_array,
    non_blank,
    split_fields,
    strict_int,
    stringify,
    utf16_length,
    utf16_length_sql,
)
from helixline.functions.glob import glob_to_regex

__all__ = [
    "count_fields",
    "field_count",
    "glob_to_regex",
    "json_array",
    "non_blank",
    "split_fields",
    "strict_int",
    "stringify",
    "utf16_length",
    "utf16_length_sql",
]
