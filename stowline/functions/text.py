"""Column expressions for strings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    call_function,
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    transform,
    when,
)


def split_words(text: Column) -> Column:
    """Split text into non-empty words on space, tab, CR and LF. Null yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), "[ \t\r\n]+"), "")


def split_names(names: Column) -> Column:
    """Split a comma-separated string into distinct, non-empty items without trimming them."""
    return array_distinct(array_remove(split(names, ","), ""))


def matches_wildcard(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a glob pattern in which ``*`` is the only wildcard."""
    return text.like(re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%"))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def keep_characters(text: Column, character_class: str) -> Column:
    """Keep only characters in a regex class such as ``0-9``. Returns null if none remain."""
    return null_if_empty(regexp_replace(text, f"[^{character_class}]", ""))


def format_plain_number(number: Column) -> Column:
    """Format a float without scientific notation if it fits ``decimal(38,18)`` losslessly."""
    text = number.cast("string")
    decimal_value = text.try_cast("decimal(38,18)")
    formatted = call_function("format_number", decimal_value, lit("0." + "#" * 18))
    return when(
        decimal_value.cast("double") == text.cast("double"), formatted
    ).otherwise(text)


def join_fields(
    fields: Sequence[Column], separator: str, null_value: str = ""
) -> Column:
    """Concatenate fields into an unquoted, delimited line.

    Nulls are written as ``null_value``, and each CR or LF is replaced with a space.
    """
    string_fields = (
        coalesce(field.cast("string"), lit(null_value)) for field in fields
    )
    return regexp_replace(concat_ws(separator, *string_fields), "[\r\n]", " ")


def wrap_line(line: Column, width: int) -> Column:
    """Hard-wrap a line with LF every ``width`` code points, right-trimming it and each chunk."""
    chunks = regexp_extract_all(rtrim(line), lit(f"(?s).{{1,{width}}}"), 0)
    return array_join(transform(chunks, lambda chunk: rtrim(chunk)), "\n")
