"""Strict parsing of JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, json_array_length, lit, when

from stowline.functions.evaluation import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_json_object(
    text: Column, struct_type: str, exact_types: bool = False
) -> Column:
    """Parse a string containing exactly one valid JSON object, or return null otherwise.

    Fields that do not match their declared type become null. With ``exact_types``, a type
    mismatch makes the whole result null.

    ``from_json`` alone ignores trailing content, returns partial results for malformed documents
    and turns other failures into a struct of nulls, indistinguishable from ``{}``. To avoid this,
    the text is first validated as a single JSON array element, then parsed as a nested field.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    wrapped_json = concat(lit('{"document":'), text, lit("}"))
    parsed = from_json(
        wrapped_json, f"document {struct_type}, misfit string", _STRICT_JSON_OPTIONS
    )
    if exact_types:
        parsed = bind_once(
            parsed, lambda result: when(result["misfit"].isNull(), result)
        )
    return when(is_single_value, parsed["document"])
