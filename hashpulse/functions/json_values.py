"""Strictly typed JSON parsing and JSON-encoded literals."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_substr,
    schema_of_variant,
    substring,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def parse_json_object(value: Column, fields_ddl: str) -> Column:
    """Parse ``value`` into a struct of ``fields_ddl``, or return null unless it is exactly one valid JSON object.

    ``from_json`` stops after the first value and would accept ``{...} junk``. To reject trailing content,
    the input is wrapped in an array whose second element, a sentinel, must also be parsed.
    Declare a field as ``variant`` to check its JSON type; a ``string`` field accepts any type.
    """
    sentinel = xxhash64(value)
    wrapped = concat(
        lit("["), value, lit(',{"_end":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}, _end bigint>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(elements: Column) -> Column:
        return when(get(elements, 1)["_end"] == sentinel, get(elements, 0))

    # Bind the result to a lambda variable so it can be referenced twice but is parsed only once.
    return transform(array(parsed), unwrap_if_valid)[0]


def json_string(value: Column) -> Column:
    """Cast a variant to ``string`` if it is a JSON string, otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Cast a variant to ``bigint`` if it is a JSON integer that fits in 64 bits, otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_time(value: Column) -> Column:
    """Parse a variant formatted like "2024-01-31T23:59:59Z" as ``timestamp_ntz``, or return null if invalid."""
    timestamp_str = regexp_substr(value.try_cast("string"), lit(_UTC_TIMESTAMP_PATTERN))
    return substring(timestamp_str, 1, 19).try_cast("timestamp_ntz")


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal. ``lit`` would build one expression per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)
