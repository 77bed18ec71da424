"""Raw feed parsing. Each delivery holds one JSON payload, which may be malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, posexplode, when

from hashpulse.functions.json_values import (
    json_integer,
    parse_json_object,
    json_string,
    json_time,
)
from hashpulse.functions.text import lines_of
from hashpulse.operators.frames import evaluate_once

STATUS_OK = "ok"
STATUS_NO_TEXT = "no_text"
STATUS_MALFORMED = "malformed"

# Schema for quarantined deliveries that jobs cannot process.
QUARANTINE_SCHEMA = (
    "delivery_id bigint, received_at timestamp_ntz, value string, reason string"
)

# Maps each extractable column to its JSON path and parser.
PAYLOAD_FIELDS = {
    "text": ("text", json_string),
    "lang": ("lang", json_string),
    "msg_id": ("id", json_integer),
    "created_at": ("created_at", json_time),
    "author_id": ("author.id", json_integer),
    "full_text": ("extended.full_text", json_string),
    "deleted_id": ("delete.id", json_integer),
    "missed": ("limit.missed", json_integer),
}


def parse(deliveries: DataFrame, *fields: str) -> DataFrame:
    """Parse the JSON in ``value``, adding ``status``, ``text`` and the requested ``PAYLOAD_FIELDS``.

    The status is 'malformed' if the value is not a single JSON object, 'no_text' if the object has no
    string text field (e.g. notices), and 'ok' otherwise. Missing or wrongly typed fields are null.
    Each payload is parsed once, and bad payloads never fail the job. Supports streaming.
    """
    field_specs = {name: PAYLOAD_FIELDS[name] for name in ("text", *fields)}
    schema_ddl = ", ".join(_build_field_ddl(path) for path, _ in field_specs.values())
    parsed = evaluate_once(
        deliveries, _payload=parse_json_object(col("value"), schema_ddl)
    )
    typed_cols = {
        name: parser(col(f"_payload.{path}"))
        for name, (path, parser) in field_specs.items()
    }
    status = (
        when(isnull("_payload"), STATUS_MALFORMED)
        .when(isnull("text"), STATUS_NO_TEXT)
        .otherwise(STATUS_OK)
    )
    return (
        evaluate_once(parsed, **typed_cols)
        .withColumn("status", status)
        .drop("_payload")
    )


def _build_field_ddl(path: str) -> str:
    name, _, nested_path = path.partition(".")
    return (
        f"`{name}` struct<{_build_field_ddl(nested_path)}>"
        if nested_path
        else f"`{name}` variant"
    )


def explode_lines(messages: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` with one row per ``line``, numbered by a 0-based ``line_no``.

    The counting jobs treat each line as a record, so one message can be counted several times.
    """
    return messages.select(
        "*", posexplode(lines_of(text_col)).alias("line_no", "line")
    ).drop(text_col)
