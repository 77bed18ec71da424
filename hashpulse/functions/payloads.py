"""Chart parsing and formatting: posted lists such as ``['#a', '#b']`` and ``[7, 3]``, and text reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    length,
    lit,
    repeat,
    struct,
    to_json,
    when,
    zip_with,
)

_QUOTED_STRING_PATTERN = r"""(?:'[^'\\]*+'|"[^"\\]*+")"""
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"

# Report layout: the separator on either side of the timestamp, and the label column width.
REPORT_SEPARATOR = "-----------"
REPORT_LABEL_WIDTH = 40


def _build_list_pattern(item_pattern: str) -> str:
    # The possessive quantifier stops the regex engine from recursing once per item on long lists.
    return rf"\A *\[ *(?:{item_pattern} *(?:, *{item_pattern} *)*+)?\] *\z"


def decode_labels(field: Column) -> Column:
    """Parse a list of quoted strings into an array, or return null if the field is malformed."""
    labels = from_json(
        field,
        "array<string>",
        {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"},
    )
    return when(field.rlike(_build_list_pattern(_QUOTED_STRING_PATTERN)), labels)


def decode_counts(field: Column) -> Column:
    """Parse a list of integers into an array, or return null if the field is malformed."""
    return when(
        field.rlike(_build_list_pattern(_INTEGER_PATTERN)),
        from_json(field, "array<bigint>"),
    )


def is_valid_chart(
    labels: Column | str = "labels", counts: Column | str = "counts"
) -> Column:
    """Check that both arrays are non-null and have the same length."""
    return coalesce(array_size(labels) == array_size(counts), lit(False))


def topic_label(
    topic: Column | str = "topic", polarity: Column | str = "polarity"
) -> Column:
    """Build a bar label for the sentiment chart, such as ``Music-positive``."""
    return concat_ws("-", topic, polarity)


def format_poll_response(labels: str = "labels", counts: str = "counts") -> Column:
    """Serialize a chart as the JSON response to a dashboard poll."""
    return to_json(struct(col(labels).alias("sLabel"), col(counts).alias("sData")))


def format_report_lines(
    timestamp: Column, labels: Column | str = "labels", counts: Column | str = "counts"
) -> Column:
    """Format one interval's report as a timestamp header followed by one line per label and count."""

    def format_entry(label: Column, count: Column) -> Column:
        padding = repeat(lit(" "), REPORT_LABEL_WIDTH - length(label))
        return concat(label, padding, lit(" "), count.cast("string"))

    header = concat_ws(
        " ", lit(REPORT_SEPARATOR), timestamp.cast("string"), lit(REPORT_SEPARATOR)
    )
    return concat(array(header), zip_with(labels, counts, format_entry))
