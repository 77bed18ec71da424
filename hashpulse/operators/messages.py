"""Transformations on the message archive, which has one row per delivery of a message."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    explode,
    size,
    sort_array,
    when,
)

from hashpulse.functions.text import message_tags
from hashpulse.operators.frames import first_per_key
from hashpulse.operators.terms import TermList

ENGLISH = ("en",)


class BoundingBox(NamedTuple):
    """A longitude/latitude bounding box with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def holds(self, geo: Column) -> Column:
        """Return whether the box contains the point, or null if either coordinate is missing."""
        is_inside = geo["lon"].between(self.west, self.east) & geo["lat"].between(
            self.south, self.north
        )
        return when(geo["lon"].isNotNull() & geo["lat"].isNotNull(), is_inside)


# The default area of interest.
AREA_OF_INTEREST = BoundingBox(west=-130, south=-20, east=100, north=50)


def in_languages(languages: Sequence[str] = ENGLISH) -> Column:
    """Return whether ``lang`` exactly matches one of the language codes."""
    return col("lang").isin(list(languages))


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``msg_id``, ``received_at`` and the given columns from each message's earliest delivery.

    The columns are evaluated before the shuffle, so pass derived values (e.g. tags) rather than the
    whole text. Apply filters after deduplication, since a later delivery may differ from the first.
    """
    return first_per_key(
        messages.select("msg_id", "received_at", *columns), ["msg_id"], ["received_at"]
    )


def explode_message_tags(
    messages: DataFrame, *columns: str, once_per_message: bool = False
) -> DataFrame:
    """Return one row per ``tag`` in the earliest delivery of each message, with the given columns."""
    tags = (
        array_distinct(message_tags("text"))
        if once_per_message
        else message_tags("text")
    )
    deduplicated = deduplicate_messages(messages, *columns, tags.alias("tags"))
    return deduplicated.select("msg_id", *columns, explode("tags").alias("tag"))


def filter_by_subscription(
    messages: DataFrame, terms: TermList, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Return the messages that match a subscription, with the ``terms`` found in the text or full text.

    ``in_text`` is false when the terms appear only in the part removed by truncation. The counting
    jobs receive such a message but find no matches in it.
    """
    masked_text_cols = {
        name: when(in_languages(languages), col(name)) for name in ("text", "full_text")
    }
    with_matches = terms.with_contained(
        messages.withColumns(masked_text_cols), "text", "visible"
    )
    with_matches = terms.with_contained(with_matches, "full_text", "hidden")
    return (
        deduplicate_messages(
            with_matches,
            sort_array(array_union("visible", "hidden")).alias("terms"),
            (size("visible") > 0).alias("in_text"),
        )
        .filter(size("terms") > 0)
        .drop("received_at")
    )
