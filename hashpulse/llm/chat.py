"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <|im_start|>user
    first turn<|im_sep|>next turn of the same role<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Consecutive turns with the same role are merged into one message. Every special token starts with ``<|``,
which never appears in escaped text. This prevents turn injection and lets every turn be parsed back.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    floor,
    get,
    isnull,
    lag,
    lead,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zeroifnull,
    zip_with,
)

from hashpulse.operators.frames import broadcast_if_small, evaluate_once, bind_once
from hashpulse.session import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# Conversations with more turns than this are split into parts and formatted in parallel.
TURNS_PER_PART = 4096

# Number of array elements per block when computing prefix sums.
_PREFIX_SUM_BLOCK_SIZE = 128


def escape(text: Column) -> Column:
    """Add a backslash between each ``<`` and ``|`` that are adjacent or separated only by backslashes."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per conversation part with ``conv_id``, ``part``, ``formatted`` text and ``loss_spans``.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``. Each turn whose role is in ``loss_roles``
    gets a span over its escaped text, with a zero-based ``start`` and a ``length`` in code points.

    Rows are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are preserved.
    Null roles and texts are treated as empty strings, and rows with a null ``conv_id`` form one conversation.

    Conversations with more than ``turns_per_part`` rows are flagged ``is_split`` and split into equal-width
    turn ranges averaging that many rows. Each part gets its own row, with spans relative to the start of the part.
    Concatenating the texts in ``part`` order reproduces the full text. Unsplit conversations have ``part`` 0.
    Rows with the same turn number stay in one part. If a part starts mid-message, ``role_before`` is that message's role.
    """
    parts_df = _split_conversations(
        turns_df.select("conv_id", "turn", "role", "text"), turns_per_part
    )
    parts_df = evaluate_once(
        parts_df, messages=_merge_consecutive_turns(col("turns"))
    ).drop("turns")
    segments = transform(
        "messages", lambda message, index: _build_segments(message, index, loss_roles)
    )
    parts_df = evaluate_once(parts_df, segments=flatten(segments))
    rendered = transform(
        "segments",
        lambda segment: concat(segment["lead"], segment["text"], segment["tail"]),
    )
    parts_df = evaluate_once(
        parts_df, widths=transform(rendered, lambda segment: length(segment))
    )
    spans = zip_with("segments", "starts", _loss_span)
    key_cols = ["conv_id", "part", "is_split", "role_before"]
    return _with_start_offsets(parts_df).select(
        *key_cols,
        array_join(rendered, "").alias("formatted"),
        array_compact(spans).alias("loss_spans"),
    )


def _split_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect the sorted ``turns`` of each ``part``, with ``is_split``, ``role_before`` and ``role_after``.

    Long conversations are detected without reading the text column.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sort_keys = [isnull("turn"), "turn", role]
    sorted_turns = sort_array(collect_list(struct(*sort_keys, text))).alias("turns")
    stats_aggs = [
        F.count("*").alias("count"),
        F.min("turn").alias("first"),
        F.max("turn").cast("double").alias("last"),
    ]
    stats_df = turns_df.groupBy(col("conv_id").alias("long_id")).agg(*stats_aggs)
    long_convs_df = materialize(stats_df.filter(col("count") > turns_per_part))
    if long_convs_df.isEmpty():
        null_roles = dict.fromkeys(
            ["role_before", "role_after"], lit(None).cast("string")
        )
        unsplit_df = turns_df.groupBy("conv_id").agg(sorted_turns)
        return unsplit_df.withColumns(
            {"part": lit(0).cast("bigint"), "is_split": lit(False), **null_roles}
        )
    part_width = (col("last") - col("first") + 1) * turns_per_part / col("count")
    part = zeroifnull(floor((coalesce("turn", "last") - col("first")) / part_width))
    df = turns_df.join(
        broadcast_if_small(long_convs_df),
        col("conv_id").eqNullSafe(col("long_id")),
        "left",
    )
    df = df.withColumns({"part": part, "is_split": col("count").isNotNull()})

    boundary_aggs = [
        F.min(struct(*sort_keys))["role"].alias("opening"),
        F.max(struct(*sort_keys))["role"].alias("closing"),
    ]
    boundaries_df = (
        df.filter("is_split")
        .groupBy("long_id", col("part").alias("long_part"))
        .agg(*boundary_aggs)
    )
    window = Window.partitionBy("long_id").orderBy("long_part")
    adjacent_roles = {
        "role_before": lag("closing").over(window),
        "role_after": lead("opening").over(window),
    }
    roles_df = broadcast_if_small(
        materialize(
            boundaries_df.withColumns(adjacent_roles).drop("opening", "closing")
        )
    )
    is_same_part = col("conv_id").eqNullSafe(col("long_id")) & (
        col("part") == col("long_part")
    )
    return (
        df.groupBy("conv_id", "part", "is_split")
        .agg(sorted_turns)
        .join(roles_df, is_same_part, "left")
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into message structs of ``role`` and ``texts``."""

    def index_if_run_start(turn: Column, index: Column) -> Column:
        return when(~turn["role"].eqNullSafe(get(turns, index - 1)["role"]), index)

    def build_message(start: Column, end: Column) -> Column:
        run = F.slice(turns, start + 1, coalesce(end, size(turns)) - start)
        return struct(
            get(turns, start)["role"].alias("role"), run["text"].alias("texts")
        )

    run_starts = array_compact(transform(turns, index_if_run_start))
    return zip_with(run_starts, F.slice(run_starts, 2, size(turns)), build_message)


def _format_role_header(role: Column) -> Column:
    return concat(lit(START), url_encode(role), lit("\n"))


def _build_segments(
    message: Column, message_index: Column, loss_roles: Sequence[str]
) -> Column:
    """Build one segment per turn: the escaped ``text`` with its template prefix (``lead``) and suffix (``tail``).

    ``message_index`` indexes ``messages``. No header or end token is emitted where a message crosses a part boundary.
    """
    needs_header = (message_index > 0) | ~message["role"].eqNullSafe(col("role_before"))
    needs_end = (message_index < size("messages") - 1) | ~message["role"].eqNullSafe(
        col("role_after")
    )
    header = _format_role_header(message["role"])

    def build_segment(text: Column, index: Column) -> Column:
        return struct(
            when((index == 0) & needs_header, header)
            .otherwise(SEPARATOR)
            .alias("lead"),
            escape(text).alias("text"),
            when((index == size(message["texts"]) - 1) & needs_end, END)
            .otherwise("")
            .alias("tail"),
            message["role"].isin(list(loss_roles)).alias("has_loss"),
        )

    return transform(message["texts"], build_segment)


def _loss_span(segment: Column, start: Column) -> Column:
    span = struct(
        (start + length(segment["lead"])).alias("start"),
        length(segment["text"]).alias("length"),
    )
    return when(segment["has_loss"], span)


def _with_start_offsets(df: DataFrame) -> DataFrame:
    """Add ``starts``, the exclusive prefix sum of ``widths``. Uses blocks because each append copies the array."""

    def sum_block(block: Column, count: Column | int) -> Column:
        return aggregate(
            F.slice("widths", block * _PREFIX_SUM_BLOCK_SIZE + 1, count),
            lit(0),
            lambda acc, width: acc + width,
        )

    def append_block_offset(acc: Column, block: Column) -> Column:
        return array_append(
            acc, element_at(acc, -1) + sum_block(block, _PREFIX_SUM_BLOCK_SIZE)
        )

    def compute_offset(_: Column, index: Column) -> Column:
        block = floor(index / _PREFIX_SUM_BLOCK_SIZE).cast("int")
        return get("block_starts", block) + sum_block(
            block, index % _PREFIX_SUM_BLOCK_SIZE
        )

    block_indices = sequence(
        lit(0), floor(size("widths") / _PREFIX_SUM_BLOCK_SIZE).cast("int")
    )
    df = evaluate_once(
        df,
        block_starts=aggregate(
            block_indices, array(lit(0)).cast("array<int>"), append_block_offset
        ),
    )
    return df.withColumn("starts", transform("widths", compute_offset))


def parse_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse the formatted text, adding ``turns`` (``role``, ``text``) and the unescaped ``loss_texts``."""

    def parse_turns(message: Column) -> Column:
        role = url_decode(message[0]).alias("role")
        texts = split(substring_index(message[1], END, 1), re.escape(SEPARATOR))
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    def extract_span_text(utf32: Column, span: Column) -> Column:
        # Also decode the preceding character so the span's first character is not mistaken for a byte order mark.
        span_bytes = substring(utf32, 4 * span["start"] - 3, 4 * span["length"] + 4)
        return unescape(substring(decode(span_bytes, "UTF-32"), 2, span["length"]))

    with_header = concat(
        _format_role_header(col("role_before")),
        substr("formatted", lit(len(SEPARATOR) + 1)),
    )
    normalised = when(col("formatted").startswith(SEPARATOR), with_header).otherwise(
        col("formatted")
    )
    messages = F.filter(
        split(normalised, re.escape(START)), lambda message: message != ""
    )
    turns = flatten(
        transform(
            transform(messages, lambda message: split(message, "\n", 2)), parse_turns
        )
    )
    # UTF-32 uses four bytes per code point, so a span can be located without scanning the preceding text.
    encoded = encode("formatted", "UTF-32")
    loss_texts = bind_once(
        encoded,
        lambda utf32: transform(
            "loss_spans", lambda span: extract_span_text(utf32, span)
        ),
    )
    return formatted_df.withColumns({"turns": turns, "loss_texts": loss_texts})
