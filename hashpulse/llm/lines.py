"""Deduplicate repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is the shortest run starting or ending at a given line that meets the removal threshold. Its
minimum line hash is a fingerprint, so two copies of such a run are guaranteed to share one. Positions
are joined on fingerprint, and each match is extended in both directions over the windows that selected it.
All positions of a fingerprint are extended together by grouping on the window hash, which avoids pairwise
comparisons even for a passage in a million documents. Overlapping extensions cover the full repeated run.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from hashpulse.llm.batches import slice_batches, map_batches
from hashpulse.llm.documents import (
    DOCUMENT_KEY,
    apply_decisions,
    key_columns,
    text_or_empty,
)
from hashpulse.operators.frames import join_skewed, bind_once
from hashpulse.session import materialize, tidy

# Boilerplate is usually a single short line within original content, so by default every line is a window.
MIN_LINES, MIN_WORDS = 1, 50

_EXTENSION_TYPE = pa.struct(
    [("first_line", pa.int32()), ("last_line", pa.int32()), ("run", pa.int64())]
)
_FINGERPRINT_SCHEMA = """
    doc_id bigint, content bigint, fingerprint bigint,
    extensions array<struct<first_line int, last_line int, run bigint>>"""


def without_repeated_runs(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    report: bool = True,
) -> DataFrame:
    """Remove the lines found by ``repeated_lines`` from each row's ``text``.

    If ``report`` is set, add their line numbers as ``removed_lines``. Texts with nothing to remove,
    including nulls, are returned unchanged.
    """

    def remove_lines(df: DataFrame, decision: Column) -> DataFrame:
        removed_lines = decision["lines"]
        cleaned_text = bind_once(
            split("text", "\n"),
            lambda lines: _concat_remaining_lines(lines, removed_lines),
        )
        df = df.withColumn(
            "text", when(removed_lines.isNull(), col("text")).otherwise(cleaned_text)
        )
        return (
            df.withColumn("removed_lines", coalesce(removed_lines, array()))
            if report
            else df
        )

    return apply_decisions(
        documents, repeated_lines(documents, min_lines, min_words), remove_lines
    )


def _concat_remaining_lines(lines: Column, removed_lines: Column) -> Column:
    remaining_lines = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
    return array_join(
        transform(remaining_lines, lambda line_number: get(lines, line_number)), "\n"
    )


@tidy
def repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the key of each document with a repeated run, and the sorted, zero-based numbers of those ``lines``.

    A run needs at least ``min_lines`` lines or ``min_words`` words, so a single long paragraph qualifies.
    Lines are split on line feeds and compared with surrounding whitespace stripped. Blank lines are ignored
    when matching and are kept or removed with the preceding line. A run's first occurrence, ordered by id
    and then line, is not a duplicate, so every distinct line is retained at least once. Rows with the same
    id and text are treated as one document.

    By default each line is retained exactly once. A larger ``min_lines`` preserves short lines that repeat
    in isolation, whether by coincidence or as boilerplate.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("a run has at least one line and one word")
    winnow = partial(_fingerprint_batches, min_lines=min_lines, min_words=min_words)
    positions = materialize(
        map_batches(
            documents.select(*key_columns(), text_or_empty()),
            winnow,
            _FINGERPRINT_SCHEMA,
        )
    )
    duplicate_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = join_skewed(positions, duplicate_fingerprints, ["fingerprint"])
    extensions = materialize(
        matches.select(*DOCUMENT_KEY, "fingerprint", inline("extensions"))
    )

    run_key = ["fingerprint", "run"]
    position = struct(isnull("doc_id").alias("is_last"), *DOCUMENT_KEY, "first_line")
    first_occurrences = extensions.groupBy(*run_key).agg(
        F.min(position).alias("origin")
    )
    duplicates = join_skewed(extensions, first_occurrences, run_key).filter(
        position != col("origin")
    )
    line_numbers = duplicates.select(
        *DOCUMENT_KEY, explode(sequence("first_line", "last_line")).alias("line")
    )
    return line_numbers.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("line")).alias("lines")
    )


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], min_lines: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        row_indices, fingerprints, extensions = [], [], []
        for row_index, text in enumerate(
            batch["text"].cast(pa.large_binary()).to_pylist()
        ):
            for fingerprint, windows in winnow_fingerprints(text, min_lines, min_words):
                row_indices.append(row_index)
                fingerprints.append(fingerprint)
                extensions.append(windows)
        yield (
            batch.drop_columns("text")
            .take(pa.array(row_indices, pa.int64()))
            .append_column("fingerprint", pa.array(fingerprints, pa.int64()))
            .append_column(
                "extensions", pa.array(extensions, pa.list_(_EXTENSION_TYPE))
            )
        )


def winnow_fingerprints(
    text: bytes, min_lines: int, min_words: int
) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Return each fingerprint of ``text`` with the (first line, last line, hash) of every window that selected it."""
    lines = text.split(b"\n")
    line_numbers = []
    hashes = []
    word_offsets = [0]
    for line_number, line in enumerate(lines):
        if line := line.strip():
            line_numbers.append(line_number)
            hashes.append(xxh3_128_digest(line))
            word_offsets.append(word_offsets[-1] + len(line.split(maxsplit=min_words)))
    line_numbers.append(len(lines))

    windows_by_line = defaultdict(list)
    for start, end in _find_minimal_windows(word_offsets, min_lines, min_words):
        window = hashes[start:end]
        run_hash = xxh3_64_intdigest(b"".join(window)) - (1 << 63)
        windows_by_line[start + window.index(min(window))].append(
            (line_numbers[start], line_numbers[end] - 1, run_hash)
        )
    return [
        (int.from_bytes(hashes[line][:8], "big", signed=True), windows)
        for line, windows in windows_by_line.items()
    ]


def _find_minimal_windows(
    offsets: list[int], min_lines: int, min_words: int
) -> set[tuple[int, int]]:
    """Find the shortest qualifying run starting at each line and ending at each line, given their word ``offsets``."""
    num_lines = len(offsets) - 1
    forward = (
        (i, min(i + min_lines, bisect_left(offsets, offsets[i] + min_words)))
        for i in range(num_lines)
    )
    backward = (
        (max(i - min_lines, bisect_right(offsets, offsets[i] - min_words) - 1), i)
        for i in range(1, num_lines + 1)
    )
    return {
        (start, end)
        for start, end in chain(forward, backward)
        if start >= 0 and end <= num_lines
    }
