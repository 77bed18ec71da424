"""Find exact duplicates by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. The blocks are sorted, and identical blocks get the same integer
ID (``name``). Each text becomes a shorter sequence of IDs, whose adjacent pairs are assigned IDs in the same
way until one ID remains. Blocks are compared byte by byte rather than by hash, so different texts can
never collide. The text is shuffled once; each later level shuffles 16 bytes per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    first,
    isnull,
    lit,
    lpad,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from hashpulse.llm.batches import (
    slice_batches,
    get_bytes_and_offsets,
    split_at_offsets,
    map_batches,
    enumerate_parts,
    lengths_to_offsets,
)
from hashpulse.operators.frames import join_skewed
from hashpulse.session import materialize, tidy

BLOCK_BYTES = 1024

_BLOCK_ID_BYTES = 8

# Number of low bits in a label reserved for the per-task row counter. The high bits hold the partition ID.
_LABEL_BITS = 36

_BLOCK_SCHEMA = (
    "label bigint, block binary, doc_id bigint, digest binary, parts array<bigint>"
)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with one space, without trimming. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"\s{2,}+|[\x09-\x0D]", " ")


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each row's ``doc_id``, the ``keep_id`` and ``group_size`` of its duplicate group, and a ``kept`` flag.

    Texts are duplicates if they are identical after ``collapse_whitespace``, and the minimum ID is kept.
    Duplicate rows are counted individually and get the same result. ``digest`` is the SHA-256 of the
    normalised text. It identifies a text across runs but is not used in the comparison.
    """
    identities_df = identities(documents, block_bytes)
    key_cols = ["level", "name"]
    groups_df = identities_df.groupBy(*key_cols).agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return join_skewed(identities_df, groups_df, key_cols).select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


@tidy
def identities(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each row's ``doc_id`` and ``digest``, with a (``level``, ``name``) key shared only by duplicate texts."""
    texts_df = documents.select(
        col("doc_id").cast("bigint"),
        collapse_whitespace("text").cast("binary").alias("text"),
    )
    texts_df = texts_df.withColumn("digest", unhex(sha2("text", 256)))
    level_dfs, width = [], block_bytes
    while True:
        blocks_df = _assign_block_ids(texts_df, width)
        resolved_df = _join_block_ids(blocks_df, size("parts") == 1)
        level_dfs.append(
            resolved_df.select(
                "doc_id", "digest", lit(len(level_dfs)).alias("level"), "name"
            )
        )
        if blocks_df.filter(size("parts") > 1).isEmpty():
            return reduce(DataFrame.union, level_dfs)
        texts_df = _concat_block_ids(_join_block_ids(blocks_df, size("parts") > 1))
        width = 2 * _BLOCK_ID_BYTES


def _assign_block_ids(texts_df: DataFrame, width: int) -> DataFrame:
    """Materialize ``_split_into_blocks`` output, replacing ``block`` with ``name``, the minimum label of identical blocks."""
    # Sort so that a retried task assigns the same labels.
    blocks_df = map_batches(
        texts_df.sortWithinPartitions("doc_id", "digest"),
        partial(_split_into_blocks, width=width),
        _BLOCK_SCHEMA,
    )
    null_block_key = when(isnull("block"), col("label"))
    window = (
        Window.partitionBy("block", null_block_key)
        .orderBy("label")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return materialize(
        blocks_df.withColumn("name", first("label").over(window)).drop("block")
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield a labelled row for each new ``block`` in a batch slice and for each text, with its block labels in ``parts``.

    Blocks seen in the previous slice reuse their label. This limits skew: a block shared by a third of the
    corpus is emitted once per task, and its ID lookups are spread over one join key per task.
    """
    next_label = TaskContext.get().partitionId() << _LABEL_BITS
    block_cache = pa.table(
        {"label": pa.array([], pa.int64()), "block": pa.array([], pa.binary())}
    )
    for batch in slice_batches(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        block_counts = np.maximum(-(-np.diff(offsets) // width), 1)
        text_indices, block_indices = enumerate_parts(block_counts)
        blocks = split_at_offsets(
            data, np.append(offsets[text_indices] + block_indices * width, len(data))
        ).dictionary_encode()
        labels = next_label + np.arange(len(blocks.dictionary) + len(batch))
        next_label += len(labels)
        new_labels, text_labels = np.split(labels, [len(blocks.dictionary)])
        cache_indices = pc.index_in(blocks.dictionary, block_cache["block"])
        block_labels = pc.coalesce(
            block_cache["label"].take(cache_indices), new_labels
        ).combine_chunks()
        block_cache = pa.table({"label": block_labels, "block": blocks.dictionary})
        parts = pa.ListArray.from_arrays(
            lengths_to_offsets(block_counts), block_labels.take(blocks.indices)
        )
        output_tables = [
            block_cache.filter(cache_indices.is_null()),
            pa.table(
                {
                    "label": text_labels,
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "parts": parts,
                }
            ),
        ]
        yield from pa.concat_tables(
            output_tables, promote_options="default"
        ).to_batches()


def _join_block_ids(blocks_df: DataFrame, condition: Column) -> DataFrame:
    """Explode texts matching ``condition`` into one row per part, with its ``position`` and block ID (``name``)."""
    parts_df = blocks_df.filter(condition).select(
        "label", "doc_id", "digest", posexplode("parts").alias("position", "part")
    )
    id_mapping_df = blocks_df.filter("name != label").select(
        col("label").alias("part"), "name"
    )
    return parts_df.join(id_mapping_df, "part", "left").withColumn(
        "name", coalesce("name", "part")
    )


def _concat_block_ids(parts_df: DataFrame) -> DataFrame:
    """Concatenate each text's block IDs in order to form the binary ``text`` for the next level."""
    block_ids = sort_array(collect_list(struct("position", "name")))["name"]
    hex_ids = transform(
        block_ids, lambda block_id: lpad(F.hex(block_id), 2 * _BLOCK_ID_BYTES, "0")
    )
    texts_df = parts_df.groupBy("label", "doc_id", "digest").agg(
        unhex(array_join(hex_ids, "")).alias("text")
    )
    return texts_df.drop("label")
