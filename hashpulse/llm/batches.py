"""Helpers for processing Arrow batches of text within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

# Approximate number of text bytes processed at a time. A single longer text is never split.
SLICE_BYTES = 1 << 20


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` unless already configured. Spark's default is 64 times as large."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(SLICE_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit suitable for wide rows."""
    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``SLICE_BYTES`` in ``column``, which must not contain nulls."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch[column]).to_numpy()
        slice_ids = lengths_to_offsets(byte_lengths)[:-1] // SLICE_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)
            # Arrow's allocator would otherwise retain several times the memory in use.
            pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF over size-bounded slices of ``text``, treating nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
        )

    _limit_arrow_batch_bytes(SparkSession.active())
    return arrow_udf(apply, return_type)(coalesce(text, lit("")))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given byte offsets into a binary array, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_parts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the part count of each row, return every part's row index and zero-based position in that row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(counts)[row_indices],
    )
