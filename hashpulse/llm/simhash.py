"""Near-duplicate detection with SimHash (Charikar, 2002), using a grid index over bit counts.

Each 64-bit fingerprint is split into segments whose set-bit counts form a point on a grid. Flipping one
bit moves the point by one step, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. Each fingerprint is replicated to all cells within half the
maximum distance, so every candidate pair shares a cell, where its exact distance is checked.
Fingerprints that provably have no near duplicate are filtered out before replication.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    expr,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from hashpulse.llm.batches import get_bytes_and_offsets, enumerate_parts, apply_text_udf
from hashpulse.llm.documents import DOCUMENT_KEY, apply_decisions, key_columns
from hashpulse.llm.groups import local_connected_components, with_component_ids
from hashpulse.session import materialize, tidy

HASH_SEED = 42

# Number of shingles hashed per chunk, regardless of text length.
_SHINGLES_AT_ONCE = 1 << 18

# With 16 segments, about one in a million random pairs shares a cell. Above this many fingerprints, those
# collisions cost more than using 32 segments, which doubles the cells but nearly eliminates collisions.
MANY_FINGERPRINTS = 1 << 28

# Target false positive rate of the prefilter. Above it, the filter compares more bits.
_CHANCE_SHARE = 0.1

# Lowercase A-Z and map tab, line feed, vertical tab, form feed and carriage return to a space.
_FOLDED = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     "
)


@tidy
def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int | None = None,
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id`` and ``kept`` flag.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``,
    with no false negatives. ``component_id`` is the smallest ``doc_id`` in the connected component, and that
    document is kept. All texts with no words share a component. Duplicate rows each get the same result.

    ``segments`` affects only performance, not the result. By default it is chosen from the row count.
    """
    fingerprints = materialize(
        documents.select(
            *key_columns(), fingerprint("text", shingle_words).alias("node")
        )
    )
    num_rows = fingerprints.count()
    segments = segments or (32 if num_rows > MANY_FINGERPRINTS else 16)
    nodes = _drop_isolated_fingerprints(
        fingerprints.select("node").distinct(),
        _build_block_masks(max_distance, num_rows),
    )
    edges = close_fingerprints(nodes, max_distance, segments)
    components = with_component_ids(fingerprints, edges, "doc_id")
    return components.select(
        *DOCUMENT_KEY, col("node").alias("fingerprint"), "component_id", "kept"
    )


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows of ``documents`` that ``near_duplicates`` keeps, preserving all columns."""
    duplicates = (
        near_duplicates(documents, shingle_words, max_distance)
        .filter("NOT kept")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return apply_decisions(
        documents,
        materialize(duplicates),
        lambda df, decision: df.filter(decision.isNull()),
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the XXH64
    of more than half the shingles, including duplicates. A text shorter than ``shingle_words`` forms
    a single shingle, and a text with no words has fingerprint zero.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_offsets, doc_offsets = _words(texts)
    word_counts = np.diff(doc_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    doc_indices, shingle_indices = enumerate_parts(shingle_counts)
    first_word = doc_offsets[doc_indices] + shingle_indices
    starts = word_offsets[first_word]
    ends = (
        word_offsets[first_word + np.minimum(word_counts, shingle_words)[doc_indices]]
        - 1
    )

    bit_counts = np.zeros((len(texts), 64))
    for offset in range(0, len(doc_indices), _SHINGLES_AT_ONCE):
        chunk = slice(offset, offset + _SHINGLES_AT_ONCE)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes = np.array(
            [xxh64_intdigest(words[start:end], HASH_SEED) for start, end in spans],
            "<u8",
        )
        first_doc, last_doc = doc_indices[chunk][[0, -1]]
        bit_counts[first_doc : last_doc + 1] += _count_set_bits(
            doc_indices[chunk] - first_doc, hashes
        )
    majority = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").ravel())


def _words(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words, their byte offsets, and the index of each text's first word."""
    data, offsets = get_bytes_and_offsets(texts)
    normalized = np.frombuffer(
        np.insert(data, offsets[1:], ord(" ")).tobytes().translate(_FOLDED), np.uint8
    )
    in_word = normalized != ord(" ")
    follows_word = np.concatenate([[False], in_word[:-1]])
    doc_offsets = np.searchsorted(
        np.flatnonzero(in_word & ~follows_word), offsets + np.arange(len(offsets))
    )
    words = normalized[in_word | follows_word]
    return (
        words.tobytes(),
        np.concatenate([[0], np.flatnonzero(words == ord(" ")) + 1]),
        doc_offsets,
    )


def _count_set_bits(doc_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set in each document's hashes, using per-byte histograms."""
    bit_lookup = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float32)
    bin_offsets = doc_indices * 256
    num_bins = (doc_indices[-1] + 1) * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=num_bins)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    return np.hstack(
        [
            histogram.reshape(-1, 256).astype(np.float32) @ bit_lookup
            for histogram in histograms
        ]
    )


def _build_block_masks(max_distance: int, size: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` bits match under at least one.

    At most ``max_distance`` blocks can differ, and there is a mask for every combination of the remaining blocks.
    More blocks give more and wider masks, reducing random collisions among ``size`` fingerprints.
    """
    for blocks_per_mask in (2, 3, 4):
        num_blocks = max(max_distance, 0) + blocks_per_mask
        blocks = [
            (1 << 64 * (i + 1) // num_blocks) - (1 << 64 * i // num_blocks)
            for i in range(num_blocks)
        ]
        masks = [sum(subset) for subset in combinations(blocks, blocks_per_mask)]
        if sum(size / 2 ** mask.bit_count() for mask in masks) <= _CHANCE_SHARE:
            break
    return np.array(masks, np.uint64).astype(np.int64).tolist()


def _drop_isolated_fingerprints(nodes: DataFrame, masks: list[int]) -> DataFrame:
    """Drop fingerprints that are unique under all ``masks``, using counts to avoid generating pairs."""
    masked = explode(array(*(col("node").bitwiseAND(mask) for mask in masks)))
    match_count = count("*").over(Window.partitionBy("masked"))
    return (
        nodes.withColumn("masked", masked)
        .withColumn("alike", match_count)
        .filter("alike > 1")
        .select("node")
        .distinct()
    )


def close_fingerprints(
    nodes: DataFrame, max_distance: int = 2, segments: int = 16
) -> DataFrame:
    """Return edges (``node``, ``root``) connecting all fingerprints within Hamming distance ``max_distance``.

    ``nodes`` must hold distinct fingerprints in ``node``, so duplicates cannot skew a cell. Only enough edges
    to preserve connectivity are returned. More ``segments`` give sparser cells, but more cells per
    fingerprint (33 with the defaults). Use 8 segments for distances above 2.
    """
    if segments not in (2, 4, 8, 16, 32):
        raise ValueError("segments must be 2, 4, 8, 16 or 32")
    width = 64 // segments
    strides = [(width + 1) ** segment for segment in range(segments)]
    point = sum(
        bit_count(
            shiftrightunsigned("node", width * segment).bitwiseAND((1 << width) - 1)
        ).cast("bigint")
        * stride
        for segment, stride in enumerate(strides)
    )
    offsets = {0}
    for _ in range(-(-max_distance // 2)):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (1, -1)
        }
    offset = explode(
        expr("array(" + ", ".join(f"{offset}L" for offset in sorted(offsets)) + ")")
    )
    points = nodes.select("node", point.alias("point")).withColumn("move", offset)
    cells = points.select((col("point") + col("move")).alias("cell"), "node")
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(verify, "node bigint, root bigint")
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each fingerprint with earlier ones in its cell, carrying each batch's last cell into the next batch."""
    cells = nodes = np.empty(0, np.int64)
    for batch in batches:
        in_last_cell = cells == cells[-1:]
        cells = np.concatenate([cells[in_last_cell], batch["cell"].to_numpy()])
        nodes = np.concatenate([nodes[in_last_cell], batch["node"].to_numpy()])
        unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
        index_in_cell = np.arange(len(cells)) - np.searchsorted(cells, cells)
        rows = np.arange(in_last_cell.sum(), len(cells))
        lag = 1
        pairs = [np.empty((2, 0), np.int64)]
        while len(rows := rows[index_in_cell[rows] >= lag]):
            matches = rows[
                np.bitwise_count((nodes[rows] ^ nodes[rows - lag]).view(np.uint64))
                <= max_distance
            ]
            pairs.append(node_indices[np.stack([matches, matches - lag])])
            lag += 1
        roots = unique_nodes[
            local_connected_components(len(unique_nodes), *np.hstack(pairs))
        ]
        is_non_root = roots != unique_nodes
        yield pa.record_batch(
            {"node": unique_nodes[is_non_root], "root": roots[is_non_root]}
        )
