"""Best-fit bin packing of documents into training sequences, in bulk-synchronous passes.

Each pass range-sorts the pending pieces together with the gaps (remaining capacity) of the open sequences,
by descending size. In that order, gaps and pieces nest like opening and closing brackets, and each piece
matches its successor: the smallest gap that fits it and is not taken by a higher-ranked piece.
Matching rows are adjacent at the same nesting level, so all partitions can be matched in parallel.
Each gap then shrinks by the size assigned to it, and unmatched pieces carry over to the next pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from hashpulse.llm.ordering import range_partition_id, sort_by_range
from hashpulse.llm.tokens import tokenize_into_pieces
from hashpulse.session import discard, materialize, tidy

SEQUENCE_TOKENS = 2048

# Change in nesting depth for each row type. Both types have ``step``, ``id`` and ``size`` columns.
_GAP, _PIECE = 1, -1


def pack_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Split documents with ``tokenize_into_pieces`` and pack them with ``pack_best_fit``, keeping token ``ids``."""
    return pack_best_fit(
        tokenize_into_pieces(documents, capacity, tokenizer_file, end_id), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, keeping the number of sequences low.

    Each row occupies ``length`` tokens, between 1 and ``capacity``; any other length raises ``ValueError``.
    Pieces are contiguous from offset 0. Duplicate rows are all packed, and ties in length are broken by
    input order. Other columns are passed through and shuffled only once, after the last pass.
    """
    row = struct(pieces["*"]).alias("row")
    indexed = materialize(pieces.select(row, monotonically_increasing_id().alias("id")))
    sizes = indexed.select("id", col("row.length").cast("bigint").alias("size"))
    if not sizes.filter(~zeroifnull("size").between(1, capacity)).isEmpty():
        raise ValueError(f"every length must be between 1 and {capacity}")
    window = Window.partitionBy("sequence_id").orderBy(desc("size"), "id")
    assignments = _assign_sequence_ids(sizes, capacity).withColumn(
        "offset", F.sum("size").over(window) - col("size")
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return indexed.join(assignments, "id").select(
        *passthrough_cols, "sequence_id", "offset"
    )


@tidy
def _assign_sequence_ids(sizes: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` to each (``id``, ``size``): even if opened by a large piece, odd if opened empty."""
    # Two pieces larger than half the capacity cannot share a sequence.
    is_large = 2 * col("size") > capacity
    assigned = sizes.filter(is_large).withColumn("sequence_id", 2 * col("id"))
    gaps = assigned.select(
        col("sequence_id").alias("id"), (capacity - col("size")).alias("size")
    )
    pending, num_opened = sizes.filter(~is_large), 0
    while (histogram := _SizeHistogram(pending, gaps, capacity)).pieces.any():
        num_new = histogram.sequences_needed()
        new_gaps = sizes.sparkSession.range(num_opened, num_opened + num_new).select(
            2 * col("id") + 1, lit(capacity)
        )
        num_opened += num_new
        gaps = gaps.filter(col("size") >= histogram.smallest).union(new_gaps)
        results = _match_pieces_to_slots(
            pending,
            _split_gaps_into_slots(
                gaps, histogram.largest, histogram.most_slots(num_new)
            ),
        )

        pieces = results.filter(col("step") == _PIECE).select(
            "id", "size", "sequence_id"
        )
        matched = pieces.filter(col("sequence_id").isNotNull())
        assigned = assigned.union(matched)
        pending = pieces.filter(isnull("sequence_id")).drop("sequence_id")
        gap_updates = (
            results.filter("slot = 1")
            .select("id", "size")
            .union(matched.select("sequence_id", -col("size")))
        )
        gaps = gap_updates.groupBy("id").agg(F.sum("size").alias("size"))
    return assigned


class _SizeHistogram:
    """Counts of pending pieces and open gaps by size. Holds at most two counts per size, up to ``capacity``."""

    def __init__(self, pending: DataFrame, gaps: DataFrame, capacity: int):
        self.capacity = capacity
        self.pieces, self.gaps = np.zeros((2, capacity + 1), np.int64)
        for step, size, count in (
            _union_pieces_and_gaps(pending, gaps)
            .groupBy("step", "size")
            .count()
            .collect()
        ):
            (self.gaps if step == _GAP else self.pieces)[size] = count
        sizes = np.flatnonzero(self.pieces).tolist()
        self.smallest = min(sizes, default=0)
        self.largest = max(sizes, default=0)

    def sequences_needed(self) -> int:
        """Return a lower bound on the additional sequences required, so none is opened unnecessarily.

        For every size, pieces at least that large must fit into gaps at least that large, by total size and count.
        """
        sizes = np.arange(self.capacity + 1)
        histograms = (self.pieces, self.gaps, (self.pieces - self.gaps) * sizes)
        piece_counts, gap_counts, excess_tokens = (
            np.cumsum(histogram[::-1])[::-1] for histogram in histograms
        )
        lower_bound = -(-excess_tokens.max() // self.capacity)
        for size in np.flatnonzero(self.pieces):
            excess_pieces = piece_counts[size] - gap_counts[size::size].sum()
            lower_bound = max(lower_bound, -(-excess_pieces // (self.capacity // size)))
        return max(int(lower_bound), 0)

    def most_slots(self, new_sequences: int) -> int:
        """Return the slots needed per gap to cover all pieces, counting only gaps that fit the largest piece."""
        return int(
            -(-self.pieces.sum() // (self.gaps[self.largest :].sum() + new_sequences))
        )


def _split_gaps_into_slots(
    gaps: DataFrame, max_piece_size: int, max_slots: int
) -> DataFrame:
    """Explode each gap into one slot per piece guaranteed to fit, so small pieces need fewer passes."""
    num_slots = greatest(
        lit(1), least(floor(col("size") / max_piece_size), lit(max_slots))
    )
    return gaps.withColumn("slot", explode(sequence(lit(1), num_slots)))


def _union_pieces_and_gaps(pending: DataFrame, gaps: DataFrame) -> DataFrame:
    pieces = pending.withColumn("step", lit(_PIECE))
    return gaps.withColumn("step", lit(_GAP)).unionByName(
        pieces, allowMissingColumns=True
    )


def _match_pieces_to_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the union of pieces and slots, giving each piece the ``sequence_id`` of its matched slot, if any."""
    events = sort_by_range(
        _union_pieces_and_gaps(pending, slots),
        [desc("size"), desc("step"), "id", "slot"],
    )

    # A run groups rows of the same size and type in a partition: at most two runs per size, plus one per partition.
    run_key = ["range", "size", "step"]
    partitioned = events.withColumn("range", range_partition_id())
    runs = partitioned.groupBy(*run_key).agg(
        F.min("place").alias("first"), F.sum("step").alias("change")
    )
    runs = runs.withColumn(
        "depth", F.sum("change").over(Window.orderBy("first")) - col("change")
    )
    depth_before = col("depth") + col("step") * (col("place") - col("first"))
    level = depth_before + (col("step") == _GAP).cast("int")

    # Slots and pieces alternate within a nesting level, and each run contributes at most one row to it.
    successor = (
        lag("id").over(Window.partitionBy(level).orderBy("place")).alias("sequence_id")
    )
    results = materialize(
        partitioned.join(broadcast(runs), run_key).select(
            "step", "id", "size", "slot", successor
        )
    )
    discard(events)
    return results
