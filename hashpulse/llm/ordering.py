"""Global sorting and ranking across partitions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from hashpulse.session import materialize

# monotonically_increasing_id stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33


def sort_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort by ``order``, adding an increasing ``place`` that is consecutive within a partition.

    Range boundaries are sampled, so the result is materialized to give all later steps the same partitioning.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(sorted_df.withColumn("place", monotonically_increasing_id()))


def range_partition_id() -> Column:
    """Return the partition id of a row produced by ``sort_by_range``."""
    return shiftright("place", _ROW_BITS)


def with_global_rank(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a zero-based global ``rank`` by ``order``. Only one count per partition is collected to the driver."""
    sorted_df = sort_by_range(df, order)
    counts = dict(sorted_df.groupBy(range_partition_id()).count().collect())
    start_ranks = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    offsets_sql = ", ".join(
        f"{start - (partition_id << _ROW_BITS)}L"
        for partition_id, start in enumerate(start_ranks)
    )
    offset = get(expr(f"array({offsets_sql})"), range_partition_id().cast("int"))
    return sorted_df.withColumn("rank", col("place") + offset).drop("place")
