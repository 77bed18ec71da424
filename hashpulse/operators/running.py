"""Skew-resistant running sums and forward fills.

A window partitioned only by key sorts all of that key's rows in one task, even for a hot key. These
operators split each key's rows into blocks, process the blocks in parallel, and apply the per-key
window to just one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    lead,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from hashpulse.functions.times import period_index
from hashpulse.operators.frames import repartition_across_cores, sum_per_key
from hashpulse.session import materialize

PERIODS_PER_BLOCK = 1800

# Every change to a running total scans its block's period array, so keep those blocks small.
PERIODS_PER_LIST = 120


def cumulative_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    """Return a per-key window over all rows up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def earlier(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    """Return a per-key window over all preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order`` into similarly sized blocks and add the partition ID as ``block``.

    Boundaries follow the data distribution, so a hot key is split even if its rows cluster in time. They
    are resampled on every evaluation; materialize or cache the result before reading it twice.
    """
    return df.repartitionByRange(*keys, *order).withColumn(
        "block", spark_partition_id()
    )


def add_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the per-key running sum of ``value`` including the current row.

    ``df`` is read twice. It must have a ``block`` column that is non-decreasing in ``order``, and no null keys.
    """
    with_prior_df = _add_prior_block_aggregate(df, keys, F.sum(value), F.sum)
    total = zeroifnull("_carried") + F.sum(value).over(
        cumulative_window([*keys, "block"], order)
    )
    return with_prior_df.withColumn(output_col, total).drop("_carried")


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Fill nulls in ``value_col`` with the key's previous non-null value, like an as-of self-join.

    ``df`` is read twice. It must have a ``block`` column that is non-decreasing in ``order``, and no null keys.
    """
    last_non_null = partial(F.last, ignorenulls=True)
    sort_key = when(col(value_col).isNotNull(), struct(*order))
    with_prior_df = _add_prior_block_aggregate(
        df, keys, max_by(value_col, sort_key), last_non_null
    )
    filled = coalesce(
        last_non_null(value_col).over(cumulative_window([*keys, "block"], order)),
        "_carried",
    )
    return with_prior_df.withColumn(value_col, filled).drop("_carried")


def _add_prior_block_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block_agg: Column,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add ``_carried``, the combined aggregate of the key's preceding blocks, or null if there are none."""
    block_keys = [*keys, "block"]
    prior_agg_df = (
        df.groupBy(*block_keys)
        .agg(block_agg.alias("_summary"))
        .select(
            *block_keys,
            combine("_summary").over(earlier(keys, ["block"])).alias("_carried"),
        )
    )
    return df.join(prior_agg_df.filter(col("_carried").isNotNull()), block_keys, "left")


def get_arrival_periods(
    df: DataFrame, period_seconds: int, fill_empty: bool = False
) -> DataFrame:
    """Return each ``period`` index in which a row arrived. With ``fill_empty``, include the gaps between them."""
    if not fill_empty:
        return df.select(
            period_index("received_at", period_seconds).alias("period")
        ).distinct()
    first, last = (
        period_index(agg_func("received_at"), period_seconds)
        for agg_func in (F.min, F.max)
    )
    start, end = df.agg(first, last + 1).first()
    return df.sparkSession.range(start or 0, end or 0).toDF("period")


def compute_running_totals(
    counts_df: DataFrame,
    keys: Sequence[str],
    periods_df: DataFrame,
    block_size: int = PERIODS_PER_LIST,
) -> DataFrame:
    """Compute the running total after each period for every key seen so far, including unchanged keys.

    ``counts_df`` has a numeric ``period``, the keys and ``added``. ``periods_df`` has one row per output
    ``period`` and must cover all periods in ``counts_df``. The result has ``period``, the keys, ``added``
    and ``total``, starting from each key's first period.

    Totals are computed only at change points and block starts, then exploded over the periods they
    apply to, so the full key-by-period grid is never sorted or shuffled.
    """
    block = floor(col("period") / block_size)
    combined_df = materialize(
        counts_df.unionByName(periods_df, allowMissingColumns=True).withColumn(
            "_block", block
        )
    )
    counts_df = combined_df.filter(col("added").isNotNull())
    periods_df = combined_df.filter(isnull("added"))
    blocks_df = periods_df.groupBy("_block").agg(
        sort_array(collect_list("period")).alias("_periods")
    )
    opening_totals_df = _compute_opening_totals(
        counts_df, keys, periods_df.agg(F.max("_block")).scalar()
    )

    # Opening totals have a null period, so they sort before the counts in their block.
    block_keys = ["_block", *keys]
    intervals_df = repartition_across_cores(
        counts_df.unionByName(opening_totals_df, allowMissingColumns=True), *block_keys
    ).select(
        *block_keys,
        "added",
        F.sum("added").over(cumulative_window(block_keys, ["period"])).alias("total"),
        col("period").alias("_from"),
        lead("period")
        .over(Window.partitionBy(*block_keys).orderBy("period"))
        .alias("_until"),
    )
    start = coalesce(array_position("_periods", col("_from")), lit(1))
    end = coalesce(array_position("_periods", col("_until")), size("_periods") + 1)
    added = when(col("period") == col("_from"), col("added")).otherwise(0)
    return (
        intervals_df.join(blocks_df, "_block")
        .withColumn("period", explode(F.slice("_periods", start, end - start)))
        .select("period", *keys, added.alias("added"), "total")
    )


def _compute_opening_totals(
    counts_df: DataFrame, keys: Sequence[str], last_block: Column
) -> DataFrame:
    """Sum ``added`` over all preceding blocks, for each key and each block after the key's first."""
    next_block = lead("_block").over(Window.partitionBy(*keys).orderBy("_block"))
    closing_totals_df = sum_per_key(
        counts_df.drop("period"), [*keys, "_block"]
    ).withColumns(
        {
            "added": F.sum("added").over(cumulative_window(keys, ["_block"])),
            "_next": next_block,
        }
    )
    return (
        closing_totals_df.withColumn("_next", coalesce("_next", last_block))
        .filter(col("_block") < col("_next"))
        .select(
            explode(sequence(col("_block") + 1, "_next")).alias("_block"),
            *keys,
            "added",
        )
    )
