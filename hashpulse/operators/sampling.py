"""Fixed-size stratified random sampling for groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, shiftrightunsigned, when

from hashpulse.operators.frames import broadcast_if_small, top_k_per_group
from hashpulse.operators.running import cumulative_window
from hashpulse.session import materialize


def sample_per_group(
    df: DataFrame,
    add_group: Callable[[DataFrame], DataFrame],
    group_col: str,
    row_hash: Column,
    sample_size: int,
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement and add the exact ``group_size``.

    ``add_group`` adds ``group_col`` and may filter out rows. The rows with the smallest ``row_hash``
    are selected (bottom-k sampling), so the sample depends only on the data and is stable across task retries.

    The first pass builds a log-scale histogram of each group's hashes to find a cutoff that retains
    about twice the sample size. The second pass considers only rows within the cutoffs.
    """
    df = df.withColumn("_lot", shiftrightunsigned(row_hash, 1))
    is_bucket_needed = (
        F.sum("_n").over(cumulative_window([group_col], ["_magnitude"])) - col("_n")
        < sample_size
    )
    cutoffs_df = materialize(
        add_group(df)
        .groupBy(group_col, floor(log2("_lot")).alias("_magnitude"))
        .agg(count("*").alias("_n"), F.max("_lot").alias("_largest"))
        .withColumn("_largest", when(is_bucket_needed, col("_largest")))
        .groupBy(group_col)
        .agg(F.sum("_n").alias("group_size"), F.max("_largest").alias("_cutoff"))
    )
    candidates_df = (
        add_group(df.filter(col("_lot") <= cutoffs_df.agg(F.max("_cutoff")).scalar()))
        .join(broadcast_if_small(cutoffs_df), group_col)
        .filter(col("_lot") <= col("_cutoff"))
    )
    return top_k_per_group(candidates_df, [group_col], ["_lot"], sample_size).drop(
        "_lot", "_cutoff", "rank"
    )
