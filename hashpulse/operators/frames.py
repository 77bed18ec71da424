"""General-purpose DataFrame helpers for joins, aggregation and query plan tuning."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

# Maximum size of a broadcast.
BROADCAST_BYTES = 64 << 20

# Estimated size of each column value, excluding string contents.
_BYTES_PER_VALUE = 32

# Keys with at most this many rows are never salted.
_FEW_ROWS = 100


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema, in a form the optimizer recognises as empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter that references it. It cannot
    do this with generator output, so the columns are passed through a single-row ``inline``.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of recomputing or copying it per array element."""
    return transform(array(value), lambda x: func(x))[0]


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism, for small but compute-heavy data that Spark would run in few tasks."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``limit``. Fetches at most ``limit + 1`` rows."""
    collected = rows.limit(limit + 1).collect()
    return collected if len(collected) <= limit else None


def total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate that estimates the size of scalar and numeric array columns, counting strings in full."""
    bytes_per_value = lit(_BYTES_PER_VALUE).cast("bigint")
    string_sizes = [
        octet_length(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        bytes_per_value * array_size(name)
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    return zeroifnull(
        F.sum(
            sum(
                map(zeroifnull, string_sizes + array_sizes),
                bytes_per_value * len(rows.columns),
            )
        )
    )


def is_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Return whether a DataFrame of scalar columns is small enough to broadcast. Triggers a Spark job."""
    return rows.agg(total_bytes(rows)).first()[0] <= limit


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is small enough; otherwise leave the join to shuffle."""
    return broadcast(rows) if is_small(rows) else rows


def join_aggregate(
    rows: DataFrame, aggregated_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a DataFrame aggregated by ``key``.

    By default, Spark splits a skewed partition only if both sides are shuffled for the join and no
    downstream operator relies on the output partitioning. The optimizer cannot trace a copied join key
    back to the original, so copying it before and after the join satisfies both conditions.
    """

    def with_copied_key(df: DataFrame) -> DataFrame:
        return evaluate_once(
            df.withColumnRenamed(key, "_key"), **{key: col("_key")}
        ).select(*df.columns)

    return with_copied_key(rows.join(with_copied_key(aggregated_df), key, how))


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with few rows per key, salting any hot keys.

    ``rows`` is scanned first to count its keys, so it should be cheap to read. A key with more than one
    partition's share of the rows is salted across several shards, and its lookup rows are replicated to
    each. The number of hot keys is bounded by the partition count. ``how`` must be an inner or left join.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(_FEW_ROWS, rows.count() // num_partitions)
    key_hash = xxhash64(*keys)
    hot_keys = (
        rows.groupBy(key_hash).count().filter(col("count") > skew_threshold).collect()
    )
    if not hot_keys:
        return rows.join(lookup_df, list(keys), how)
    shards_by_key = expr(
        "map("
        + ", ".join(
            f"{hash_value}L, {2 * count // skew_threshold}"
            for hash_value, count in hot_keys
        )
        + ")"
    )
    num_shards = coalesce(try_element_at(shards_by_key, key_hash), lit(1))
    salted = rows.withColumn("_shard", pmod(F.hash(*rows.columns), num_shards))
    cast_lookup = lookup_df.withColumns(
        {name: col(name).cast(rows.schema[name].dataType) for name in keys}
    )
    replicated_lookup = cast_lookup.withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_shard"], how).drop("_shard")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Each task shuffles only one row per key."""
    return _select_row_per_key(
        rows, keys, min_by(_non_key_struct(rows, keys), struct(*order))
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Each task shuffles only one row per key."""
    return _select_row_per_key(
        rows, keys, max_by(_non_key_struct(rows, keys), struct(*order))
    )


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in keys))


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(agg_expr.alias("_row"))
        .select(*keys, "_row.*")
        .select(*rows.columns)
    )


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all non-key columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def count_per_key(
    rows: DataFrame, keys: Sequence[Column | str], name: str
) -> DataFrame:
    """Group by ``keys`` and return the row count in column ``name``."""
    return rows.groupBy(*keys).agg(F.count("*").alias(name))


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based ``rank``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles at
    most ``k`` rows even for a very large group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)
