"""Check that block-partitioned operators match a single pass per key, regardless of block boundaries."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, when, zeroifnull

from hashpulse.operators.running import (
    forward_fill,
    add_running_sum,
    compute_running_totals,
    assign_range_blocks,
)
from hashpulse.operators.trends import build_snapshot_history
from hashpulse.plans.catalog import QUERIES
from hashpulse.session import session_settings
from tests.helpers import (
    assert_matches_sql,
    at,
    create_df,
    lines,
    collect_sorted_rows,
    get_reference_sql,
    term_list,
)

BLOCK_SIZES = [1, 7, 1000]
BLOCK_PARTITIONED_QUERIES = [
    "poll_replies",
    "totals_across_restarts",
    "publisher_audit",
    "watchlist_top_tags",
    "tag_lifecycle",
    "stream_milestone_alerts",
]


@pytest.fixture(scope="module")
def events():
    rng = random.Random(4)
    return [
        (time, rng.choice("aaabc"), rng.choice([None, None, None, 1, 5, -2]))
        for time in range(150)
    ]


@pytest.mark.parametrize("size", BLOCK_SIZES)
def test_running_sum_and_forward_fill(spark, events, size):
    sums = Counter()
    last_values = {}
    expected_sums = []
    expected_filled = []
    for time, key, value in events:
        if value is not None:
            sums[key], last_values[key] = sums[key] + value, value
        expected_sums.append((time, sums[key]))
        expected_filled.append((time, last_values.get(key)))

    df = create_df(spark, "time int, key string, value bigint", events).withColumn(
        "block", floor(col("time") / size)
    )
    summed_df = add_running_sum(df, ["key"], ["time"], zeroifnull("value"), "sum")
    assert collect_sorted_rows(summed_df, "time", "sum") == expected_sums
    assert (
        collect_sorted_rows(
            forward_fill(df, ["key"], ["time"], "value"), "time", "value"
        )
        == expected_filled
    )


@pytest.mark.parametrize("size", BLOCK_SIZES)
def test_running_totals_cover_every_period_from_first_occurrence_of_key(spark, size):
    rng = random.Random(5)
    periods = sorted(rng.sample(range(200), 60))
    increments = {
        (rng.choice(periods[3:-9]), rng.choice("aaaaaabbc")): rng.randint(1, 9)
        for _ in range(40)
    }
    totals, expected = Counter(), []
    for period in periods:
        totals.update(
            {
                key: count
                for (event_period, key), count in increments.items()
                if event_period == period
            }
        )
        expected += [
            (period, key, increments.get((period, key), 0), totals[key])
            for key in sorted(totals)
        ]

    counts_df = create_df(
        spark,
        "period bigint, key string, added bigint",
        [(*period_key, n) for period_key, n in increments.items()],
    )
    periods_df = create_df(spark, "period bigint", [(period,) for period in periods])
    assert (
        collect_sorted_rows(
            compute_running_totals(counts_df, ["key"], periods_df, block_size=size)
        )
        == expected
    )


def test_fill_empty_forward_fills_snapshots(spark):
    df, terms = lines(spark, (0, None), (2, "#a"), (7.9, "#a")), term_list(spark, "#a")
    assert collect_sorted_rows(
        build_snapshot_history(df, terms), "batch_id", "counts"
    ) == [(0, []), (1, [1]), (2, [2])]
    filled = collect_sorted_rows(
        build_snapshot_history(df, terms, fill_empty=True), "interval_end", "counts"
    )
    assert filled == [(at(2), []), (at(4), [1]), (at(6), [1]), (at(8), [2])]


def override_block_settings(spark, num_blocks):
    settings = {
        "spark.sql.shuffle.partitions": str(num_blocks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)


def test_hot_key_is_split_across_blocks_despite_identical_timestamps(spark):
    is_hot = col("id") % 3 == 0
    df = spark.range(30_000).withColumns(
        {name: when(is_hot, 0).otherwise(col("id")) for name in ("key", "time")}
    )
    with override_block_settings(spark, 30):
        sizes = collect_sorted_rows(
            assign_range_blocks(df, ["key"], ["time", "id"]).groupBy("block").count(),
            "count",
        )
    assert max(sizes) < (2000,)


@pytest.mark.parametrize("blocks", [1, 41])
@pytest.mark.parametrize("name", BLOCK_PARTITIONED_QUERIES)
def test_results_are_independent_of_block_count(spark, awkward_dir, name, blocks):
    with override_block_settings(spark, blocks):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), awkward_dir, get_reference_sql(name)
        )
