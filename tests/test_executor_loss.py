"""Tests that multi-step jobs return the same results when all executor data is lost between steps."""

import pytest
from pyspark.sql import DataFrameWriter

from hashpulse.plans.catalog import QUERIES
from tests.helpers import assert_matches_sql, get_reference_sql

MULTI_STEP_QUERIES = [
    "feed_relay",
    "stream_milestone_alerts",
    "stream_totals_without_redeliveries",
    "poll_replies",
    "reply_topic_inheritance",
]


def simulate_executor_loss(spark):
    """Drop all cached blocks and unregister shuffle outputs, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.fixture
def losses_after_each_write(spark, monkeypatch):
    original_write = DataFrameWriter.parquet
    written_paths = []

    def write_with_executor_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)
        written_paths.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    return written_paths


def test_simulated_executor_loss_forces_recomputation(spark):
    compute_count = spark.sparkContext.accumulator(0)
    rdd = (
        spark.sparkContext.parallelize([1], 1)
        .map(lambda n: compute_count.add(n))
        .repartition(2)
        .cache()
    )
    for _ in range(2):
        rdd.count()
    simulate_executor_loss(spark)
    rdd.count()
    rdd.unpersist()
    assert compute_count.value == 2


@pytest.mark.parametrize("name", MULTI_STEP_QUERIES)
def test_results_match_reference_after_executor_loss(
    spark, awkward_dir, losses_after_each_write, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, get_reference_sql(name)
    )
    assert losses_after_each_write
