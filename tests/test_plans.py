"""Tests for the query plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from hashpulse.operators.frames import (
    count_per_key,
    is_small,
    join_aggregate,
    join_skewed,
)
from hashpulse.operators.messages import explode_message_tags
from hashpulse.plans.catalog import QUERIES
from hashpulse.session import materialize, session_settings, tidy
from tests.helpers import create_df, lines, messages, topic_rules


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def get_plan(query):
        (
            QUERIES[query](spark, awkward_dir) if isinstance(query, str) else query
        ).explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "parse_messages",
        "any_term_filter",
        "topic_first_match",
        "clean_text",
        "sentiment_score",
        "sentiment_full_rules",
    ],
)
def test_row_level_queries_avoid_shuffles_joins_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Join|Python", plan_of(name))


@pytest.mark.parametrize(
    "name, costly",
    [("feed_health_hourly", "from_json("), ("net_sentiment", "regexp_extract_all(")],
)
def test_expensive_expressions_appear_once_in_plan(plan_of, name, costly):
    assert plan_of(name).count(costly) == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<line:string>" in plan_of("top_tracked_tags")
    assert "EqualTo(path,/updateData)" in plan_of("decode_payloads")


def test_partial_deduplication_and_rank_limit_run_before_shuffle(plan_of):
    plan = plan_of("top_hashtags_daily")
    assert "partial_min_by" in plan
    assert re.search(r"row_number\(\), 10, Partial", plan)
    assert not re.search(r"Exchange\nInput \[\d+\]: \[[^\]]*text#", plan)


def test_archive_bucketed_by_message_id_avoids_shuffle(spark, tmp_path, plan_of):
    messages(spark, "#a").write.bucketBy(4, "msg_id").saveAsTable(
        "archive", path=f"{tmp_path}/archive"
    )
    assert "Exchange" not in plan_of(explode_message_tags(spark.table("archive")))


def test_join_aggregate_splits_skewed_partitions(spark, plan_of):
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    with session_settings(spark, skew_conf):
        joined_df = join_aggregate(df, count_per_key(df, ["key"], "n"), "key")
        joined_df = joined_df.groupBy("key").agg(F.sum("n"), F.sum("id"))
        assert len(joined_df.collect()) == 40_001
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("hot_key", [0, None])
def test_join_skewed_distributes_hot_key_across_partitions(spark, hot_key):
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    )
    lookup_df = spark.range(30_000).select(
        col("id").cast("int").alias("key"), lit(1).alias("found")
    )
    with session_settings(
        spark, {**no_broadcast_or_aqe, "spark.sql.shuffle.partitions": "40"}
    ):
        joined_df = join_skewed(df, lookup_df, ["key"], "left")
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), count("found"))
            .collect()
        )
    assert [sum(row[n] for row in partition_counts) for n in (1, 2)] == [
        60_000,
        20_000 if hot_key is None else 40_000,
    ]
    assert max(row[1] for row in partition_counts) < 5000


def test_tidy_removes_intermediate_checkpoints(spark, tmp_path):
    @tidy
    def job(df):
        return materialize(materialize(df).filter("id > 0")).filter("id < 2")

    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert [row.id for row in job(spark.range(3)).collect()] == [1]
    assert len(list(tmp_path.glob("*/step-*"))) == 1


def test_large_topic_term_list_avoids_shuffle(spark, plan_of):
    rules = topic_rules(spark, *((n % 5, f"T{n % 5}", f"#t{n}") for n in range(600)))
    assert not re.search("Exchange|Join", plan_of(rules.assign(lines(spark, "#t7"))))


def test_is_small_measures_strings_in_bytes(spark):
    df = create_df(spark, "term string", [("é" * 600,)])
    assert (is_small(df, 1000), is_small(df, 2000)) == (False, True)
