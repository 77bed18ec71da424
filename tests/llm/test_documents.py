"""Test that decisions are joined to the correct documents with both broadcast and shuffle joins."""

import pytest
from pyspark.sql.functions import desc, length, zeroifnull

from hashpulse.llm.documents import apply_decisions, key_columns
from hashpulse.llm.ordering import with_global_rank
from hashpulse.operators import frames
from hashpulse.session import session_settings
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.mark.parametrize("few", [True, False], ids=["broadcast", "shuffled"])
def test_decisions_join_to_matching_documents(spark, monkeypatch, capsys, few):
    monkeypatch.setattr(frames, "is_small", lambda _: few)
    corpus_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(None, "a"), (None, "bb"), (1, "ccc"), (1, None), (2, "left")],
    )
    decisions_df = corpus_df.select(
        *key_columns(), zeroifnull(length("text")).alias("n")
    ).filter("n < 4")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = apply_decisions(
            corpus_df,
            decisions_df,
            lambda df, decision: df.withColumn("n", decision["n"]),
        )
        assert collect_sorted_rows(result_df) == [
            (None, "a", 1),
            (None, "bb", 2),
            (1, None, 0),
            (1, "ccc", 3),
            (2, "left", None),
        ]
        result_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == few


def test_global_ranks_are_contiguous_across_range_partitions(spark):
    partition_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "9",
    }
    with session_settings(spark, partition_settings):
        assert collect_sorted_rows(
            with_global_rank(spark.range(500), [desc("id")])
        ) == [(n, 499 - n) for n in range(500)]
