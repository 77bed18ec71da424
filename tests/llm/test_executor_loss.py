"""Multi-step operators return the same results when all executor state is lost between steps."""

import random

import pytest
from pyspark.sql import DataFrameWriter

from hashpulse.llm import exact, lines, queries, simhash
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, generate_prose
from tests.test_executor_loss import simulate_executor_loss


@pytest.mark.parametrize(
    "operator",
    [
        exact.exact_duplicates,
        lines.without_repeated_runs,
        simhash.near_duplicates,
        queries.packing_manifest,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, monkeypatch, operator):
    rng = random.Random(16)
    original_write = DataFrameWriter.parquet
    corpus_df = documents(
        spark,
        rng.choices([generate_prose(rng, rng.randrange(250)) for _ in range(20)], k=50),
    )
    expected = collect_sorted_rows(operator(corpus_df))

    def write_with_executor_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    assert collect_sorted_rows(operator(corpus_df)) == expected
