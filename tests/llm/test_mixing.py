"""Tests for source mixing, checked against reference implementations of water-filling and Pareto sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from hashpulse.llm import mixing
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    sources = ["hot"] * 12 + ["B"] * 3 + ["a"] * 4 + ["é"] * 5 + [None] * 6 + ["z"]
    rows = [
        (n, "w\t " * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for n in range(3000)
    ]
    rows += [
        (-1, None, "a"),
        (-2, " ", "blank"),
        (None, "no id", "a"),
        (-3, "w " * 30_000, "hot"),
        rows[0],
    ]
    return create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows)


def compute_water_filling_targets(sizes, weights, total_budget):
    targets = {}
    while len(targets) < len(sizes):
        unassigned = [source for source in sizes if source not in targets]
        level = (total_budget - sum(targets.values())) / sum(
            weights[source] for source in unassigned
        )
        capped = {
            source: 2 * sizes[source]
            for source in unassigned
            if weights[source] * level > 2 * sizes[source]
        }
        targets |= capped or {source: weights[source] * level for source in unassigned}
    return targets


@pytest.mark.parametrize("few_sources", [True, False], ids=["broadcast", "joined"])
def test_samples_each_source_in_pareto_order(corpus, monkeypatch, few_sources):
    monkeypatch.setattr(mixing, "is_small", lambda _: few_sources)
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(0), "doc_id", "content"), 12) + 0.5
    ) / 2.0**52
    plan_rows = (
        mixing.plan_mix(with_conflicting_columns(corpus), (3, 1, 2), budget=1.5)
        .withColumn("draw", uniform_draw)
        .collect()
    )
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = dict(zip(["B", "a", "blank", "hot", "z", "é", None], [3, 1, 2] * 3))
    targets = compute_water_filling_targets(sizes, weights, 1.5 * sum(sizes.values()))

    assert len(plan_rows) == corpus.count()
    for source, rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 2 for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        nonempty_rows = [row for row in rows if row.size]
        if nonempty_rows and (remainder := targets[source] % sizes[source]):
            scale = remainder / sum(row.size**0.75 for row in nonempty_rows)
            odds = {
                row: 1 / (1 / min(scale * row.size**-0.25, 0.999) - 1)
                for row in nonempty_rows
            }
            copies = [
                row.copies
                for row in sorted(
                    nonempty_rows, key=lambda row: row.draw / (1 - row.draw) / odds[row]
                )
            ]
            assert (
                copies == sorted(copies, reverse=True) and copies[0] == copies[-1] + 1
            )


def test_mix_depends_on_seed_but_not_partitioning(corpus):
    def collect_copy_counts(df, seed):
        return collect_sorted_rows(
            mixing.plan_mix(df, (1,), seed=seed), "doc_id", "copies"
        )

    assert (
        collect_copy_counts(corpus, 0)
        == collect_copy_counts(corpus.repartition(5), 0)
        != collect_copy_counts(corpus, 1)
    )


def test_mixed_rows_match_plan_with_named_weights(corpus):
    input_df = with_conflicting_columns(corpus)
    plan_df = mixing.plan_mix(input_df, {"a": 1, None: 2}, budget=0.5)
    mixed_df = mixing.apply_mix_plan(input_df, plan_df)
    expected = Counter(
        doc_id
        for doc_id, copies in collect_sorted_rows(plan_df, "doc_id", "copies")
        for _ in range(copies)
    )
    assert (mixed_df.columns, Counter(row.doc_id for row in mixed_df.collect())) == (
        input_df.columns,
        expected,
    )
    assert {row.source for row in mixed_df.collect()} == {"a", None}


def test_oversized_budget_caps_every_document_at_max_copies(spark):
    input_df = create_df(
        spark, SOURCE_DOCUMENT_SCHEMA, [(1, "a b", "x"), (2, "c", "y"), (3, None, "y")]
    )
    assert collect_sorted_rows(
        mixing.plan_mix(input_df, (1, 9), budget=7), "doc_id", "taken"
    ) == [(1, 4), (2, 2), (3, 0)]


def test_empty_input_returns_empty_plan(spark):
    assert (
        mixing.plan_mix(create_df(spark, SOURCE_DOCUMENT_SCHEMA, []), (1,)).collect()
        == []
    )
