"""Test near-duplicate vector links and groups against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hashpulse.llm.cell_tree import CellTree, compute_cell_sizes
from hashpulse.llm.embeddings import near_duplicate_vectors
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import brute_force_components, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_to_cosines(rng, vectors, cosines):
    """Return unit vectors in random directions with exactly the given cosine similarities to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def table(spark, matrix):
    return create_df(
        spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist()))
    ).repartition(3)


def collect_cell_sizes(vectors_df, tree):
    nodes_df = vectors_df.select(
        col("vec_id").alias("node"), lit(1).alias("copies"), "embedding"
    )
    return compute_cell_sizes(tree.members(nodes_df)).collect()


def test_full_reach_finds_each_link_once_when_cells_are_split_into_blocks(spark):
    rng = np.random.default_rng(5)
    base = l2_normalize(rng.normal(size=(400, 6)))
    cluster = rotate_to_cosines(rng, base[[0] * 200], rng.uniform(0.95, 1, 200))
    matrix = rng.permutation(np.vstack([base, cluster, base[[1] * 30], 7 * base[:5]]))
    adjacency = l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95
    component_ids = brute_force_components(
        range(len(matrix)), lambda i, j: adjacency[i, j]
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(matrix))
    ]
    assert (
        collect_sorted_rows(
            near_duplicate_vectors(table(spark, matrix), reach=1, block_rows=64)
        )
        == expected
    )


def test_link_counts_are_exact_for_dense_cluster_and_border_points(spark):
    rng = np.random.default_rng(7)
    base = l2_normalize(rng.normal(size=(2000, 32)))
    cosines = np.concatenate([np.full(950, 0.995), rng.uniform(0.93, 0.99, 50)])
    matrix = np.vstack([base, rotate_to_cosines(rng, base[[0] * 1000], cosines)])
    link_counts = collect_sorted_rows(
        near_duplicate_vectors(table(spark, matrix), block_rows=100),
        "vec_id",
        "n_links",
    )
    assert link_counts == list(
        enumerate(((matrix @ matrix.T >= 0.95).sum(axis=1) - 1).tolist())
    )


@pytest.mark.parametrize("dimension", [64, 384])
def test_default_reach_has_high_recall_at_threshold_and_no_false_positives(
    spark, dimension
):
    rng = np.random.default_rng(6)
    base = l2_normalize(rng.normal(size=(3000, dimension)))
    neighbors = rotate_to_cosines(
        rng, base, np.where(np.arange(3000) < 2000, 0.95 + 1e-9, 0.95 - 1e-9)
    )
    link_counts = np.array(
        collect_sorted_rows(
            near_duplicate_vectors(table(spark, np.vstack([base, neighbors]))),
            "vec_id",
            "n_links",
        )
    )
    assert link_counts[:2000, 1].mean() >= 0.97
    assert link_counts[2000:3000, 1].sum() == 0


def test_recursively_split_cells_stay_small_and_count_each_link_once(spark):
    matrix = l2_normalize(np.random.default_rng(8).normal(size=(6000, 4)))
    vectors_df = table(spark, matrix)
    options = {
        "threshold": 0.995,
        "reach": 1,
        "sample_bytes": 8 * 4 * 80,
        "cell_rows": 150,
    }
    cells = collect_cell_sizes(vectors_df, CellTree(**options))
    assert (
        max(len(cell.path) for cell in cells) >= 4
        and np.median([cell.size for cell in cells]) <= 150
    )
    link_counts = collect_sorted_rows(
        near_duplicate_vectors(vectors_df, block_rows=64, **options),
        "vec_id",
        "n_links",
    )
    assert link_counts == list(
        enumerate(((matrix @ matrix.T >= 0.995).sum(axis=1) - 1).tolist())
    )


def test_default_reach_maintains_recall_across_tree_levels(spark):
    rng = np.random.default_rng(9)
    base = l2_normalize(rng.normal(size=(2000, 64)))
    vectors_df = table(
        spark,
        np.vstack([base, rotate_to_cosines(rng, base, np.full(2000, 0.95 + 1e-9))]),
    )
    result_df = near_duplicate_vectors(
        vectors_df, sample_bytes=8 * 64 * 200, cell_rows=200
    )
    assert np.mean(collect_sorted_rows(result_df, "n_links")) >= 0.95


def test_cells_are_partitioned_by_embedding_dimension(spark):
    rng = np.random.default_rng(10)
    rows = list(
        enumerate(
            rng.normal(size=(900, 8)).tolist() + rng.normal(size=(400, 12)).tolist()
        )
    )
    cells = collect_cell_sizes(
        create_df(spark, VECTOR_SCHEMA, rows), CellTree(0.95, None, 1 << 20, 1000)
    )
    assert [
        sum(cell.path[0] == dimension for cell in cells) for dimension in (8, 12)
    ] == [30, 20]


def test_dense_cluster_is_not_split_unnecessarily(spark):
    rng = np.random.default_rng(11)
    cluster = rotate_to_cosines(
        rng, l2_normalize(np.ones((1500, 64))), np.full(1500, 0.96)
    )
    assert {
        len(cell.path)
        for cell in collect_cell_sizes(
            table(spark, cluster), CellTree(0.95, 1, 1 << 20, 100)
        )
    } == {2}


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
    ]
    rows += [(22, [1.0, -1.0]), (30, [1.0, 1.0, 0.0]), (31, [1.0, 1.0, 0.1])]
    expected = [(None, 3, 20, False), *((n, 0, n, True) for n in range(12))]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (22, 0, 22, True),
    ]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert (
        collect_sorted_rows(
            near_duplicate_vectors(
                with_conflicting_columns(create_df(spark, VECTOR_SCHEMA, rows))
            )
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_empty_and_single_row_inputs_have_no_links(spark, rows):
    assert collect_sorted_rows(
        near_duplicate_vectors(create_df(spark, VECTOR_SCHEMA, rows))
    ) == [(1, 0, 1, True)] * len(rows)
