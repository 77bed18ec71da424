"""Tests comparing graph algorithms with direct computations on graphs with long chains, hubs and dangling nodes."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from hashpulse.operators import graphs, tag_network
from hashpulse.plans.common_sql import DEDUPLICATED_MESSAGES
from hashpulse.plans.networks import mention_influence
from tests.helpers import fetch, create_df, messages, collect_sorted_rows


def exact_page_rank(weights):
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, ranks))


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(6).sample(range(100, 300), 200)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(10, 50)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
    ]
    expected = [
        (node, min(component))
        for component in (range(1, 4), range(10, 51), range(100, 300))
        for node in component
    ]
    assert (
        collect_sorted_rows(
            graphs.connected_components(create_df(spark, "a int, b int", edges))
        )
        == expected
    )


def test_nearest_sources_breaks_ties_by_smallest_label(spark):
    edges_df = create_df(spark, "a int, b int", [*pairwise(range(7)), (20, 21)])
    sources_df = create_df(
        spark, "node int, label string", [(0, "b"), (4, "a"), (4, "c"), (30, "d")]
    )
    expected = [
        (0, "b", 0),
        (1, "b", 1),
        (2, "a", 2),
        (3, "a", 1),
        (4, "a", 0),
        (5, "a", 1),
        (6, "a", 2),
        (30, "d", 0),
    ]
    assert collect_sorted_rows(graphs.nearest_sources(edges_df, sources_df)) == expected


def test_finds_tree_roots_at_any_depth(spark):
    parents_df = create_df(
        spark,
        "node int, parent int",
        [(n + 1, n) for n in range(300)] + [(1000, 150), (2001, 2000)],
    )
    expected = [(n, 0, n) for n in range(1, 301)] + [(1000, 0, 151), (2001, 2000, 1)]
    assert collect_sorted_rows(graphs.tree_tops(parents_df)) == expected


def test_page_rank_with_sharded_hub_edges(spark):
    rng = random.Random(7)
    weights = {tuple(rng.sample(range(25), 2)): rng.randint(1, 5) for _ in range(60)}
    weights |= {(0, target): 1 for target in range(1, 40)}
    edges_df = create_df(
        spark,
        "source int, target int, weight bigint",
        [(*edge, n) for edge, n in weights.items()],
    )
    ranks = dict(collect_sorted_rows(graphs.page_rank(edges_df, links_per_shard=8)))
    assert ranks == pytest.approx(exact_page_rank(weights), rel=1e-7)


def test_page_rank_is_accurate_for_small_isolated_cycle_in_large_graph(spark):
    star_df = spark.range(3, 50_003).selectExpr(
        "id AS source", "2L AS target", "1L AS weight"
    )
    cycle_df = create_df(
        spark, "source bigint, target bigint, weight bigint", [(0, 1, 1), (1, 0, 1)]
    )
    ranks = dict(
        collect_sorted_rows(
            graphs.page_rank(star_df.union(cycle_df)).filter("node <= 3")
        )
    )
    assert ranks[0] / ranks[3] == pytest.approx(1 / 0.15, rel=1e-7)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_mention_influence_matches_exact_page_rank(spark, data_dirs, tables):
    sql = f"WITH {DEDUPLICATED_MESSAGES} SELECT lower(author), text FROM firsts WHERE author NOTNULL AND text NOTNULL"
    weights = Counter(
        (author, handle)
        for author, text in fetch(data_dirs[tables], sql)
        for handle in {name.lower() for name in re.findall("@([A-Za-z0-9_]+)", text)}
        - {author}
    )
    ranks = dict(collect_sorted_rows(mention_influence(spark, data_dirs[tables])))
    assert ranks == pytest.approx(exact_page_rank(weights), rel=1e-6)


def test_counts_all_tag_pairs_for_messages_with_many_tags(spark):
    rng, tag_pool = random.Random(8), [f"#t{n}" for n in range(220)]
    tag_sets = [rng.sample(tag_pool, size) for size in (150, 97, 49, 48, 25, 24, 3, 1)]
    tag_sets += [[f"#only{n}" for n in range(30)]] * 2
    pair_counts = Counter(
        pair for tags in tag_sets for pair in combinations(sorted(tags), 2)
    )
    result_df = tag_network.count_tag_pairs(
        tag_network.count_tag_sets(messages(spark, *map(" ".join, tag_sets)))
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 2
    )
