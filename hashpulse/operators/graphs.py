"""Graph algorithms implemented as iterative joins.

Each pass is materialized to shared storage, which truncates lineage and limits the cost of a lost
executor to one pass. All algorithms run to convergence, with no depth limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    stack,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hashpulse.operators.frames import join_aggregate
from hashpulse.session import discard, materialize, tidy

# Nodes with more edges than this have their edges sharded across several tasks.
LINKS_PER_SHARD = 500_000

# Number of joins against the same table in each pass. That table is shuffled once per pass.
_ITERATIONS_PER_PASS = 8
_POINTER_JUMPS_PER_PASS = 3


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in ``links`` with the smallest node in its connected ``component``.

    ``links`` has two node columns and no self-loops. Large-star and small-star steps (Kiveris et al.,
    SoCC 2014) contract even a long chain in a logarithmic number of passes and never increase the edge count.
    """
    endpoint_cols = links.columns
    edges = materialize(
        links.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        discard(previous_edges)
    roots = edges.select("low").distinct().select("low", "low")
    return edges.select("high", "low").union(roots).toDF("node", "component")


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = join_aggregate(edges, _get_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_aggregate(edges, _get_min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    node_status = endpoints.groupBy("node").agg(
        ((F.min("side") == 0) & (count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


@tidy
def nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with the ``hops`` to its nearest sources and their smallest ``label``.

    Uses multi-source BFS. ``links`` is a two-column undirected edge list; ``sources`` has ``node`` and ``label``.
    """
    src_col, dst_col = links.columns
    links = materialize(
        links.select(
            stack(lit(2), src_col, dst_col, dst_col, src_col).alias("node", "neighbour")
        )
    )
    levels = [materialize(sources.groupBy("node").agg(F.min("label").alias("label")))]
    while not levels[-1].isEmpty():
        neighbours = links.join(levels[-1], "node").groupBy(
            col("neighbour").alias("node")
        )
        # An already visited neighbour can only be on the current or previous level.
        visited = reduce(DataFrame.union, levels[-2:])
        levels.append(
            materialize(
                neighbours.agg(F.min("label").alias("label")).join(
                    visited, "node", "left_anti"
                )
            )
        )
    return reduce(
        DataFrame.union,
        (level.withColumn("hops", lit(hops)) for hops, level in enumerate(levels)),
    )


@tidy
def tree_tops(parents: DataFrame) -> DataFrame:
    """Find the root (``top``) of each ``node`` that has a ``parent``, and its distance in ``hops``.

    The edges must be acyclic. Each pointer-jumping pass quadruples the distance covered and writes only
    the nodes that were still unresolved.
    """
    parents = materialize(parents.select("node", col("parent").alias("top")))
    non_roots = parents.select(col("node").alias("top"), lit(False).alias("arrived"))
    initial_pointers = parents.join(non_roots, "top", "left").fillna({"arrived": True})
    pointers = materialize(
        initial_pointers.select("node", "top", lit(1).alias("hops"), "arrived")
    )
    resolved = pointers.filter("arrived")
    while not (unresolved := pointers.filter("NOT arrived")).isEmpty():
        ancestor_lookup = resolved.union(unresolved).toDF(
            "top", "next_top", "next_hops", "next_arrived"
        )
        for _ in range(_POINTER_JUMPS_PER_PASS):
            unresolved = unresolved.join(ancestor_lookup, "top", "left").select(
                "node",
                coalesce("next_top", "top").alias("top"),
                (col("hops") + zeroifnull("next_hops")).alias("hops"),
                coalesce("next_arrived", "arrived").alias("arrived"),
            )
        pointers = materialize(unresolved)
        resolved = resolved.union(pointers.filter("arrived"))
    return resolved.drop("arrived")


@tidy
def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute the PageRank (``rank``) of each ``node`` from ``edges`` (``source``, ``target``, ``weight``).

    With probability ``damping``, the random walk follows an outgoing edge chosen in proportion to its weight.
    Otherwise, or at a dangling node, it teleports to a random node. Ranks sum to 1. Iteration stops once
    the relative change of every rank, however small the rank, is at most ``tolerance``.
    """
    transitions = materialize(
        _build_transitions(materialize(edges), damping, links_per_shard)
    )
    ranks = transitions.filter(col("shards").isNotNull()).select(
        "node", "shards", "jump_chance", lit(1.0).alias("rank")
    )
    num_nodes, teleport_mass, max_shards = ranks.agg(
        count("*"), F.sum("jump_chance"), F.max("shards")
    ).first()
    total_rank = max_change = num_nodes
    while max_change > tolerance:
        # Teleport mass is only recomputed between passes, so several iterations run as one Spark job.
        # This changes the scale of intermediate ranks, but not the proportions they converge to.
        for _ in range(_ITERATIONS_PER_PASS):
            ranks = _run_pagerank_iteration(
                transitions, ranks, teleport_mass / num_nodes, is_sharded=max_shards > 1
            )
        ranks = materialize(ranks)
        teleport_contribution = col("rank") * col("jump_chance")
        total_rank, teleport_mass, max_change = ranks.agg(
            F.sum("rank"), F.sum(teleport_contribution), F.max("change")
        ).first()
    return ranks.select("node", try_divide("rank", lit(total_rank)).alias("rank"))


def _build_transitions(
    edges: DataFrame, damping: float, links_per_shard: int
) -> DataFrame:
    """Return each edge's transition probability (``chance``), plus a metadata-only self-loop per node."""
    endpoints = edges.select(
        stack(lit(2), "source", "weight", "target", lit(None)).alias("node", "weight")
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("out_weight"),
        (floor(count("weight") / links_per_shard) + 1).alias("shards"),
    )
    transitions = join_aggregate(
        edges.withColumnRenamed("source", "node"), nodes, "node"
    ).select(
        "node",
        pmod(xxhash64("target"), "shards").alias("shard"),
        "target",
        (damping * col("weight") / col("out_weight")).alias("chance"),
    )
    self_loops = nodes.select(
        "node",
        lit(0).alias("shard"),
        col("node").alias("target"),
        lit(0.0).alias("chance"),
        "shards",
        when(isnull("out_weight"), 1.0).otherwise(1 - damping).alias("jump_chance"),
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _run_pagerank_iteration(
    links: DataFrame, ranks: DataFrame, teleport_per_node: float, is_sharded: bool
) -> DataFrame:
    if is_sharded:
        replicated_ranks = ranks.select(
            "node", "rank", expr("explode(sequence(0, shards - 1)) AS shard")
        )
        contributions = links.join(replicated_ranks, ["node", "shard"])
    else:
        contributions = links.join(ranks.select("node", "rank"), "node")
    rank = expr("sum(chance * rank)") + teleport_per_node
    previous_rank = expr("max(rank) FILTER (WHERE shards IS NOT NULL)")
    return contributions.groupBy(col("target").alias("node")).agg(
        rank.alias("rank"),
        F.abs(1 - previous_rank / rank).alias("change"),
        F.max("shards").alias("shards"),
        F.max("jump_chance").alias("jump_chance"),
    )
