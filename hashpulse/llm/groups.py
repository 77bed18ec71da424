"""Group near duplicates into connected components without emitting every pair in a group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from hashpulse.operators.frames import join_skewed
from hashpulse.operators.graphs import connected_components
from hashpulse.session import materialize


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's connected component, computed within a single task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def with_component_ids(
    members_df: DataFrame, edges_df: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, the minimum ID in the row's connected component, and ``kept``, true for rows with that ID.

    ``members_df`` must be materialized and map each row to a ``node``, which is null for rows outside the graph.
    ``edges_df`` has two node columns and no self-loops. Exact duplicates share a node, so they need no edges.
    """
    labelled_df = join_skewed(
        members_df, connected_components(edges_df), ["node"], "left"
    )
    labelled_df = materialize(
        labelled_df.withColumn("component", coalesce("component", "node"))
    )
    min_ids_df = labelled_df.groupBy("component").agg(
        F.min(id_column).alias("component_id")
    )
    return (
        join_skewed(labelled_df, min_ids_df, ["component"], "left")
        .withColumn("component_id", coalesce("component_id", id_column))
        .withColumn("kept", col("component_id").eqNullSafe(col(id_column)))
        .drop("component")
    )
