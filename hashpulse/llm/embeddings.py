"""Find near-duplicate embeddings by cosine similarity within spherical k-means cells (Abbas et al., 2023).

Identical vectors are first deduplicated into one node. Each node is assigned to its nearest (home) cell and
replicated to neighbouring cells whose boundary is close, to catch similar pairs across a boundary. Oversized
cells are split recursively. Each cell is then divided into blocks, and each block pair (tile) is one matrix
multiplication in one task. Tasks emit a link count and one edge per node rather than all matching pairs.

The core of an oversized cell holds the nodes within half the threshold angle of its centroid. They form a
clique, so their links are counted without comparison and a huge near-duplicate cluster takes linear time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from hashpulse.llm.cell_tree import CellTree, compute_cell_sizes
from hashpulse.llm.cells import normalise_vectors
from hashpulse.llm.groups import local_connected_components, with_component_ids
from hashpulse.operators.frames import (
    broadcast_if_small,
    count_per_key,
    join_skewed,
    sum_per_key,
)
from hashpulse.session import materialize, tidy

# Maximum size of the vector sample used to fit a cell's centroids in a single task.
SAMPLE_BYTES = 64 << 20

BLOCK_ROWS = 2048

# Above roughly this size, splitting a cell replicates fewer vectors than pairing its blocks.
CELL_ROWS = 8 * BLOCK_ROWS


@tidy
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    reach: float | None = None,
    sample_bytes: int = SAMPLE_BYTES,
    block_rows: int = BLOCK_ROWS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    A candidate pair is linked if its ``embedding`` values have the same dimension and a double-precision
    cosine similarity of at least ``threshold``. ``component_id`` is the minimum ID in the connected
    component, and that row is kept. Vectors that are null, empty or zero, or contain a null or non-finite
    element, have no links. Duplicate rows are linked to each other.

    When linked vectors fall in different cells, one is within half the maximum link distance of the cell
    boundary. ``reach`` scales this search margin, so 1 guarantees full recall. The default,
    3 / sqrt(dimension), covers three standard deviations of a randomly oriented difference at a
    fraction of the cost. Cells with more than ``cell_rows`` vectors are split recursively.
    ``sample_bytes`` limits only the k-means training sample; every vector is assigned and compared.
    """
    valid_embedding = when(_is_valid_embedding(), col("embedding")).alias("embedding")
    vectors_df = embeddings.select(col("vec_id").cast("bigint"), valid_embedding)
    distinct_df = count_per_key(
        vectors_df.dropna(subset="embedding"), ["embedding"], "copies"
    )
    nodes_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )
    cell_members_df = CellTree(threshold, reach, sample_bytes, cell_rows).members(
        nodes_df
    )

    matches_df = materialize(
        _find_similarity_edges(cell_members_df, threshold, block_rows)
    )
    counts_df = nodes_df.select(*_vector_hash_columns(), "node", "copies")
    counts_df = counts_df.join(
        sum_per_key(matches_df.drop("root"), ["node"]), "node", "left"
    )
    members_df = join_skewed(
        vectors_df.select("vec_id", *_vector_hash_columns()),
        counts_df,
        ["key_1", "key_2"],
        "left",
    )
    n_links = zeroifnull(zeroifnull("links") + col("copies") - 1).alias("n_links")
    edges_df = matches_df.filter("node != root").select("node", "root")
    return with_component_ids(
        materialize(members_df.select("vec_id", "node", n_links)), edges_df, "vec_id"
    ).drop("node")


def _is_valid_embedding() -> Column:
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return is_finite & exists("embedding", lambda value: value != 0)


def _vector_hash_columns() -> list[Column]:
    """Return a 128-bit hash key for joining rows to their nodes without shuffling the embeddings."""
    return [xxhash64(lit(seed), "embedding").alias(f"key_{seed}") for seed in (1, 2)]


def _find_similarity_edges(
    members_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return edges from ``node`` to a connected ``root``, with a ``links`` count. A node may have several rows."""
    large_cells_df = materialize(
        compute_cell_sizes(members_df).filter(col("size") > block_rows)
    )
    members_df = members_df.join(broadcast_if_small(large_cells_df), "path", "left")
    in_core = col("is_central") & col("size").isNotNull()

    # Core blocks are numbered last and are paired only with non-core blocks.
    n_blocks = greatest(ceil((col("size") - col("core_size")) / block_rows), lit(1))
    n_core_blocks = zeroifnull(ceil(col("core_size") / block_rows))
    block = when(in_core, n_blocks + pmod(F.hash("node"), n_core_blocks)).otherwise(
        pmod(F.hash("node"), n_blocks)
    )
    partner_blocks = sequence(
        lit(0), n_blocks + when(in_core, 0).otherwise(n_core_blocks) - 1
    )
    tiles = (
        members_df.withColumns({"block": block, "partner": explode(partner_blocks)})
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(
            "path",
            "low",
            "high",
            "block",
            "node",
            "copies",
            "homes",
            "visits",
            "embedding",
        )
        .groupBy("path", "low", "high")
    )
    edges_df = tiles.applyInArrow(
        lambda tile: _find_edges_in_tile(tile, threshold),
        "node long, root long, links long",
    )
    return edges_df.union(
        members_df.filter(in_core).select(
            "node", "core_root", col("core_copies") - col("copies")
        )
    )


def _find_edges_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node in the tile with its linked row count and the ``root`` of its local component."""
    path, low, high = (tile[name][0].as_py() for name in ("path", "low", "high"))
    node_ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = normalise_vectors(tile["embedding"].combine_chunks())
    in_home_cell = pc.list_element(tile["homes"], len(path) - 1).to_numpy() == path[-1]
    pairs = []
    for query_block, candidate_block in {(low, high), (high, low)}:
        queries = np.flatnonzero((block_ids == query_block) & in_home_cell)
        candidates = np.flatnonzero(block_ids == candidate_block)
        is_link = vectors[queries] @ vectors[candidates].T >= threshold
        # Count each pair once: order by node ID if both are in their home cell, and use only one cell per level.
        is_link &= ~in_home_cell[candidates] | (
            node_ids[queries, None] < node_ids[candidates]
        )
        for level in range(1, len(path)):
            is_link &= (
                _home_cell_mask(tile, level, queries, candidates)
                | _home_cell_mask(tile, level, candidates, queries).T
            )
        src, dst = np.nonzero(is_link)
        pairs.append(np.stack([queries[src], candidates[dst]]).astype(np.int32))
    src, dst = np.hstack(pairs)
    link_counts = np.bincount(src, copies[dst], len(node_ids)) + np.bincount(
        dst, copies[src], len(node_ids)
    )
    roots = node_ids[local_connected_components(len(node_ids), src, dst)]
    return pa.table(
        {"node": node_ids, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _home_cell_mask(
    tile: pa.Table, level: int, queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs compared in the query's home cell. If both home cells hold a pair, the lower ID is used."""
    cell = tile["path"][0][level].as_py()
    home_cells = pc.list_element(tile["homes"], level).to_numpy()
    neighbour_cells = pc.list_element(tile["visits"].combine_chunks(), level).take(
        queries
    )
    return (home_cells[queries, None] == cell) & ~(
        _neighbour_cell_mask(neighbour_cells, home_cells[candidates])
        & (home_cells[candidates] < cell)
    )


def _neighbour_cell_mask(
    neighbour_cells: pa.ListArray, cells: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix where entry (i, j) is true if ``neighbour_cells[i]`` contains ``cells[j]``."""
    flat_neighbours = neighbour_cells.flatten().to_numpy()
    unique_cells, inverse = np.unique(
        np.concatenate([cells, flat_neighbours]), return_inverse=True
    )
    mask = np.zeros((len(neighbour_cells), len(unique_cells)), bool)
    mask[pc.list_parent_indices(neighbour_cells).to_numpy(), inverse[len(cells) :]] = (
        True
    )
    return mask[:, inverse[: len(cells)]]
