"""Partition vectors into cells using distributed hierarchical spherical k-means.

A single k-means model has only as many cells as its bounded sample supports, so cell size would grow with
the table. Instead, each oversized cell is split by its own model. Centroids are shuffled to their vectors,
so no single machine has to hold them all.

Each cell member has three arrays with one entry per level, starting at the root: ``path`` (the cells leading
to it), ``homes`` (the cells nearest to its vector) and ``visits`` (the neighbouring cells it is also assigned to).
The root cell's id is the vector's dimension.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from hashpulse.llm.cells import (
    fit_centroids,
    assign_cells,
    normalise_vectors,
    deduplicate_seeds,
)
from hashpulse.operators.frames import broadcast_if_small
from hashpulse.session import materialize

# Minimum and target number of sampled vectors per centroid.
_LEAST_PER_CELL, _ENOUGH_PER_CELL = 8, 64

# Each level reduces cell size about 100x. Cells still oversized at the maximum depth are left unsplit.
_MAX_DEPTH = 6

_CENTROID_SCHEMA = pa.schema({"path": pa.list_(pa.int32()), "centroids": pa.binary()})


def compute_cell_sizes(members: DataFrame) -> DataFrame:
    """Return each cell's ``path`` and ``size``, plus the count, total copies and lowest node of its central members."""
    return members.groupBy("path").agg(
        count("*").alias("size"),
        count_if("is_central").alias("core_size"),
        F.sum(when(col("is_central"), col("copies"))).alias("core_copies"),
        F.min(when(col("is_central"), col("node"))).alias("core_root"),
    )


@dataclass(frozen=True)
class CellTree:
    """Hierarchical vector partitioner. See ``embeddings.near_duplicate_vectors`` for the parameters."""

    threshold: float
    reach: float | None
    sample_bytes: int
    cell_rows: int

    def members(self, nodes: DataFrame) -> DataFrame:
        """Return one row per ``node`` and leaf cell it belongs to, with its ``copies`` and ``embedding``.

        A member ``is_central`` if it is in its nearest cell at every level and its angle to the centroid
        is at most half the angle corresponding to the similarity threshold.
        """
        root_path = array(F.size("embedding"))
        empty_visits = array(array().cast("array<int>"))
        members = nodes.withColumns(
            {
                "path": root_path,
                "homes": root_path,
                "visits": empty_visits,
                "is_central": lit(False),
            }
        )
        leaf_members = []
        for level in range(_MAX_DEPTH):
            is_oversized = col("size") - col("core_size") > (
                self.cell_rows if level else 0
            )
            oversized_cells = materialize(
                compute_cell_sizes(members).where(is_oversized).select("path", "size")
            )
            if oversized_cells.isEmpty():
                break
            models = materialize(self._fitted(members, oversized_cells))
            leaf_members.append(
                members.join(broadcast_if_small(models.select("path")), "path", "anti")
            )
            members = self._divided(members, models)
        return reduce(DataFrame.unionByName, leaf_members, members)

    def _fitted(self, members: DataFrame, oversized_cells: DataFrame) -> DataFrame:
        """Fit k-means per oversized cell and return ``path``, ``size`` and ``centroids`` for those worth splitting."""
        sample_size = least(
            self.sample_bytes / (8 * F.size("embedding")),
            sqrt("size") * _ENOUGH_PER_CELL,
        )
        sample_key = shiftrightunsigned(xxhash64("path", "embedding"), 11) / float(
            1 << 53
        )
        candidates = members.join(broadcast_if_small(oversized_cells), "path").where(
            sample_key * col("size") <= sample_size + 40
        )
        samples = candidates.select(
            "path",
            "size",
            "embedding",
            sample_key.alias("draw"),
            ceil(sample_size).alias("wanted"),
        )
        models = samples.groupBy("path").applyInArrow(
            lambda rows: self._fit(rows), "path array<int>, centroids binary"
        )
        return models.join(oversized_cells, "path")

    def _fit(self, sample: pa.Table) -> pa.Table:
        """Fit about sqrt(cell size) centroids, which balances assignment cost against pairwise comparison cost."""
        path, size, sample_size = (
            sample[name][0].as_py() for name in ("path", "size", "wanted")
        )
        vectors = normalise_vectors(
            sample.sort_by("draw")["embedding"][:sample_size].combine_chunks()
        )
        is_root = len(path) == 1
        holdout, train = np.split(vectors, [0 if is_root else len(vectors) // 8])
        seeds = train[: max(1, min(math.isqrt(size), len(train) // _LEAST_PER_CELL))]
        centroids = fit_centroids(train, deduplicate_seeds(seeds, self.threshold))
        if not is_root and not self._halves_the_pairs(holdout, centroids):
            return _CENTROID_SCHEMA.empty_table()
        return pa.table([[path], [centroids.tobytes()]], schema=_CENTROID_SCHEMA)

    def _halves_the_pairs(self, holdout: np.ndarray, centroids: np.ndarray) -> bool:
        """Return whether the split at least halves the candidate pairs among held-out vectors.

        Splitting a dense cluster does not help, because every vector would be assigned to every cell.
        """
        if not len(holdout):
            return False
        nearest, neighbours = assign_cells(
            holdout, centroids, self._margin(holdout.shape[1])
        )
        cell_fractions = np.bincount(
            np.concatenate([nearest, neighbours.flatten().to_numpy()])
        ) / len(holdout)
        return cell_fractions @ cell_fractions <= 0.5

    def _divided(self, members: DataFrame, models: DataFrame) -> DataFrame:
        """Assign members of the fitted cells to child cells. A cell's centroids are replicated to all its chunks."""
        chunked = models.withColumn("chunks", ceil(sqrt("size") / _LEAST_PER_CELL))
        replicated = chunked.select(
            "path", "centroids", explode(sequence(lit(1), "chunks")).alias("chunk")
        )
        salted = members.drop("is_central").join(
            broadcast_if_small(chunked.select("path", "chunks")), "path"
        )
        salted = salted.withColumn(
            "chunk", pmod(F.hash("node"), col("chunks")) + 1
        ).drop("chunks")
        assignment_columns = {
            "home": lit(0),
            "near": array(lit(0)),
            "is_close": lit(False),
        }
        schema = salted.withColumns(assignment_columns).schema.toNullable()
        arrow_schema = to_arrow_schema(schema)
        cogrouped = salted.groupBy("path", "chunk").cogroup(
            replicated.groupBy("path", "chunk")
        )
        assigned = materialize(
            cogrouped.applyInArrow(
                lambda chunk, model: self._place(chunk, model).cast(arrow_schema),
                schema,
            )
        )

        path = array_append("path", col("cell"))
        nearest_path = array_append("homes", col("home"))
        return assigned.withColumn(
            "cell", explode(array_append("near", col("home")))
        ).select(
            "node",
            "copies",
            "embedding",
            path.alias("path"),
            nearest_path.alias("homes"),
            array_append("visits", when(col("cell") == col("home"), col("near"))).alias(
                "visits"
            ),
            (col("is_close") & (path == nearest_path)).alias("is_central"),
        )

    def _place(self, chunk: pa.Table, model: pa.Table) -> pa.Table:
        vectors = normalise_vectors(chunk["embedding"].combine_chunks())
        centroids = np.frombuffer(model["centroids"][0].as_py()).reshape(
            -1, vectors.shape[1]
        )
        nearest, neighbours = assign_cells(
            vectors, centroids, self._margin(vectors.shape[1])
        )
        is_close = (vectors * centroids[nearest]).sum(axis=1) >= math.sqrt(
            (1 + self.threshold) / 2
        ) + 1e-9
        assignment_columns = {"home": nearest, "near": neighbours, "is_close": is_close}
        return pa.table(
            dict(zip(chunk.column_names, chunk.columns)) | assignment_columns
        )

    def _margin(self, dimension: int) -> float:
        """Return the distance from a cell boundary within which a vector is also assigned to the neighbouring cell."""
        reach = min(1, 3 / math.sqrt(dimension)) if self.reach is None else self.reach
        return reach * math.sqrt(2 - 2 * self.threshold) / 2
