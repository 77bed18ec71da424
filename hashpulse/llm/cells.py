"""Spherical k-means: partition the unit sphere into cells and find those that may hold a vector's near neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Limits the number of cosine similarities held in memory at once.
_MAX_DOT_PRODUCTS_PER_BATCH = 1 << 21


def normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """Return a float64 matrix of L2-normalised rows. Vectors must be finite, non-zero and of equal dimension."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Rescale first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_centroids(
    sample: np.ndarray, seeds: np.ndarray, iterations: int = 8
) -> np.ndarray:
    """Fit one unit-length centroid per seed to a sample of unit vectors. Empty cells keep their previous centroid."""
    centroids = seeds.copy()
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        for row_slice, similarities in _iter_cosine_similarities(sample, centroids):
            np.add.at(sums, similarities.argmax(axis=1), sample[row_slice])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def deduplicate_seeds(seeds: np.ndarray, threshold: float) -> np.ndarray:
    """Drop seeds whose cosine similarity to an earlier seed is at least ``threshold``.

    Otherwise a cluster of near-duplicates would get many cells, with each of its vectors assigned to all of them.
    """
    first_matches = [
        (similarities >= min(threshold, 1 - 1e-9)).argmax(axis=1)
        for _, similarities in _iter_cosine_similarities(seeds, seeds)
    ]
    return seeds[np.concatenate(first_matches) == np.arange(len(seeds))]


def assign_cells(
    vectors: np.ndarray, centroids: np.ndarray, margin: float
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each vector's nearest cell and the other cells whose boundary with that cell is within ``margin``."""
    nearest_batches, neighbour_batches = [], []
    for _, similarities in _iter_cosine_similarities(vectors, centroids):
        nearest = similarities.argmax(axis=1)
        # Distance to a cell boundary is the similarity difference divided by the distance between the two centroids.
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[nearest] @ centroids.T, 0)
        )
        is_near = (
            similarities.max(axis=1, keepdims=True) - similarities
            <= margin * centroid_distances + 1e-12
        )
        is_near[np.arange(len(nearest)), nearest] = False
        offsets = np.concatenate([[0], is_near.sum(axis=1).cumsum()])
        nearest_batches.append(nearest)
        neighbour_batches.append(
            pa.ListArray.from_arrays(offsets, np.nonzero(is_near)[1].astype(np.int32))
        )
    return np.concatenate(nearest_batches).astype(np.int32), pa.concat_arrays(
        neighbour_batches
    )


def _iter_cosine_similarities(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    batch_size = max(1, _MAX_DOT_PRODUCTS_PER_BATCH // len(centroids))
    for start in range(0, len(vectors), batch_size):
        row_slice = slice(start, start + batch_size)
        yield row_slice, vectors[row_slice] @ centroids.T
