"""The in-memory part of a vector index: balanced centroids and their nearest-neighbour graph.

All vectors have unit length, so Euclidean distance and cosine similarity give the same ranking.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A vector is assigned to up to this many lists whose centroids are almost as close as its nearest.
MAX_REPLICAS = 4
BOUNDARY_RATIO = 1.1

# Nearest neighbours per centroid, and the minimum number of top candidates that a search expands.
GRAPH_DEGREE = 16
BEAM_WIDTH = 16
# Minimum number of lists that a query probes, regardless of how close the nearest centroid is.
MIN_LISTS = 4

_SPLIT_ITERATIONS = 8
_BATCH_ROWS = 256


@dataclass(frozen=True)
class Centroids:
    """One centroid per posting list. Lists with adjacent ids are close in vector space."""

    vectors: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> Centroids:
        """Partition a sample into `n_lists` equal-sized clusters and build the centroid graph."""
        vectors = l2_normalize(np.array(_balanced_kmeans(sample, n_lists)))
        nearest = [
            np.argsort(-batch @ vectors.T, axis=1)[:, 1 : GRAPH_DEGREE + 1]
            for batch in _parts(vectors)
        ]
        # A ring through all lists keeps the graph connected when the data has isolated clusters.
        ring = (np.arange(n_lists)[:, None] + [-1, 1]) % n_lists
        return cls(vectors, np.hstack([np.vstack(nearest), ring]))

    def lists_holding(self, vectors: np.ndarray) -> np.ndarray:
        """Return a mask assigning each vector to its nearest list and any lists it borders.

        An additional list is skipped if its centroid is closer to an already selected centroid than
        to the vector, since a query would usually probe both.
        """
        cosines = vectors @ self.vectors.T
        n_candidates = min(2 * MAX_REPLICAS, len(self.vectors))
        candidates = np.argpartition(cosines, -n_candidates, axis=1)[:, -n_candidates:]
        nearest = np.take_along_axis(
            candidates, np.argsort(-np.take_along_axis(cosines, candidates, 1)), 1
        )
        distances = _cosine_to_euclidean(np.take_along_axis(cosines, nearest, 1))
        centroids = self.vectors[nearest]
        centroid_distances = _cosine_to_euclidean(
            centroids @ centroids.transpose(0, 2, 1)
        )
        selected = distances <= BOUNDARY_RATIO * distances[:, :1]
        for rank in range(1, nearest.shape[1]):
            redundant = (
                selected[:, :rank]
                & (centroid_distances[:, :rank, rank] < distances[:, [rank]])
            ).any(axis=1)
            selected[:, rank] &= ~redundant & (
                selected[:, :rank].sum(axis=1) < MAX_REPLICAS
            )
        mask = np.zeros((len(vectors), len(self.vectors)), bool)
        np.put_along_axis(mask, nearest, selected, 1)
        return mask

    def lists_to_search(self, queries: np.ndarray, ratio: float) -> np.ndarray:
        """Return a per-query mask of the lists within `ratio` times the distance of the nearest.

        Runs a beam search from a few fixed entry points, expanding the centroids that are within
        that distance or among the closest found so far.
        """
        n_lists = len(self.vectors)
        distances = np.full((len(queries), n_lists), np.inf)
        expanded = np.zeros(distances.shape, bool)
        discovered = np.zeros(distances.shape, bool)
        discovered[:, :: max(1, n_lists // (2 * BEAM_WIDTH))] = True
        while (frontier := discovered & np.isinf(distances)).any():
            for query_id in np.flatnonzero(frontier.any(axis=1)):
                list_ids = np.flatnonzero(frontier[query_id])
                distances[query_id, list_ids] = _cosine_to_euclidean(
                    self.vectors[list_ids] @ queries[query_id]
                )
            query_ids, list_ids = np.nonzero(
                _within_distance_ratio(distances, ratio, BEAM_WIDTH) & ~expanded
            )
            expanded[query_ids, list_ids] = True
            discovered[query_ids[:, None], self.links[list_ids]] = True
        return _within_distance_ratio(distances, ratio, MIN_LISTS)

    def ratios_to_reach(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the minimum ratio at which each query would probe a list containing its target."""
        distances = _cosine_to_euclidean(queries @ self.vectors.T)
        return np.where(self.lists_holding(targets), distances, np.inf).min(
            axis=1
        ) / distances.min(axis=1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _balanced_kmeans(vectors: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Compute centroids by recursive bisecting k-means with fixed cluster sizes."""
    if n_clusters == 1:
        return [vectors.mean(axis=0)]
    n_left = n_clusters // 2
    split = len(vectors) * n_left // n_clusters
    direction = vectors[np.argmin(vectors @ vectors[0])] - vectors[0]
    for _ in range(_SPLIT_ITERATIONS):
        vectors = vectors[np.argpartition(vectors @ direction, split)]
        direction = vectors[split:].mean(axis=0) - vectors[:split].mean(axis=0)
    return _balanced_kmeans(vectors[:split], n_left) + _balanced_kmeans(
        vectors[split:], n_clusters - n_left
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 1e-12))


def _within_distance_ratio(
    distances: np.ndarray, ratio: float, min_lists: int
) -> np.ndarray:
    kth = min(min_lists, distances.shape[1]) - 1
    threshold = np.maximum(
        ratio * distances.min(axis=1), np.partition(distances, kth, axis=1)[:, kth]
    )
    return np.isfinite(distances) & (distances <= threshold[:, None])


def _parts(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, range(_BATCH_ROWS, len(vectors), _BATCH_ROWS))
