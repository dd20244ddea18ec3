"""In-memory part of the vector index: balanced centroids and a graph for nearest-centroid search."""

from __future__ import annotations

import numpy as np

_SPLIT_ITERATIONS = 8
_GRAPH_NEIGHBOURS = 16
_BEAM_WIDTH = 32
_ROWS_PER_CHUNK = 1024


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances using a matrix product, subject to rounding error."""
    squared_norms = np.square(rows).sum(axis=1)
    other_squared_norms = np.square(others).sum(axis=1)
    return np.maximum(
        squared_norms[:, None] - 2 * rows @ others.T + other_squared_norms, 0
    )


def find_nearest_rows(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest candidates, nearest first."""
    k = min(k, len(candidates))
    indices = []
    distances = []
    for start in range(0, len(queries), _ROWS_PER_CHUNK):
        squared = squared_distances(
            queries[start : start + _ROWS_PER_CHUNK], candidates
        )
        nearest = np.argpartition(squared, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(squared, nearest, axis=1), axis=1)
        indices.append(np.take_along_axis(nearest, order, axis=1))
        distances.append(np.take_along_axis(squared, indices[-1], axis=1))
    return np.concatenate(indices), np.sqrt(np.concatenate(distances))


def fit_balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of ``k`` equal-sized clusters, using recursive 2-means splits at a fixed rank."""
    if k == 1:
        return points.mean(axis=0, keepdims=True)
    split_index = len(points) * (k // 2) // k
    centred = points - points.mean(axis=0)
    direction = centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argsort(centred @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.concatenate(
        [
            fit_balanced_centroids(left, k // 2),
            fit_balanced_centroids(right, k - k // 2),
        ]
    )


class CentroidGraph:
    """Nearest-neighbour graph of centroids, kept connected by skip links at index offsets 1, 2, 4, ..."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        indices = np.arange(len(centroids))
        skip_links = (
            indices[:, None] + (1 << np.arange(len(centroids).bit_length()))
        ) % len(centroids)
        self._links = np.hstack(
            [
                find_nearest_rows(centroids, centroids, _GRAPH_NEIGHBOURS + 1)[0],
                skip_links,
            ]
        )

    def select(
        self, query: np.ndarray, max_ratio: float, min_results: int
    ) -> np.ndarray:
        """Return the indices of centroids within ``max_ratio`` times the query's distance to the nearest one.

        If too few qualify, return the nearest ``min_results`` instead. The beam search continues until every visited
        centroid that is within that distance or among the best so far has been expanded.
        """
        distances = np.full(len(self.centroids), np.nan)
        is_expanded = np.zeros(len(self.centroids), bool)
        visited = np.empty(0, np.intp)
        discovered = np.unique(self._links[0])
        while True:
            distances[discovered] = np.linalg.norm(
                self.centroids[discovered] - query, axis=1
            )
            visited = np.concatenate([visited, discovered])
            visited = visited[np.argsort(distances[visited], kind="stable")]
            num_results = max(
                min_results,
                np.count_nonzero(
                    distances[visited] / max_ratio <= distances[visited[0]]
                ),
            )
            beam = visited[: max(num_results, _BEAM_WIDTH)]
            frontier = beam[~is_expanded[beam]]
            if not len(frontier):
                return visited[:num_results]
            is_expanded[frontier] = True
            neighbours = np.unique(self._links[frontier])
            discovered = neighbours[np.isnan(distances[neighbours])]
