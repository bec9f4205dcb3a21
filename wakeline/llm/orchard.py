"""Exact nearest-centroid search, based on Orchard, "A Fast Nearest-Neighbor Search Algorithm" (1991).

Each centroid has a neighbour list sorted by distance. For each vector, the search scans the list of the current best
centroid and restarts on a new list whenever it finds a closer one. By the triangle inequality, the scan can stop once
a neighbour is more than twice as far from the best centroid as the vector is. Centroids at exactly twice the distance
are still evaluated because they may tie. All distances in this module are squared and are exact integers.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np


class Nearest(NamedTuple):
    """Per-vector search results: nearest centroid, squared distance and number of distance computations."""

    clusters: np.ndarray
    distances: np.ndarray
    n_measured: np.ndarray


@dataclass(frozen=True)
class OrchardIndex:
    """Sorted ``neighbours`` per centroid. A scan stops when the best distance is below the next ``horizons`` entry."""

    centroids: np.ndarray
    neighbours: np.ndarray
    horizons: np.ndarray

    @classmethod
    def plant(cls, centroids: np.ndarray) -> Self:
        """Build the index. Memory usage is quadratic in the number of centroids."""
        pairwise_distances = np.stack(
            [_squared_norms(centroids - centroid) for centroid in centroids]
        )
        neighbours = np.argsort(pairwise_distances, axis=1, kind="stable")
        # Doubling a distance quadruples its square, and for integers x > 4 * d is equivalent to ceil(x / 4) > d.
        cutoffs = -(-np.take_along_axis(pairwise_distances, neighbours, axis=1) // 4)
        sentinel = np.full((len(centroids), 1), np.iinfo(np.int64).max)
        return cls(
            centroids, neighbours.astype(np.int32), np.hstack([cutoffs, sentinel])
        )

    def nearest(self, vectors: np.ndarray) -> Nearest:
        """Find each vector's nearest centroid in a vectorised search from centroid 0. Ties go to the lowest index."""
        best = np.zeros(len(vectors), np.int32)
        cursor = np.zeros(len(vectors), np.int32)
        distances = _squared_norms(vectors - self.centroids[0])
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[:, 0] = True
        active = np.arange(len(vectors))
        while len(
            active := active[
                self.horizons[best[active], cursor[active]] <= distances[active]
            ]
        ):
            candidates = self.neighbours[best[active], cursor[active]]
            cursor[active] += 1
            unvisited = ~visited[active, candidates]
            rows = active[unvisited]
            candidates = candidates[unvisited]
            visited[rows, candidates] = True
            new_dists = _squared_norms(
                vectors.take(rows, axis=0) - self.centroids.take(candidates, axis=0)
            )
            closer = (new_dists < distances[rows]) | (
                (new_dists == distances[rows]) & (candidates < best[rows])
            )
            improved = rows[closer]
            best[improved], distances[improved], cursor[improved] = (
                candidates[closer],
                new_dists[closer],
                0,
            )
        return Nearest(best, distances, visited.sum(axis=1))


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)
