"""Nearest-centroid assignment, either exact or approximate through two-level clustering."""

import math

import numpy as np

from passagemill.kernels.top_k import find_top_k_matches
from passagemill.kernels.vectors import (
    Vectors,
    add_rows_by_group,
    positions_by_value,
    normalize_rows,
)

GROUPS_SEARCHED = 8
_CLUSTERING_ITERATIONS = 5


class CentroidRouter:
    """Assign vectors to their nearest centroid.

    Unless ``exact``, the k centroids are clustered into sqrt(k) groups and each vector probes only
    a few of them. This takes about 9 * sqrt(k) dot products per vector instead of k, and almost
    always finds the nearest centroid.
    """

    def __init__(self, centroids: Vectors, exact: bool):
        self.centres = centroids
        self.exact = exact or len(centroids) <= GROUPS_SEARCHED**2
        if not self.exact:
            self._directions = centroids.unit(np.float32)
            self._heads, self._members = _cluster_centroids(self._directions)

    def nearest(self, vectors: Vectors) -> np.ndarray:
        """Return the index of each vector's nearest centroid."""
        if self.exact:
            return find_top_k_matches(vectors, self.centres, 1).point
        unit_vectors = vectors.unit(np.float32)
        num_probes = min(GROUPS_SEARCHED, len(self._heads))
        probes = np.argpartition(unit_vectors @ self._heads.T, -num_probes, axis=1)[
            :, -num_probes:
        ]
        scores = np.empty(probes.size, np.float32)
        candidates = np.empty(probes.size, int)
        for group, positions in positions_by_value(probes.ravel()).items():
            similarities = (
                unit_vectors[positions // num_probes]
                @ self._directions[self._members[group]].T
            )
            scores[positions] = similarities.max(axis=1)
            candidates[positions] = self._members[group][similarities.argmax(axis=1)]
        return candidates[
            num_probes * np.arange(len(unit_vectors))
            + scores.reshape(probes.shape).argmax(axis=1)
        ]


def _cluster_centroids(
    unit_centroids: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    coarse_centroids = unit_centroids[:: math.isqrt(len(unit_centroids))]
    for _ in range(_CLUSTERING_ITERATIONS):
        labels = np.unique(
            (unit_centroids @ coarse_centroids.T).argmax(axis=1), return_inverse=True
        )[1]
        sums = np.zeros((labels.max() + 1, unit_centroids.shape[1]), np.float32)
        add_rows_by_group(sums, labels, unit_centroids)
        coarse_centroids = normalize_rows(sums)
    return coarse_centroids, list(positions_by_value(labels).values())
