"""Plain Python reference implementations of the text and search logic, for use in tests."""

import math

import numpy as np


def unit_vectors(vectors: dict, dim: int = 384) -> dict:
    """Return the valid vectors, L2-normalized and sorted by key."""
    normalized = {}
    for key, vector in sorted(vectors.items()):
        values = np.array(vector if vector is not None else [], dtype=float)
        if len(values) == dim and np.isfinite(values).all() and values.any():
            normalized[key] = values / np.linalg.norm(values)
    return normalized


def rounded_cosine(a, b) -> float:
    a = np.array(a, dtype=float)
    b = np.array(b, dtype=float)
    cosine = a @ b / math.sqrt((a @ a) * (b @ b))
    return math.copysign(math.floor(abs(cosine) * 1e6 + 0.5), cosine) / 1e6


def rank_points(query, points: dict, dim: int = 384) -> list[tuple]:
    """Return (id, score) for every valid point, by descending cosine similarity."""
    if not unit_vectors({0: query}, dim):
        return []
    scores = [
        (key, rounded_cosine(query, points[key])) for key in unit_vectors(points, dim)
    ]
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))


def spherical_k_means(points: np.ndarray, centroids: np.ndarray, n_iterations: int):
    """Return the final centroids and each point's cluster index."""
    centroids = centroids.copy()
    for _ in range(n_iterations):
        assignments = np.round(points @ centroids.T, 6).argmax(axis=1)
        for cluster in set(assignments):
            total = points[assignments == cluster].sum(axis=0)
            if total.any():
                centroids[cluster] = total / np.linalg.norm(total)
    return centroids, np.round(points @ centroids.T, 6).argmax(axis=1)
