"""Exact top-k cosine similarity search between two matrices of vectors.

A single-precision matrix product prunes nearly all pairs. The remaining candidates are rescored in
double precision, so the result matches exact arithmetic. For sparse queries, an upper bound
replaces the matrix product once a score threshold is known.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from passagemill.defaults import SCORE_DECIMALS
from passagemill.kernels.sparse import SparseBounds
from passagemill.kernels.vectors import Vectors, paired_cosines, round_scores

_QUERY_BATCH_SIZE = 1024
_SCORE_BATCH_SIZE = 1 << 22
_SCORE_STEP = 10.0**-SCORE_DECIMALS
_BUCKETS_PER_HIT = 4
# Above this fraction of pairs, a second matrix product is cheaper than scoring pair by pair.
_DENSE_FRACTION = 1 / 32
# Number of points to score first, so that a query's threshold is high enough to prune by bound.
_THRESHOLD_SAMPLE_SIZE = 2048
_MIN_POINTS_TO_BOUND = 256
# A bound saves no work if more than this fraction of the points pass it.
_BOUNDED_FRACTION = 1 / 64


class Matches(NamedTuple):
    """Scored pairs as parallel arrays: query index, point index and rounded cosine similarity."""

    query: np.ndarray = np.empty(0, int)
    point: np.ndarray = np.empty(0, int)
    score: np.ndarray = np.empty(0)

    @staticmethod
    def joined(parts: Sequence[Matches]) -> Matches:
        """Concatenate several sets of matches."""
        return Matches(*map(np.concatenate, zip(*parts, strict=True)))

    def best(
        self, k: int, tiebreaks: np.ndarray, groups: np.ndarray | None = None
    ) -> Matches:
        """Return the top ``k`` pairs for each query, sorted by query and then rank.

        ``tiebreaks`` and ``groups`` hold a small integer per point. Equal scores are ordered by
        ascending tiebreak, and only the best point of each group is kept.
        """
        distances = np.rint((1 - self.score) / _SCORE_STEP).astype(int)
        keys = (self.query, distances, tiebreaks[self.point])
        order = np.argsort(
            np.ravel_multi_index(keys, [key.max(initial=0) + 1 for key in keys])
        )
        selected = take_first_k_per_key(
            k, order, self.query, None if groups is None else groups[self.point]
        )
        return Matches(*(values[selected] for values in self))


class CandidateFilter:
    """Finds the candidate points for each query's top ``k``.

    ``floors`` holds a score threshold per query that at least k points are known to meet. The
    thresholds rise across calls, so progressively fewer pairs pass.
    """

    def __init__(self, queries: Vectors, k: int):
        self.queries = queries
        self.k = k
        self.floors = np.full(len(queries), -np.inf, np.float32)
        self._directions = queries.unit(np.float32)
        # Maximum error when comparing two approximate scores instead of their exact, rounded values.
        self._slack = (
            queries.values.shape[1] * np.finfo(np.float32).eps + 2 * _SCORE_STEP
        )

    def contenders(
        self,
        query_indices: np.ndarray,
        points: Vectors,
        groups: np.ndarray | None = None,
    ) -> Matches:
        """Return the candidate pairs, with exact scores, for the queries at ``query_indices``.

        ``groups`` holds a group id per point and must be sorted. If it is given, a threshold must
        be met by k distinct groups.
        """
        if (
            len(points) < _MIN_POINTS_TO_BOUND
            or not self._bounds.n_terms[query_indices].any()
        ):
            return self._by_product(query_indices, points, groups)
        if (
            len(points) <= 2 * _THRESHOLD_SAMPLE_SIZE
            or np.isfinite(self.floors[query_indices]).any()
        ):
            return self._by_bounds(query_indices, points, groups)
        split = _THRESHOLD_SAMPLE_SIZE
        sample_groups, rest_groups = (
            (None, None) if groups is None else np.split(groups, [split])
        )
        sample_matches = self._by_product(query_indices, points[:split], sample_groups)
        rest_matches = self._by_bounds(query_indices, points[split:], rest_groups)
        return Matches.joined(
            [sample_matches, rest_matches._replace(point=split + rest_matches.point)]
        )

    @cached_property
    def _bounds(self) -> SparseBounds:
        return SparseBounds.of(self.queries)

    def _by_bounds(
        self, query_indices: np.ndarray, points: Vectors, groups: np.ndarray | None
    ) -> Matches:
        """Find candidates by pruning with the sparse upper bounds.

        A query falls back to the matrix product if it has no bound, has no positive threshold, or
        lets too many points pass.
        """
        can_prune = (self._bounds.n_terms[query_indices] > 0) & (
            self.floors[query_indices] > self._slack
        )
        fallback_indices = [query_indices[~can_prune]]
        pairs = [np.empty((2, 0), int)]
        thresholds = self.floors - self._slack
        unit_points = points.unit(np.float32).T
        for batch, mask in self._bounds.reaching(
            query_indices[can_prune], thresholds, unit_points
        ):
            row, point = np.divmod(np.flatnonzero(mask), len(points))
            is_selective = np.bincount(
                row, minlength=len(batch)
            ) <= _BOUNDED_FRACTION * len(points)
            fallback_indices.append(batch[~is_selective])
            pairs.append(np.compress(is_selective[row], [batch[row], point], axis=1))
        query, point = np.hstack(pairs)
        scores = round_scores(paired_cosines(self.queries, query, points, point))
        meets_threshold = scores >= thresholds[query]
        matches = Matches(
            query[meets_threshold], point[meets_threshold], scores[meets_threshold]
        )
        return Matches.joined(
            [
                matches,
                self._by_product(np.concatenate(fallback_indices), points, groups),
            ]
        )

    def _by_product(
        self, query_indices: np.ndarray, points: Vectors, groups: np.ndarray | None
    ) -> Matches:
        if not len(points) or not len(query_indices):
            return Matches()
        bucket_starts = _bucket_starts(self.k, len(points), groups)
        unit_points = points.unit(np.float32).T
        batch_size = min(_QUERY_BATCH_SIZE, max(1, _SCORE_BATCH_SIZE // len(points)))
        matches = []
        for start in range(0, len(query_indices), batch_size):
            batch = query_indices[start : start + batch_size]
            approx_scores = self._directions.take(batch, axis=0) @ unit_points
            row, point = np.divmod(
                np.flatnonzero(self._passing(batch, approx_scores, bucket_starts)),
                len(points),
            )
            if len(row) > _DENSE_FRACTION * approx_scores.size:
                cosines = _cosine_matrix(self.queries[batch], points)[row, point]
            else:
                cosines = paired_cosines(self.queries, batch[row], points, point)
            matches.append(Matches(batch[row], point, round_scores(cosines)))
        return Matches.joined(matches)

    def raise_floors(self, top_k: Matches) -> None:
        """Set each query's threshold to its k-th score in a result of ``Matches.best``."""
        counts = np.bincount(top_k.query, minlength=len(self.floors))
        has_k_matches = counts == self.k
        self.floors[has_k_matches] = top_k.score[np.cumsum(counts)[has_k_matches] - 1]

    def _passing(
        self,
        query_indices: np.ndarray,
        approx_scores: np.ndarray,
        bucket_starts: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the scores that meet their thresholds, raised first if too many do."""
        thresholds = self.floors[query_indices]
        mask = approx_scores >= (thresholds - self._slack)[:, None]
        if np.count_nonzero(mask) <= self.k * len(query_indices):
            return mask
        thresholds = np.maximum(
            thresholds, _kth_score_lower_bound(self.k, approx_scores, bucket_starts)
        )
        if len(bucket_starts) >= self.k:
            self.floors[query_indices] = thresholds
        return approx_scores >= (thresholds - self._slack)[:, None]


def find_top_k_matches(queries: Vectors, points: Vectors, k: int) -> Matches:
    """Return each query's top ``k`` points, sorted by query and rank, with ties in point order."""
    candidates = CandidateFilter(queries, k).contenders(np.arange(len(queries)), points)
    return candidates.best(k, np.arange(len(points)))


def take_first_k_per_key(
    k: int, order: np.ndarray, keys: np.ndarray, groups: np.ndarray | None
) -> np.ndarray:
    """Return the first ``k`` indices per key from ``order``, which must keep equal keys adjacent.

    If ``groups`` is given, items are first deduplicated by key and group, keeping the earliest.
    """
    if groups is not None:
        composite_keys = keys[order] * (groups.max(initial=0) + 1) + groups[order]
        order = order[np.sort(np.unique(composite_keys, return_index=True)[1])]
    in_first_k = np.ones(len(order), bool)
    in_first_k[k:] = keys[order[k:]] != keys[order[:-k]]
    return order[in_first_k]


def _bucket_starts(k: int, n_points: int, groups: np.ndarray | None) -> np.ndarray:
    """Split the points into buckets of whole groups and return their start offsets.

    There is one bucket per group, or a small multiple of k buckets if that is fewer. Selecting
    among the bucket maxima is far cheaper than among all scores, and the bound is nearly as tight.
    """
    starts = (
        np.arange(n_points)
        if groups is None
        else np.flatnonzero(np.diff(groups, prepend=-1))
    )
    return starts[:: max(1, len(starts) // (_BUCKETS_PER_HIT * k))]


def _kth_score_lower_bound(
    k: int, scores: np.ndarray, bucket_starts: np.ndarray
) -> np.ndarray:
    """Return each row's k-th largest bucket maximum, or the smallest if there are fewer than k."""
    maxima = (
        scores
        if len(bucket_starts) == scores.shape[1]
        else np.maximum.reduceat(scores, bucket_starts, axis=1)
    )
    kth = -min(k, len(bucket_starts))
    return np.partition(maxima, kth, axis=1)[:, kth]


def _cosine_matrix(queries: Vectors, points: Vectors) -> np.ndarray:
    dots = np.matmul(queries.values, points.values.T, dtype=np.float64)
    return dots / np.sqrt(np.outer(queries.squares, points.squares))
