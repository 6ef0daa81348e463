"""Cheap upper bounds on cosine similarity for sparse queries, such as word count vectors.

Query magnitudes are rounded up to integer multiples of the query's smallest nonzero magnitude, and
point magnitudes are quantized to bytes, also rounding up. The bound is then a sum of a few of the
point's bytes, whereas a matrix product reads every dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from passagemill.kernels.vectors import Vectors, positions_by_value

# A bound is only worthwhile for queries with at most one term per this many dimensions.
_DIMENSIONS_PER_TERM = 8
_MAX_TERMS = 48
# Quantization scale for unit vectors. A finer scale would overflow the uint8 sums.
_STEPS = 48
_VECTOR_BATCH_SIZE = 1024
_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class SparseBounds:
    """Queries encoded as ``n_terms`` dimension indices each, which may repeat.

    A query with no terms has no bound.
    """

    n_terms: np.ndarray
    terms: np.ndarray  # dimension indices, concatenated in query order
    scales: np.ndarray  # quantized sum that corresponds to a cosine of 1

    @staticmethod
    def of(queries: Vectors) -> SparseBounds:
        """Build bounds for the queries that have few terms and whose sums always fit in a byte."""
        max_terms = min(queries.values.shape[1] // _DIMENSIONS_PER_TERM, _MAX_TERMS)
        parts = []
        for start in range(0, len(queries) + 1, _VECTOR_BATCH_SIZE):
            batch = queries[start : start + _VECTOR_BATCH_SIZE]
            is_nonzero = batch.values != 0
            rows, dimensions = np.nonzero(
                is_nonzero & (is_nonzero.sum(axis=1) <= max_terms)[:, None]
            )
            magnitudes = np.abs(batch.values[rows, dimensions], dtype=np.float64)
            minima = np.full(len(batch), np.inf)
            np.minimum.at(minima, rows, magnitudes)
            repeats = np.ceil(
                np.minimum(magnitudes, (max_terms + 1) * minima[rows]) / minima[rows]
            ).astype(int)
            n_terms = np.bincount(rows, repeats, len(batch)).astype(int)
            max_sums = (
                _STEPS * np.sqrt(np.bincount(rows, repeats**2, len(batch))) + n_terms
            )
            has_bound = (n_terms <= max_terms) & (max_sums < 255)
            terms = np.repeat(dimensions, repeats * has_bound[rows])
            parts.append(
                (n_terms * has_bound, terms, _STEPS * np.sqrt(batch.squares) / minima)
            )
        return SparseBounds(*map(np.concatenate, zip(*parts, strict=True)))

    def reaching(
        self, query_indices: np.ndarray, thresholds: np.ndarray, unit_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices with a mask of the points that may meet their thresholds.

        ``unit_points`` has one column per point.
        """
        quantized = np.empty(unit_points.shape, np.uint8)
        for start in range(0, quantized.shape[1], _VECTOR_BATCH_SIZE):
            batch = slice(start, start + _VECTOR_BATCH_SIZE)
            quantized[:, batch] = np.ceil(np.abs(unit_points[:, batch]) * _STEPS)
        term_offsets = np.cumsum(self.n_terms) - self.n_terms
        batch_size = max(1, _BATCH_BYTES // (2 * quantized.shape[1]))
        for n_terms, indices in positions_by_value(self.n_terms[query_indices]).items():
            indices = query_indices[indices]
            terms = self.terms[term_offsets[indices] + np.arange(n_terms)[:, None]]
            min_sums = np.ceil(thresholds[indices] * self.scales[indices]).astype(
                np.uint8
            )[:, None]
            for start in range(0, len(indices), batch_size):
                first_terms, *other_terms = terms[:, start : start + batch_size]
                sums = quantized.take(first_terms, axis=0)
                for dimensions in other_terms:
                    sums += quantized.take(dimensions, axis=0)
                yield indices[start : start + batch_size], sums >= min_sums[
                    start : start + batch_size
                ]
