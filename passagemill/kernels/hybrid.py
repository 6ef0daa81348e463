"""Per-task hybrid search kernel: BM25 and cosine scores for a block of questions."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagemill.defaults import SCORE_DECIMALS
from passagemill.kernels.vectors import Vectors, positions_by_value, round_scores

RANKINGS = ("keyword", "vector")
# Sentinel score for a point excluded from a ranking. All other scores are integer millionths.
UNRANKED = -2 * 10**SCORE_DECIMALS
# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalization).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_QUESTION_BATCH_SIZE = 128


@dataclass(frozen=True)
class HybridScorer:
    """Score points against a block of questions, which are identified by position.

    ``terms`` holds each question's words as indices into ``vocabulary``. ``directions`` holds the
    questions' unit vectors, with NaN for those that have none. ``rarities`` holds each term's IDF,
    and ``mean_words`` is the average document length.
    """

    terms: list[list[int]]
    directions: np.ndarray
    vocabulary: pa.Array
    rarities: np.ndarray
    mean_words: float

    def leaders(self, batch: pa.RecordBatch, depth: int) -> pa.RecordBatch:
        """Return both scores for the points in each question's top ``depth`` of either ranking."""
        batch, kth = batch.sort_by("point_id"), min(depth, len(batch)) - 1
        candidates = [np.zeros((4, 0), np.int64)]
        for query_idx, scores in enumerate(self._scores(batch)):
            keys = _sort_keys(scores, np.arange(len(batch)), len(batch))
            in_top_k = keys <= np.partition(keys, kth)[:, kth, None]
            points = np.flatnonzero((in_top_k & (scores != UNRANKED)).any(axis=0))
            candidates.append(
                np.vstack([np.full(len(points), query_idx), points, scores[:, points]])
            )
        query_indices, points, *scores = np.hstack(candidates)
        columns = [query_indices, batch["point_id"].take(points), *scores]
        return pa.record_batch(columns, names=["asker", "point_id", *RANKINGS])

    def count_ahead(self, batch: pa.RecordBatch, pairs: pa.Table) -> np.ndarray:
        """Count the points in the batch that outrank each of the scored ``pairs``, per ranking."""
        batch = batch.sort_by("point_id")
        counts = np.zeros((2, len(pairs)), np.int64)
        positions = np.searchsorted(
            np.asarray(batch["point_id"]), np.asarray(pairs["point_id"])
        )
        pair_keys = _sort_keys(
            np.stack([pairs[name] for name in RANKINGS]), positions, len(batch)
        )
        rows_by_query = positions_by_value(np.asarray(pairs["asker"]))
        for query_idx, scores in enumerate(self._scores(batch)):
            rows = rows_by_query.get(query_idx, [])
            for ranking, keys in enumerate(
                _sort_keys(scores, np.arange(len(batch)), len(batch))
            ):
                counts[ranking, rows] = np.sort(keys).searchsorted(
                    pair_keys[ranking, rows]
                )
        return counts

    def _scores(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield a score matrix of shape (rankings, points) for each question."""
        postings = self._postings(batch["words"])
        unit_vectors = normalize_or_nan(batch["vector"], self.directions.shape[1])
        for start in range(0, len(self.terms), _QUESTION_BATCH_SIZE):
            block = slice(start, start + _QUESTION_BATCH_SIZE)
            for terms, cosines in zip(
                self.terms[block], self.directions[block] @ unit_vectors.T
            ):
                bm25 = np.zeros(len(batch))
                for points, weights in (
                    postings[term] for term in terms if term in postings
                ):
                    bm25[points] += weights
                scores = np.stack([np.where(bm25 > 0, bm25, np.nan), cosines])
                scaled = np.rint(round_scores(scores) * 10**SCORE_DECIMALS)
                yield np.where(np.isnan(scaled), UNRANKED, scaled).astype(np.int64)

    def _postings(self, words: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Build an inverted index mapping each term to its points and their BM25 weights."""
        terms = np.asarray(
            pc.index_in(words.flatten(), self.vocabulary).fill_null(-1), np.int64
        )
        lengths = np.asarray(words.value_lengths())
        pair_ids = (terms * len(words) + np.repeat(np.arange(len(words)), lengths))[
            terms >= 0
        ]
        pair_ids, term_freqs = np.unique(pair_ids, return_counts=True)
        terms, points = np.divmod(pair_ids, len(words))
        length_norm = (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * lengths[points] / self.mean_words
        )
        saturated_tf = (
            (_SATURATION + 1) * term_freqs / (term_freqs + _SATURATION * length_norm)
        )
        weights = self.rarities[terms] * saturated_tf
        return {
            term: (points[idx], weights[idx])
            for term, idx in positions_by_value(terms).items()
        }


def normalize_or_nan(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Normalize each vector to unit length. Invalid vectors become rows of NaN."""
    valid = Vectors.usable(column, dim)
    unit_vectors = np.full((len(column), dim), np.nan)
    unit_vectors[valid.rows] = valid.unit()
    return unit_vectors


def _sort_keys(
    scores: np.ndarray, positions: np.ndarray, num_positions: int
) -> np.ndarray:
    """Return integer keys that sort by descending score, then by position in the sorted ids."""
    return positions - scores * (num_positions + 1)
