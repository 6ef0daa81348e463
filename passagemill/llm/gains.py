"""Prune sources that cannot remove any more of a text, without running a full comparison.

A chain of common runs (see ``chains``) skips unmatched tokens on either side. Its score therefore
depends only on the number of matched tokens and on its start and end positions in the two texts,
so prefix sums give an upper bound on that score for all sources at once.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from passagemill.llm.arrays import Ragged, concat_ranges, run_starts
from passagemill.llm.probes import find_dense_spans

_CELLS_PER_TOKEN = 8
_MATCH_BATCH_SIZE = 1 << 15
_ROUNDING_TOLERANCE = 1e-3


class SourceIndex:
    """Inverted index of each token's first and last position in each of the ``sources``.

    A passage has at least ``length`` tokens, each a shingle of ``shingle_size`` words, and a
    similarity of at least ``threshold``.
    """

    def __init__(
        self, sources: Ragged, length: int, shingle_size: int, threshold: float
    ):
        self._length = length
        self._width = shingle_size
        self._threshold = threshold
        self._n_sources = len(sources.lengths)
        # Pack positions into the tokens' low bits, since sort is much faster than argsort.
        # Any resulting token collisions only loosen the upper bound.
        self._bits = len(sources.values).bit_length()
        packed = sources.values >> self._bits << self._bits
        packed = np.sort(packed | np.arange(len(packed), dtype=np.uint64))
        order = (packed & (1 << self._bits) - 1).astype(int)
        tokens = packed >> self._bits
        source_ids = sources.owners[order]
        is_new_token = run_starts(tokens)
        keys = (np.cumsum(is_new_token) - 1) * self._n_sources + source_ids
        bounds = np.append(np.flatnonzero(run_starts(keys)), len(keys))
        positions = (order - sources.offsets[source_ids]).astype(np.int32)
        self._tokens = tokens[is_new_token]
        self._keys = keys[bounds[:-1]]
        self._first_owners = source_ids[is_new_token]
        self._owners = source_ids[bounds[:-1]].astype(
            np.min_scalar_type(self._n_sources)
        )
        self._firsts = positions[bounds[:-1]]
        self._lasts = positions[bounds[1:] - 1]
        self._maybe_known = np.zeros(
            _CELLS_PER_TOKEN << len(self._tokens).bit_length(), bool
        )
        self._maybe_known[self._cells(self._tokens)] = True

    def promising(
        self, tokens: np.ndarray, keep_mask: np.ndarray, n_sources: int
    ) -> Iterator[int]:
        """Yield the sources, among the first ``n_sources``, that may match a passage with a kept word.

        ``keep_mask`` marks the words not yet removed. The caller clears it in place as it finds
        passages, which prunes further sources.
        """
        if not (n_sources and len(self._tokens) and len(tokens)):
            return
        tokens = tokens >> self._bits
        positions = np.flatnonzero(self._maybe_known[self._cells(tokens)])
        token_ids = np.minimum(
            np.searchsorted(self._tokens, tokens[positions]), len(self._tokens) - 1
        )
        is_match = (self._tokens[token_ids] == tokens[positions]) & (
            self._first_owners[token_ids] < n_sources
        )
        is_match[is_match] = self._near_uncut(positions[is_match], keep_mask)
        if not is_match.any():
            return
        positions = positions[is_match]
        base_keys = token_ids[is_match] * self._n_sources
        lower_bounds, upper_bounds = np.searchsorted(
            self._keys, [base_keys, base_keys + n_sources]
        )
        batch_size = max(
            1,
            n_sources
            * _MATCH_BATCH_SIZE
            // max(1, int((upper_bounds - lower_bounds).sum())),
        )
        splits = [
            np.searchsorted(self._keys, base_keys + offset)
            for offset in range(batch_size, n_sources, batch_size)
        ]
        for low, high in pairwise([lower_bounds, *splits, upper_bounds]):
            postings = concat_ranges(low, high - low)
            match_positions = np.repeat(positions, high - low)
            order = np.argsort(self._owners[postings], kind="stable")
            yield from self._among(postings[order], match_positions[order], keep_mask)
            if not keep_mask.any():
                return

    def _cells(self, tokens: np.ndarray) -> np.ndarray:
        return tokens.view(np.int64) & len(self._maybe_known) - 1

    def _near_uncut(self, positions: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
        """Mask the positions in dense spans with a kept word, as only those can add to the removals."""
        in_span = np.zeros(len(keep_mask), bool)
        for start, end in find_dense_spans(positions, self._length, self._threshold):
            in_span[start:end] = keep_mask[start : end + self._width - 1].any()
        return in_span[positions]

    def _among(
        self, postings: np.ndarray, positions: np.ndarray, keep_mask: np.ndarray
    ) -> Iterator[int]:
        """Yield the candidate sources for these matches, re-evaluating whenever words are removed."""
        source_ids = self._owners[postings]
        while len(postings) and (n_kept := np.count_nonzero(keep_mask)):
            candidates = self._passing(source_ids, postings, positions, keep_mask)
            for source_id in candidates.tolist():
                yield source_id
                if np.count_nonzero(keep_mask) < n_kept:
                    break
            else:
                return
            is_pending = np.isin(source_ids, candidates[candidates > source_id])
            source_ids = source_ids[is_pending]
            postings = postings[is_pending]
            positions = positions[is_pending]

    def _passing(
        self,
        source_ids: np.ndarray,
        postings: np.ndarray,
        positions: np.ndarray,
        keep_mask: np.ndarray,
    ) -> np.ndarray:
        """Return the sources for which a long enough chain covering a kept word may score 0 or more."""
        threshold = self._threshold
        n_words = len(keep_mask)
        word_positions = np.arange(n_words)
        kept_positions = np.append(np.flatnonzero(keep_mask), 2 * n_words)
        next_kept = kept_positions[np.searchsorted(kept_positions, word_positions)]
        earliest_end = np.maximum(
            word_positions + self._length - 1, next_kept - self._width + 1
        )

        group_ids = np.cumsum(run_starts(source_ids))
        prefix_scores = (1 + threshold) * np.arange(
            len(positions)
        ) - threshold * positions
        start_scores = prefix_scores - threshold * self._lasts[postings]
        end_scores = prefix_scores - threshold * self._firsts[postings]
        # Shift each source's values below the previous source's, so the suffix maximum is per source.
        group_offsets = group_ids * (np.ptp(end_scores) + 1)
        best_end_scores = (
            np.maximum.accumulate((end_scores - group_offsets)[::-1])[::-1]
            + group_offsets
        )
        ends = np.searchsorted(
            group_ids * n_words + positions,
            group_ids * n_words + earliest_end[positions],
        )
        starts = np.flatnonzero(np.append(group_ids, 0)[ends] == group_ids)
        scores = best_end_scores[ends[starts]] - start_scores[starts] + 1 - threshold
        return np.unique(source_ids[starts[scores >= -_ROUNDING_TOLERANCE]])
