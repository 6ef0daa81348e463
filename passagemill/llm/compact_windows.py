"""Compact window generation and shared passage detection for token sequences.

The Cartesian tree of a hash sequence has the minimum at its root, with subtrees built recursively
from the values on either side. All subsequences that lie in a node's subtree and contain the node
have that node as their min-hash, so one *compact window* represents them all (Feng and Deng, 2021).
"""

import numpy as np

from passagemill.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    mix64,
    concat_ranges,
    rolling_hashes,
)
from passagemill.llm.chains import matches_to_runs, find_similar_spans
from passagemill.llm.probes import find_dense_spans

# Break ties by hashed position, which keeps the tree shallow for runs of equal hashes.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_BITS_MASK = (1 << 32) - 1
# Maximum matches to enumerate per token. The match count is quadratic for repetitive texts.
_MATCHES_PER_TOKEN = 8
# Two texts are repetitive if they have more matches than this per distinct common token.
_REPETITION_THRESHOLD = 1.5


def compact_windows(
    tokens: Ragged, length: int, hash_index: int
) -> tuple[np.ndarray, ...]:
    """Group each row's subsequences of ``length`` tokens by min-hash, using one hash function.

    Returns each window's row, its min-hash, and the first and last start offsets of its
    subsequences. The trees of all rows are built together, level by level, down to subtrees of
    ``length`` tokens.
    """
    hashes = mix64(
        tokens.values + np.uint64((hash_index + 1) * int(HASH_MULTIPLIER) % (1 << 64))
    )
    tiebreakers = (
        np.arange(len(hashes) + 1, dtype=np.uint64) * _HASH_MULTIPLIER
        & _LOW_32_BITS_MASK
    )
    ranks = np.append(hashes, np.uint64(0)) >> 32 << 32 | tiebreakers
    lefts = tokens.offsets[:-1]
    rights = tokens.offsets[1:]
    levels = [np.zeros((3, 0), np.int64)]
    while (fits_window := rights - lefts >= length).any():
        lefts = lefts[fits_window]
        rights = rights[fits_window]
        min_ranks = np.minimum.reduceat(
            ranks[: rights[-1] + 1], _interleave(lefts, rights)
        )[::2]
        roots = (min_ranks * _HASH_MULTIPLIER_INVERSE & _LOW_32_BITS_MASK).astype(
            np.int64
        )
        first_starts = np.maximum(lefts, roots - length + 1)
        last_starts = np.minimum(roots, rights - length)
        levels.append(np.stack([roots, first_starts, last_starts]))
        lefts = _interleave(lefts, roots + 1)
        rights = _interleave(roots, rights)
    roots, first_starts, last_starts = np.concatenate(levels, axis=1)
    order = np.argsort(roots)
    rows = np.searchsorted(tokens.offsets, roots[order], side="right") - 1
    row_offsets = tokens.offsets[rows]
    return (
        rows,
        hashes[roots[order]],
        first_starts[order] - row_offsets,
        last_starts[order] - row_offsets,
    )


def find_shared_passages(
    tokens: np.ndarray, source: np.ndarray, length: int, threshold: float
) -> list[tuple[int, int, float]]:
    """Return ``(start, end, similarity)`` for spans of at least ``length`` tokens found in ``source``.

    Together, the spans cover every exact match of that length.
    """
    if not len(source):
        return []
    if len(tokens) >= length and np.array_equal(tokens, source):
        return [(0, len(tokens), 1.0)]
    order = source.argsort()
    sorted_source = source[order]
    lower_bounds = sorted_source.searchsorted(tokens)
    match_positions = np.flatnonzero(
        sorted_source.take(lower_bounds, mode="clip") == tokens
    )
    if not len(match_positions) or len(match_positions) < threshold * length:
        return []
    candidate_mask = np.zeros(len(tokens), bool)
    for start, end in find_dense_spans(match_positions, length, threshold):
        candidate_mask[start:end] = True
    if not candidate_mask.any():
        return []
    match_positions = match_positions[candidate_mask[match_positions]]
    common_tokens = tokens[match_positions]
    lower_bounds = lower_bounds[match_positions]
    runs = None
    match_counts = sorted_source.searchsorted(common_tokens, "right") - lower_bounds
    # If either text is repetitive, keep only matches that also fall in a dense span of the source.
    if match_counts.sum() > _REPETITION_THRESHOLD * np.count_nonzero(
        np.bincount(lower_bounds)
    ):
        dense_mask = np.zeros(len(source), bool)
        source_positions = np.sort(order[_is_in(sorted_source, common_tokens)])
        for start, end in find_dense_spans(
            source_positions, int(threshold * length), threshold
        ):
            dense_mask[start:end] = True
        if not dense_mask.any():
            return []
        sorted_source = sorted_source[dense_mask[order]]
        order = order[dense_mask[order]]
        lower_bounds = sorted_source.searchsorted(common_tokens)
        match_counts = sorted_source.searchsorted(common_tokens, "right") - lower_bounds
    if match_counts.sum() <= _MATCHES_PER_TOKEN * (len(tokens) + len(source)):
        runs = matches_to_runs(
            match_positions.repeat(match_counts),
            order[concat_ranges(lower_bounds, match_counts)],
        )
        exact_match_mask = np.zeros(len(tokens) - length + 1, bool)
        exact_match_mask[
            concat_ranges(runs[0], np.maximum(runs[1] - runs[0] - length + 1, 0))
        ] = True
    else:
        exact_match_mask = _is_in(
            rolling_hashes(tokens, length), rolling_hashes(source, length)
        )
    for start, end, _ in _find_exact_passages(exact_match_mask, length):
        candidate_mask[start:end] = False
    passages = list(
        find_similar_spans(tokens, source, candidate_mask, length, threshold, runs)
    )
    for start, end, _ in passages:
        exact_match_mask[start : end - length + 1] = False
    return passages + _find_exact_passages(exact_match_mask, length)


def _find_exact_passages(
    exact_match_mask: np.ndarray, length: int
) -> list[tuple[int, int, float]]:
    """Merge exact matches that start at consecutive tokens into passages."""
    padded = np.concatenate([[False], exact_match_mask, [False]])
    boundaries = np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)
    return [(start, end + length - 1, 1.0) for start, end in boundaries.tolist()]


def _is_in(values: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur in ``source``."""
    sorted_source = np.sort(source)
    if not len(sorted_source):
        return np.zeros(len(values), bool)
    return (
        sorted_source[
            np.minimum(np.searchsorted(sorted_source, values), len(sorted_source) - 1)
        ]
        == values
    )


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
