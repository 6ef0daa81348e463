"""Find similar spans in two token sequences by chaining their common runs of tokens.

A chain links runs that appear in the same order in both sequences. Each matched token scores
1 - threshold and each token skipped on either side incurs a gap penalty of threshold, so a chain
meets the similarity threshold if its score is non-negative.
"""

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

from passagemill.llm.arrays import Ragged, concat_ranges, run_starts

_RUN_BATCH_SIZE = 4096
_ROUNDING_TOLERANCE = 1e-6


def find_similar_spans(
    tokens: np.ndarray,
    source: np.ndarray,
    uncovered: np.ndarray,
    min_length: int,
    threshold: float,
    runs: tuple[np.ndarray, ...] | None = None,
) -> Iterator[tuple[int, int, float]]:
    """Yield the longest similar span starting at each run, if it includes an ``uncovered`` token.

    Spans are yielded as (start, end, similarity). Each has at least ``min_length`` tokens and a
    Jaccard similarity of at least ``threshold``. The common ``runs`` are computed if not provided.
    """
    if not uncovered.any():
        return
    uncovered_flags, runs = bytearray(uncovered), runs or _find_common_runs(
        tokens, source
    )
    successors, gains = _link_runs(*runs, min_length, threshold)
    starts, ends, shifts = (column.tolist() for column in runs)
    edges = list(zip(successors.values.tolist(), gains.values.tolist(), strict=True))
    offsets = successors.offsets.tolist()
    linked_runs = np.flatnonzero(successors.lengths)

    def get_edges(run: int) -> list[tuple[int, float]]:
        return edges[offsets[run] : offsets[run + 1]]

    best_gain, max_end = [0.0] * len(ends), list(ends)
    for run in linked_runs[np.argsort(-runs[1][linked_runs])].tolist():
        for successor, gain in get_edges(run):
            best_gain[run] = max(best_gain[run], gain + best_gain[successor])
            max_end[run] = max(max_end[run], max_end[successor])

    def find_last_runs(first_run: int) -> list[int]:
        """Return the runs that can end a chain from ``first_run``, by descending end position."""
        scores = {
            first_run: (1 - threshold) * (ends[first_run] - starts[first_run])
            + _ROUNDING_TOLERANCE
        }
        heap = [(ends[first_run], first_run)]
        while heap:
            _, run = heappop(heap)
            for successor, gain in get_edges(run):
                if (score := scores[run] + gain) + best_gain[successor] >= 0:
                    if successor not in scores:
                        heappush(heap, (ends[successor], successor))
                    scores[successor] = max(score, scores.get(successor, score))
        valid_runs = (run for run, score in scores.items() if score >= 0)
        return sorted(valid_runs, key=lambda run: (-ends[run], -scores[run]))

    first_runs = np.flatnonzero(np.array(max_end) - runs[0] >= min_length)
    for first_run in first_runs[
        np.lexsort((-runs[1][first_runs], runs[0][first_runs]))
    ].tolist():
        start = starts[first_run]
        if (next_uncovered := uncovered_flags.find(1, start)) < 0:
            return
        if next_uncovered >= max_end[first_run]:
            continue
        for last_run in find_last_runs(first_run):
            end = ends[last_run]
            if end - start < min_length or next_uncovered >= end:
                break
            token_set = set(tokens[start:end].tolist())
            source_set = set(
                source[start + shifts[first_run] : end + shifts[last_run]].tolist()
            )
            n_common = len(token_set & source_set)
            if (
                similarity := n_common / (len(token_set) + len(source_set) - n_common)
            ) >= threshold:
                uncovered_flags[start:end] = bytes(end - start)
                yield start, end, similarity
                break


def matches_to_runs(
    positions: np.ndarray, source_positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge all matching position pairs of two sequences into runs of (start, end, shift)."""
    base = positions.max() + 2
    keys = np.sort((source_positions - positions) * base + positions)
    bounds = np.append(
        np.flatnonzero(run_starts(keys - np.arange(len(keys)))), len(keys)
    )
    shifts, starts = np.divmod(keys[bounds[:-1]], base)
    return starts, starts + bounds[1:] - bounds[:-1], shifts


def _find_common_runs(tokens: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the start, end and shift into ``source`` of every maximal common run.

    Runs are sorted by shift and then start.
    """
    dense_ids = np.unique(np.concatenate([tokens, source]), return_inverse=True)[1]
    token_ids = dense_ids[: len(tokens)]
    source_ids = dense_ids[len(tokens) :]
    starts, shifts = _find_run_starts(token_ids, source_ids)
    reverse_starts, reverse_shifts = _find_run_starts(token_ids[::-1], source_ids[::-1])
    order = np.lexsort((starts, shifts))
    reverse_order = np.lexsort((-reverse_starts, -reverse_shifts))
    return starts[order], len(token_ids) - reverse_starts[reverse_order], shifts[order]


def _find_run_starts(
    token_ids: np.ndarray, source_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and shift of every match whose preceding tokens do not also match."""
    base = len(token_ids) + len(source_ids) + 2
    token_keys = token_ids * base + np.append(base - 1, token_ids[:-1])
    source_keys = source_ids * base + np.append(base - 2, source_ids[:-1])
    order = np.argsort(source_keys)
    bounds = np.searchsorted(
        source_keys[order],
        [token_ids * base, token_keys, token_keys + 1, (token_ids + 1) * base],
    )
    range_starts = bounds[::2].ravel()
    counts = (bounds[1::2] - bounds[::2]).ravel()
    positions = np.repeat(np.arange(len(range_starts)) % len(token_ids), counts)
    return positions, order[concat_ranges(range_starts, counts)] - positions


def _link_runs(
    starts: np.ndarray,
    ends: np.ndarray,
    shifts: np.ndarray,
    gap_limit: int,
    threshold: float,
) -> tuple[Ragged, Ragged]:
    """Return each run's successors and their score gains, for gaps under ``gap_limit`` tokens."""
    base = ends.max() + gap_limit
    diagonals = shifts[run_starts(shifts)]
    edge_batches = []
    keys = shifts * base + ends
    for batch_start in range(0, len(keys), _RUN_BATCH_SIZE):
        batch = np.arange(batch_start, min(batch_start + _RUN_BATCH_SIZE, len(keys)))
        band_starts = diagonals.searchsorted(shifts[batch] - gap_limit, "right")
        counts = diagonals.searchsorted(shifts[batch] + gap_limit) - band_starts
        runs = batch.repeat(counts)
        target_shifts = diagonals[concat_ranges(band_starts, counts)]
        shift_deltas = target_shifts - shifts[runs]
        min_starts = ends[runs] + np.maximum(-shift_deltas, 0)
        next_runs = np.minimum(
            keys.searchsorted(target_shifts * base + min_starts, "right"), len(keys) - 1
        )
        match_starts = np.maximum(starts[next_runs], min_starts)
        skipped = 2 * (match_starts - ends[runs]) + shift_deltas
        matched = ends[next_runs] - match_starts
        is_linked = (
            (shifts[next_runs] == target_shifts) & (matched > 0) & (skipped < gap_limit)
        )
        gains = (1 - threshold) * matched[is_linked] - threshold * skipped[is_linked]
        edge_batches.append((next_runs[is_linked], gains, runs[is_linked]))
    successors, gains, runs = map(np.concatenate, zip(*edge_batches, strict=True))
    offsets = runs.searchsorted(np.arange(len(keys) + 1))
    return Ragged(successors, offsets), Ragged(gains, offsets)
