"""Join keys for Pass-Join, a partition-based edit-distance join (Li, Deng, Wang and Feng, 2011).

A line with an edit budget of k is split into k + 1 segments. Any line at least as long and within
k edits contains some segment i unchanged, with at most i edits before it and k - i after, which
leaves few positions to probe. Lengths are rounded down into buckets, so that most lines probe a
single segment layout.
"""

import numpy as np

from passagemill.llm.arrays import HASH_MULTIPLIER, Ragged, mix64

_CLASS_BITS = 4
_NO_KEY = np.iinfo(np.int64).max


def edit_budgets(
    lengths: np.ndarray, max_edits: int, chars_per_edit: int
) -> np.ndarray:
    """Return the maximum edit distance allowed between each line and one at least as long."""
    return np.minimum(lengths // chars_per_edit, max_edits)


def segment_keys(
    lines: Ragged,
    max_edits: int,
    chars_per_edit: int,
    prefix_len: np.ndarray | int = 0,
    suffix_len: np.ndarray | int = 0,
) -> Ragged:
    """Return each line's distinct join keys. The low bit is 0 for its segments and 1 for probes.

    Segments skip the first ``prefix_len`` and last ``suffix_len`` characters. No matching pair is
    missed among lines trimmed by the same amounts, regardless of the trimmed content.
    """
    hash_spans = _SpanHashes(lines.values)
    columns = [np.full(len(lines.lengths), _NO_KEY)]
    for length_diff in range(max_edits + 1):
        budgets = edit_budgets(lines.lengths - length_diff, max_edits, chars_per_edit)
        trimmed_lengths = np.maximum(
            lines.lengths - length_diff - prefix_len - suffix_len, 0
        )
        dropped_bits = np.maximum(np.frexp(trimmed_lengths)[1] - _CLASS_BITS, 0)
        length_buckets = trimmed_lengths >> dropped_bits << dropped_bits
        widths = length_buckets // np.maximum(budgets + 1, 1)
        layout_hashes = mix64(
            (length_buckets * (max_edits + 1) + budgets).astype(np.uint64)
        )
        for segment in range(max_edits + 1):
            offsets = np.where(
                segment == budgets, trimmed_lengths - widths, segment * widths
            )
            starts = lines.offsets[:-1] + prefix_len + offsets
            for shift in range(
                max(-segment, length_diff + segment - max_edits), segment + 1
            ):
                rows = np.flatnonzero(
                    budgets >= max(1, segment + abs(length_diff - shift))
                )
                content_hashes = hash_spans(starts[rows] + shift, widths[rows])
                key_hashes = mix64(
                    mix64(content_hashes) + layout_hashes[rows] + np.uint64(segment)
                ).view(np.int64)
                columns.append(columns[0].copy())
                columns[-1][rows] = key_hashes << 1 | (length_diff > 0 or shift != 0)
    keys = np.sort(np.column_stack(columns), axis=1)
    is_distinct = keys != _NO_KEY
    is_distinct[:, 1:] &= keys[:, 1:] >> 1 != keys[:, :-1] >> 1
    return Ragged.of_lengths(keys[is_distinct], is_distinct.sum(axis=1))


class _SpanHashes:
    """Computes the polynomial hash of any span of a sequence from two prefix sums."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, HASH_MULTIPLIER))
        self._sums = np.cumulative_sum(self._powers[:-1] * values, include_initial=True)

    def __call__(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        starts = np.where(widths > 0, starts, 0)
        power = inverse = self._powers[starts]
        # Newton's iteration inverts an odd number modulo 2 ** 64.
        for _ in range(5):
            inverse = inverse * (2 - power * inverse)
        return (self._sums[starts + widths] - self._sums[starts]) * inverse
