"""Vectorized verification of candidate line pairs against their edit budgets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagemill.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    blocks,
    to_strings,
    to_utf8_bytes,
)
from passagemill.llm.edit_distance import pairs_within_edits

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BIGRAM_HASH_BITS = 8
# Bigram counts saturate at their dtype's maximum, which is at least the line length divided by this.
_CHARS_PER_COUNT = 4
_PAIR_BATCH_SIZE = 1 << 10
_CHARS_TO_PROFILE = 1 << 17
_CHARS_TO_COMPARE = 1 << 21
# A segment is read as a single integer with one byte per character.
MAX_SEGMENT_WIDTH = 8
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
# At this budget and above, unrelated lines in the same language have nearly the same bigrams.
_LARGE_EDIT_BUDGET = 128
_SHORT_SEGMENT_WIDTH = 5


class LineBatch:
    """Ordered lines with their edit ``budgets`` and a ``waiting`` mask of those still to be matched."""

    def __init__(
        self, texts: pa.Array, is_open: np.ndarray | bool, chars_per_edit: int
    ):
        self.texts = _sanitize_utf8(texts)
        self.lengths = pc.utf8_length(self.texts).to_numpy().astype(int)
        self.budgets = self.lengths // chars_per_edit
        self._asked = is_open & (self.budgets > 0)
        self.waiting = self._asked.copy()
        count_dtype = np.min_scalar_type(
            self.lengths.max(initial=0) // _CHARS_PER_COUNT
        )
        self._profiles = np.empty((len(texts), 1 << _BIGRAM_HASH_BITS), count_dtype)
        self._profiled = np.zeros(len(texts), bool)

    def found(self) -> np.ndarray:
        """Return the indices of open rows that matched an earlier line within their edit budget."""
        return np.flatnonzero(self._asked & ~self.waiting)

    def profiles(self, rows: np.ndarray) -> np.ndarray:
        """Return hashed bigram counts per line. Entries outside ``rows`` may be uninitialized."""
        uncached_rows = np.flatnonzero(np.bincount(rows[~self._profiled[rows]]))
        texts, self._profiled[uncached_rows] = self.texts.take(uncached_rows), True
        for block in blocks(texts, _CHARS_TO_PROFILE):
            counts = _bigram_counts(to_char_bytes(texts[block]))
            self._profiles[uncached_rows[block]] = np.minimum(
                counts, np.iinfo(self._profiles.dtype).max
            )
        return self._profiles


def mark_near_duplicates(batch: LineBatch, other: LineBatch, pairs: np.ndarray) -> None:
    """Clear ``batch.waiting`` for rows in ``pairs[0]`` that match their ``other`` row in ``pairs[1]``."""
    rows, candidates = pairs
    edit_limits = np.minimum(batch.budgets[rows], other.budgets[candidates])
    profiles = batch.profiles(rows)
    other_profiles = other.profiles(candidates)
    bigram_diffs = np.empty(len(rows), int)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        left = profiles.take(rows[chunk], axis=0)
        right = other_profiles.take(candidates[chunk], axis=0)
        max_counts = np.maximum(left, right)
        if left.dtype != right.dtype:
            max_counts = np.minimum(
                max_counts, min(np.iinfo(left.dtype).max, np.iinfo(right.dtype).max)
            )
        bigram_diffs[chunk] = (max_counts - np.minimum(left, right)).sum(1, np.uint32)
    # An edit removes at most two bigrams and adds at most two.
    eligible = np.flatnonzero(bigram_diffs <= 4 * edit_limits)
    eligible = eligible[np.argsort(bigram_diffs[eligible])]
    # Verify each row's best candidate first, which usually lets us skip the rest.
    best_per_row = np.unique(rows[eligible], return_index=True)[1]
    chunk_size = max(1, _CHARS_TO_COMPARE // (2 * batch.lengths[rows].max(initial=1)))
    for pending in (eligible[best_per_row], np.sort(np.delete(eligible, best_per_row))):
        while len(pending := pending[batch.waiting[rows[pending]]]):
            chunk = pending[:chunk_size]
            pending = pending[chunk_size:]
            chunk = chunk[
                _prefilter_pairs(batch, other, pairs[:, chunk], edit_limits[chunk])
            ]
            unique_rows, left_indices = np.unique(rows[chunk], return_inverse=True)
            unique_candidates, right_indices = np.unique(
                candidates[chunk], return_inverse=True
            )
            texts = to_strings(batch.texts.take(unique_rows)) + to_strings(
                other.texts.take(unique_candidates)
            )
            is_match = pairs_within_edits(
                texts,
                left_indices,
                len(unique_rows) + right_indices,
                edit_limits[chunk],
            )
            batch.waiting[rows[chunk[is_match]]] = False


def to_char_bytes(texts: pa.Array) -> Ragged:
    """Return the last UTF-8 byte of each character. The texts must be valid UTF-8."""
    data, offsets = to_utf8_bytes(texts)
    if (max_byte := data.max(initial=0)) < 0x80:
        return Ragged(data, offsets)
    if max_byte >= 0xE0:
        data, wide_char_starts = data.copy(), np.flatnonzero(data >= 0xE0)
        data[wide_char_starts + 1] = data[
            wide_char_starts[data[wide_char_starts] >= 0xF0] + 2
        ] = _UTF8_LEAD_BYTES[0]
    char_bytes = np.frombuffer(
        data.tobytes().translate(None, _UTF8_LEAD_BYTES), np.uint8
    )
    return Ragged.of_lengths(char_bytes, pc.utf8_length(texts).to_numpy())


def sliding_byte_windows(char_bytes: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the 8-byte window at each offset, ignoring line boundaries and zero-padding both ends."""
    padded = np.zeros(len(char_bytes) + 2 * padding + MAX_SEGMENT_WIDTH, np.uint8)
    padded[padding : padding + len(char_bytes)] = char_bytes
    return np.ndarray(len(padded) - MAX_SEGMENT_WIDTH, "<u8", padded, strides=(1,))


def segment_hashes(windows: np.ndarray, width: int, bits: int) -> np.ndarray:
    """Hash the first ``width`` bytes of each 8-byte window."""
    hashes = windows.flatten()
    hashes *= HASH_MULTIPLIER << np.uint64(8 * (MAX_SEGMENT_WIDTH - width))
    hashes >>= 64 - bits
    return hashes.view(np.int64)


def _prefilter_pairs(
    batch: LineBatch, other: LineBatch, pairs: np.ndarray, edit_limits: np.ndarray
) -> np.ndarray:
    """Return a mask that excludes pairs of long lines with more missing segments than allowed edits."""
    may_match = edit_limits < _LARGE_EDIT_BUDGET
    if len(long_pairs := np.flatnonzero(~may_match)):
        left = to_char_bytes(batch.texts.take(pairs[0, long_pairs]))
        right = to_char_bytes(other.texts.take(pairs[1, long_pairs]))
        for i, max_edits in enumerate(edit_limits[long_pairs].tolist()):
            may_match[long_pairs[i]] = (
                _count_missing_segments(left.row(i), right.row(i), max_edits)
                <= max_edits
            )
    return may_match


def _count_missing_segments(left: np.ndarray, right: np.ndarray, max_edits: int) -> int:
    """Count the segments of ``left`` not found in ``right`` at any offset reachable by ``max_edits``."""
    bits = len(right).bit_length() + 4
    segment_starts = slice(0, 1 - _SHORT_SEGMENT_WIDTH, _SHORT_SEGMENT_WIDTH)
    seen = np.zeros(1 << bits, bool)
    offset_buckets = np.arange(-len(right), len(right), 2) // (2 * max_edits)
    seen.put(
        segment_hashes(sliding_byte_windows(right), _SHORT_SEGMENT_WIDTH, bits)
        + offset_buckets,
        True,
        mode="wrap",
    )
    offset_buckets = (
        np.arange(-len(left), len(left), 2)[segment_starts] - max_edits
    ) // (2 * max_edits)
    slots = (
        segment_hashes(
            sliding_byte_windows(left)[segment_starts], _SHORT_SEGMENT_WIDTH, bits
        )
        + offset_buckets
    )
    return np.count_nonzero(~seen.take([slots, slots + 1], mode="wrap").any(axis=0))


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(to_strings(texts), texts.type)
    return texts


def _bigram_counts(char_bytes: Ragged) -> np.ndarray:
    hashes = char_bytes.values * _HASH_MULTIPLIER
    hashes[:-1] += char_bytes.values[1:]
    bins = (
        char_bytes.owners << _BIGRAM_HASH_BITS
        | hashes * _HASH_MULTIPLIER >> 32 - _BIGRAM_HASH_BITS
    )
    counts = np.bincount(bins, minlength=len(char_bytes.lengths) << _BIGRAM_HASH_BITS)
    counts[bins[char_bytes.offsets[1:][char_bytes.lengths > 0] - 1]] -= 1
    return counts.reshape(-1, 1 << _BIGRAM_HASH_BITS)
