"""Minimal perfect hashing: map n known keys to indices in ``[0, n)`` without collisions."""

import numpy as np

from passagemill.llm.arrays import mix64

_BITS_PER_KEY = 2


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys using cascading bitmaps (Limasset et al., 2017).

    Each key sets a bit in the first level where it does not collide with another remaining key. Its
    index is the rank of that bit, i.e. the number of set bits before it.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        self._sizes, levels = [], [np.zeros(0, bool)]
        while len(keys):
            size = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _bit_positions(keys, len(self._sizes), size)
            has_single_key = np.bincount(positions, minlength=size) == 1
            self._sizes.append(size)
            levels.append(has_single_key)
            keys = keys[~has_single_key[positions]]
        self._words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. Unknown keys get an arbitrary one, so callers must verify hits."""
        indices = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self._sizes):
            positions = level_offset + _bit_positions(keys[pending], level, size)
            words = self._words[positions >> 6]
            masks = 1 << (positions & 63).astype(np.uint64)
            found = words & masks != 0
            ranks = self._before[positions >> 6] + np.bitwise_count(words & masks - 1)
            indices[pending[found]] = ranks[found]
            pending = pending[~found]
            level_offset = level_offset + size
        return indices


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(keys + np.uint64(level)) % size).astype(np.int64)
