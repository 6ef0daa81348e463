"""Bit-sliced arithmetic on a block of integer vectors (Rinfret, O'Neil and O'Neil, 2001).

Slice b of an attribute is a bitmap of the rows whose value has bit b set. Each machine word holds
one bit from each of 64 rows, so adding or comparing all rows needs only AND, OR and XOR.
"""

from typing import NamedTuple

import numpy as np

# Queries are scored in batches whose bitmaps take up about this many machine words.
_WORKING_WORDS = 1 << 18


class BitSlices(NamedTuple):
    """A bit-sliced index of vectors sorted by id, stored as deltas from each attribute's minimum."""

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "BitSlices":
        order = np.argsort(ids, kind="stable")
        minima = vectors.min(axis=0)
        deltas = np.ascontiguousarray((vectors[order] - minima).T).view(np.uint64)
        n_bits = max(1, int(deltas.max()).bit_length())
        return cls(
            ids[order],
            minima,
            np.stack([_pack_bits(deltas >> b & 1) for b in range(n_bits)]),
        )

    def top(
        self, weights: np.ndarray, k: int, exclude_ids: np.ndarray | None
    ) -> np.ndarray:
        """Return each query's top k as rows of (query index, id, inner product).

        ``exclude_ids`` optionally holds one id per query to skip, which prevents self-matches.
        """
        batch_size = max(1, _WORKING_WORDS // self.slices.size)
        results = []
        for start in range(0, len(weights), batch_size):
            batch = weights[start : start + batch_size]
            eligible = np.ones((len(batch), len(self.ids)), bool)
            if exclude_ids is not None:
                eligible = self.ids != exclude_ids[start : start + batch_size, None]
            sums = self._weighted_sums(batch)
            queries, rows = _select_top_k(sums, _pack_bits(eligible), k)
            scores = self._constants(batch)[queries] + _decode_sums(sums, queries, rows)
            results.append(
                np.stack([start + queries, self.ids[rows], scores.astype(np.int64)])
            )
        return np.hstack(results).T

    def _weighted_sums(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return the bit slices of each query's scores minus a constant, lowest bit first.

        Uses shift-and-add multiplication: each set bit of a weight adds the attribute's slices,
        shifted by the bit position. A negative weight adds their complement.
        """
        n_bits, dim, n_words = self.slices.shape
        padding = np.zeros((n_bits, 1, n_words), np.uint64)
        operands = np.concatenate([self.slices, ~self.slices, padding], axis=1)
        operand_indices = np.arange(dim) + dim * (weights < 0)
        magnitudes = np.abs(weights).view(np.uint64)
        terms_by_shift = []
        for shift in range(int(magnitudes.max()).bit_length()):
            is_set = (magnitudes >> shift & 1).astype(bool)
            terms_by_shift.append(
                np.sort(np.where(is_set, operand_indices, 2 * dim))[
                    :, : is_set.sum(axis=1).max()
                ].T
            )
        sums, carries = [], []
        while len(sums) < len(terms_by_shift) + n_bits or carries:
            shifted_terms = (
                (len(sums) - shift, terms) for shift, terms in enumerate(terms_by_shift)
            )
            addends = [
                operands[bit][terms]
                for bit, terms in shifted_terms
                if 0 <= bit < n_bits
            ]
            sum_slice, carries = _carry_save_add(
                [*addends, *carries], (len(weights), n_words)
            )
            sums.append(sum_slice)
        return sums

    def _constants(self, weights: np.ndarray) -> np.ndarray:
        weights = weights.astype(object)
        max_delta = (1 << len(self.slices)) - 1
        return (
            weights @ self.lows.astype(object)
            + np.minimum(weights, 0).sum(axis=1) * max_delta
        )


def _carry_save_add(
    addends: list[np.ndarray], shape: tuple[int, int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance with carry-save adders, returning the sum and carries."""
    terms = np.concatenate([np.zeros((0, *shape), np.uint64), *addends])
    carries = []
    while len(terms) > 2:
        n_adders = len(terms) // 3
        a, b, c, rest = np.split(terms, [n_adders, 2 * n_adders, 3 * n_adders])
        a_xor_b = a ^ b
        carries.append(a & b | a_xor_b & c)
        terms = np.concatenate([a_xor_b ^ c, rest])
    if len(terms) == 2:
        carries.append(terms[:1] & terms[1:])
    return np.bitwise_xor.reduce(terms), carries


def _select_top_k(
    sums: list[np.ndarray], candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each query's top k rows, scanning from the highest bit. Ties go to the earlier row."""
    selected = np.zeros_like(candidates)
    for bitmap in reversed(sums):
        tentative = selected | candidates & bitmap
        within_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, tentative, selected)
        candidates = candidates & np.where(within_k, ~bitmap, bitmap)
    selected = _unpack_bits(selected)
    candidates = _unpack_bits(candidates)
    queries, rows = np.nonzero(candidates)
    tie_ranks = np.arange(len(queries)) - np.searchsorted(queries, queries)
    accepted = tie_ranks < k - np.count_nonzero(selected, axis=1)[queries]
    selected[queries[accepted], rows[accepted]] = True
    return np.nonzero(selected)


def _decode_sums(
    sums: list[np.ndarray], queries: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    bits = np.stack(sums)[:, queries, rows >> 6] >> (rows & 63).astype(np.uint64) & 1
    return np.array([1 << shift for shift in range(len(sums))], object) @ bits.astype(
        object
    )


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(bool), [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
