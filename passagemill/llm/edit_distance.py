"""Bit-parallel Levenshtein distance, with each column of the DP matrix encoded as bit vectors.

Bit i of ``vp`` or ``vn`` marks a vertical delta of +1 or -1 from row i to the next (Myers, 1999).
``hp`` and ``hn`` are the horizontal equivalents, and ``d0`` marks a diagonal delta of zero.
The banded variant shifts its bit vectors along the diagonal (Hyyrö, 2003).
Batches of pairs instead track the furthest-reaching point on each diagonal (Ukkonen, 1985).
"""

from collections.abc import Sequence

import numpy as np

from passagemill.llm.arrays import Ragged, to_code_points

# The diagonal algorithm is quadratic in the edit limit and only pays off for large enough batches.
_MAX_DIAGONAL_EDITS = 256
_MIN_DIAGONAL_PAIRS = 16
_CELL_BATCH_SIZE = 1 << 16
_COLUMN_BATCH_SIZE = 256


def character_masks(pattern: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in the pattern."""
    masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    return masks


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most ``max_edits``, using a band of max_edits + 1 bits."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len, suffix_len = common_affix_lengths(left, right)
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    # An alignment must return to the diagonal where both texts end, which halves the band width.
    length_diff = len(left) - len(right)
    lookbehind = (max_edits - length_diff) // 2
    lookahead = (max_edits + length_diff) // 2
    # Bit b of the band corresponds to left[column + b - lookbehind].
    top_bit = lookbehind + lookahead
    target_mask = 1 << lookahead
    band_mask = (2 << top_bit) - 1
    vn = (1 << lookbehind) - 1
    vp, distance = band_mask ^ vn, abs(length_diff)
    masks = {
        char: mask << lookbehind
        for char, mask in character_masks(left[:lookahead]).items()
    }
    for column, character in enumerate(right):
        if not (shift := column % _COLUMN_BATCH_SIZE):
            if column:
                masks = {
                    char: shifted
                    for char in masks
                    if (shifted := masks[char] >> _COLUMN_BATCH_SIZE)
                }
            next_chunk = left[
                column + lookahead : column + lookahead + _COLUMN_BATCH_SIZE
            ]
            for char, mask in character_masks(next_chunk).items():
                masks[char] = masks.get(char, 0) | mask << top_bit
        match_mask = masks.get(character, 0) >> shift
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & target_mask and (distance := distance + 1) > max_edits:
            return False
        hp, hn = vn | band_mask ^ (d0 | vp), vp & d0
        d0 >>= 1
        vp, vn = hn | band_mask ^ (d0 | hp), hp & d0
    return True


def pairs_within_edits(
    texts: Sequence[str],
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Vectorized ``is_within_edit_distance`` over pairs of text indices, each with its own limit."""
    within_limit = np.zeros(len(max_edits), bool)
    use_diagonals = max_edits <= _MAX_DIAGONAL_EDITS
    use_diagonals &= np.count_nonzero(use_diagonals) >= _MIN_DIAGONAL_PAIRS
    for i in np.flatnonzero(~use_diagonals):
        within_limit[i] = is_within_edit_distance(
            texts[left_indices[i]], texts[right_indices[i]], int(max_edits[i])
        )
    if not use_diagonals.any():
        return within_limit
    code_points = to_code_points([f"{text} " for text in texts])
    starts = code_points.offsets
    lengths = code_points.lengths - 1
    buffers = _build_comparison_buffers(code_points)
    shorter, longer = np.where(
        lengths[left_indices] <= lengths[right_indices],
        [left_indices, right_indices],
        [right_indices, left_indices],
    )
    length_diffs = lengths[longer] - lengths[shorter]
    fields = (
        starts[shorter],
        starts[longer],
        lengths[shorter],
        length_diffs,
        max_edits,
        np.arange(len(within_limit)),
    )
    pair_ids = np.flatnonzero(use_diagonals & (length_diffs <= max_edits))
    pair_ids = pair_ids[np.argsort(length_diffs[pair_ids])]
    batch_size = _CELL_BATCH_SIZE // (1 + max_edits[use_diagonals].max())
    for start in range(0, len(pair_ids), batch_size):
        batch = pair_ids[start : start + batch_size]
        within_limit[
            _follow_diagonals(
                buffers, np.array([field[batch] for field in fields], np.int32)
            )
        ] = True
    return within_limit


def _build_comparison_buffers(texts: Ragged) -> np.ndarray:
    """Encode two copies of the texts in the smallest dtype that fits their alphabet.

    The copies terminate each text with different sentinels, so no match runs past the end of a text.
    """
    code_points = texts.values.astype(int)
    is_used = np.zeros(code_points.max() + 1, bool)
    is_used[code_points] = True
    char_ids = np.cumsum(is_used) + 1
    buffers = np.zeros(
        (2, len(code_points) + 8), np.min_scalar_type(char_ids[-1]).newbyteorder("<")
    )
    buffers[:, : len(code_points)] = char_ids.astype(buffers.dtype).take(code_points)
    buffers[:, texts.offsets[1:] - 1] = [[0], [1]]
    return buffers


def _follow_diagonals(buffers: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the ids of the pairs that align to the end of both texts within their edit limit.

    Each column of ``pairs`` holds one pair: its two start offsets, the shorter length, the length
    difference, the edit limit and the pair id.
    """
    center, matched_ids = int(pairs[4].max()) + 1, []
    wavefronts = np.full((2 * center + 1, pairs.shape[1]), -2 * center, np.int32)
    wavefronts[center] = -1
    active = np.ones(pairs.shape[1], bool)
    for edits in range(center):
        left_starts, right_starts, lengths, length_diffs, max_edits, pair_ids = pairs
        low = center + max(-edits, (length_diffs - max_edits).min() + edits)
        high = center + min(edits, (length_diffs + max_edits).max() - edits) + 1
        diagonals = np.arange(low - center, high - center, dtype=np.int32)[:, None]
        furthest = np.maximum(wavefronts[low:high], wavefronts[low + 1 : high + 1]) + 1
        furthest = np.maximum(furthest, wavefronts[low - 1 : high - 1])
        furthest = np.minimum(
            np.minimum(furthest, lengths), lengths + length_diffs - diagonals
        )
        match_lengths = _match_lengths(
            buffers,
            (left_starts + furthest).ravel(),
            (right_starts + diagonals + furthest).ravel(),
        )
        wavefronts[low:high] = furthest + match_lengths.reshape(furthest.shape)
        reached_end = active & (
            wavefronts[center + length_diffs, np.arange(len(length_diffs))] >= lengths
        )
        matched_ids.append(pair_ids[reached_end])
        active &= ~reached_end & (max_edits > edits)
        if not active.any():
            break
        if np.count_nonzero(active) < 0.8 * len(active):
            pairs = pairs.compress(active, axis=1)
            wavefronts = wavefronts.compress(active, axis=1)
            active = active[active]
    return np.concatenate(matched_ids)


def _match_lengths(
    buffers: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of the two buffers at each pair of start offsets.

    Where the first character matches, the texts are compared eight bytes at a time.
    """
    first_char_equal = buffers[0].take(left_starts, mode="clip") == buffers[1].take(
        right_starts, mode="clip"
    )
    active, lengths, n_compared = (
        np.flatnonzero(first_char_equal),
        np.zeros(len(first_char_equal), np.int32),
        1,
    )
    chars_per_word = 8 // buffers.itemsize
    max_offset = buffers.shape[1] - 8
    left_words, right_words = np.ndarray(
        (2, max_offset + 1), "<u8", buffers, strides=buffers.strides
    )
    skipped = 0
    diff_bits = left_words[left_starts[active]] ^ right_words[right_starts[active]]
    while True:
        trailing_zeros = np.bitwise_count(diff_bits - 1 & ~diff_bits)
        lengths[active] = skipped + trailing_zeros // (8 * buffers.itemsize)
        if not len(active := active.compress(diff_bits == 0)):
            return lengths
        offsets = chars_per_word * np.arange(
            n_compared,
            n_compared + min(8 * n_compared, 1 + _CELL_BATCH_SIZE // len(active)),
        )
        left_pos, right_pos = (
            np.minimum(starts[active, None] + offsets, max_offset)
            for starts in (left_starts, right_starts)
        )
        diff_bits = left_words[left_pos] ^ right_words[right_pos]
        first_mismatch = (diff_bits > 0).argmax(axis=1)
        n_compared = n_compared + len(offsets)
        skipped = offsets[first_mismatch]
        diff_bits = diff_bits[np.arange(len(active)), first_mismatch]


def common_affix_lengths(left: str, right: str) -> tuple[int, int]:
    """Return the lengths of the common prefix and of the common suffix of what remains."""
    prefix_len = _common_prefix_length(left, right)
    return prefix_len, _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def find_best_match(
    pattern: str, text: str, max_edits: int
) -> tuple[int, int, int] | None:
    """Return ``(start, end, edits)`` of the first best match, or None if it exceeds ``max_edits``."""
    if (start := text.find(pattern)) >= 0:
        return start, start + len(pattern), 0
    edits, end = _find_best_match_end(pattern, text)
    if edits > max_edits:
        return None
    _, length = _find_best_match_end(
        pattern[::-1], text[:end][::-1][: len(pattern) + edits]
    )
    return end - length, end, edits


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    masks = character_masks(pattern)
    last_bit = len(pattern) - 1
    vp = column_mask = (2 << last_bit) - 1
    vn = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, character in enumerate(text, 1):
        vp, vn, hp, hn = _advance_column(masks.get(character, 0), vp, vn)
        vp, vn = vp & column_mask, vn & column_mask
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        if distance < best[0]:
            best = distance, end
    return best


def min_substring_distances(match_masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each pattern's minimum edit distance to any substring of its text.

    Patterns can have up to 64 characters. ``match_masks[j, i]`` is a bitmask of the positions where
    pattern i equals character j of its text.
    """
    distance = lengths.astype(np.uint64)
    last_bit = distance - 1
    min_distance = distance.copy()
    vp = ~np.zeros_like(distance)
    vn = np.zeros_like(distance)
    for match_mask in match_masks:
        vp, vn, hp, hn = _advance_column(match_mask, vp, vn)
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        np.minimum(min_distance, distance, out=min_distance)
    return min_distance


def _advance_column[Bits: (int, np.ndarray)](
    match_mask: Bits, vp: Bits, vn: Bits
) -> tuple[Bits, ...]:
    """Advance a substring search by one column and return the deltas ``(vp, vn, hp, hn)``."""
    d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    hp, hn = vn | ~(d0 | vp), vp & d0
    hp_shifted = hp << 1
    return hn << 1 | ~(d0 | hp_shifted), hp_shifted & d0, hp, hn
