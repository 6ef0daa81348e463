"""Select which tokens of a text to look up so that no source of a similar passage is missed.

A matching passage starts and ends with a token from its source and shares most tokens in between.
The rarest shared token therefore lies in a dense span of tokens that are at least as frequent. Only
such tokens are looked up, so a frequent line too short to be a passage yields no candidate pairs.
"""

from collections.abc import Iterator

import numpy as np


def generate_probes(
    positions: np.ndarray,
    groups: np.ndarray,
    doc_freqs: np.ndarray,
    min_length: int,
    threshold: float,
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield ``(groups, start, end)``: groups whose texts may match a passage in that token range.

    The inputs describe tokens that also occur in earlier texts: their ascending ``positions``, the
    group of all texts containing each token, and the size of that group (``doc_freqs``).
    """
    freq_buckets = np.frexp(doc_freqs)[1]
    for bucket in np.unique(freq_buckets):
        frequent_positions = positions[freq_buckets >= bucket]
        in_bucket = freq_buckets == bucket
        if len(frequent_positions) < threshold * min_length:
            return
        for start, end in find_dense_spans(frequent_positions, min_length, threshold):
            if len(
                span_groups := groups[
                    in_bucket & (start <= positions) & (positions < end)
                ]
            ):
                yield np.unique(span_groups), start, end


def find_dense_spans(
    positions: np.ndarray, min_length: int, min_density: float
) -> Iterator[tuple[int, int]]:
    """Return the union of spans between two positions that meet the minimum length and density."""
    surplus = np.arange(len(positions)) - min_density * positions
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1] + 1 - min_density
    ends = positions[np.searchsorted(-suffix_max, 1e-6 - surplus, side="right") - 1] + 1
    has_min_length = ends - positions >= min_length
    starts = positions[has_min_length]
    ends = np.maximum.accumulate(ends[has_min_length])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return zip(
        starts[is_boundary[:-1]].tolist(), ends[is_boundary[1:]].tolist(), strict=True
    )
