"""Tests for passage matching between token sequences with repeated phrases."""

import numpy as np
import pytest

from passagemill.llm.compact_windows import find_shared_passages


def concat_tokens(*parts):
    return np.concatenate([np.array(part, np.uint64) for part in parts])


@pytest.mark.parametrize("phrase", [[0], [30], [75], range(10, 30), range(76, 0, -1)])
def test_phrase_repeated_elsewhere_in_source_does_not_split_passage(phrase):
    source = concat_tokens(phrase, range(100, 200), range(76), range(200, 300), phrase)
    edited = concat_tokens(range(36), range(900, 905), range(41, 76))
    assert find_shared_passages(edited, source, 46, 0.8) == [(0, 76, 71 / 81)]


def test_matches_passage_containing_repeated_phrase():
    source = concat_tokens(
        range(25), range(5, 10), range(30, 60), range(5, 10), range(65, 76)
    )
    edited = concat_tokens(source[:36], range(900, 905), source[41:])
    assert find_shared_passages(edited, source, 46, 0.8) == [(0, 76, 61 / 71)]


@pytest.mark.parametrize("seed", range(20))
def test_passage_coverage_matches_brute_force(seed):
    edited = concat_tokens(range(200))
    for pos in np.random.default_rng(seed).integers(200, size=7):
        edited[pos : pos + 5] += 1000
    unchanged = np.flatnonzero(edited < 200).tolist()
    expected = set()
    for i, start in enumerate(unchanged):
        for n_shared, last in enumerate(unchanged[i:], 1):
            size = last + 1 - start
            if size >= 46 and 5 * n_shared >= 4 * (2 * size - n_shared):
                expected.update(range(start, last + 1))
    source = concat_tokens(range(200, 0, -3), range(300, 400), range(200))
    passages = find_shared_passages(edited, source, 46, 0.8)
    assert {pos for start, end, _ in passages for pos in range(start, end)} == expected
