"""Tests for near-duplicate passages whose lines also occur in other documents (synthetic data)."""

import random

import numpy as np
import pyarrow as pa
import pytest

from passagemill.llm import passage_search
from passagemill.llm.arrays import shingle_hashes, word_hashes
from passagemill.llm.compact_windows import find_shared_passages
from passagemill.llm.gains import SourceIndex
from passagemill.llm.substring_dedup import dedup_substrings
from tests.llm.texts import (
    collect_sorted_by_id,
    make_documents_df,
    random_text,
    replace_random_words,
    random_words,
)


def test_removes_near_duplicate_when_many_earlier_documents_share_its_lines(spark):
    passages = [random_words(f"passage{n}", 80) for n in range(10)]
    lines = [
        " ".join(words[start : start + 30])
        for words in passages
        for start in range(0, 60, 10)
    ]
    earlier = [
        f"head{n} {line} tail{n} {random_text(n, 40)}"
        for n, line in enumerate(lines * 10)
    ]
    sources = [" ".join(words) for words in passages]
    duplicates = [" ".join([*words[:40], "odd", *words[41:]]) for words in passages]
    rows = collect_sorted_by_id(
        dedup_substrings(make_documents_df(spark, earlier + sources + duplicates))
    )
    assert [row.text for row in rows] == earlier + sources + [""] * len(duplicates)


def test_fully_deduplicates_overlapping_texts_without_listing_every_pair(
    spark, monkeypatch
):
    left = random_text("left", 80)
    right = random_text("right", 30)
    prefix_matches = [f"{left} {random_text(n, 60)}" for n in range(60)]
    suffix_matches = [
        f"{random_text(n, 60)} {left.split(' ', 65)[-1]} {right}"
        for n in range(100, 160)
    ]
    texts = [*prefix_matches, *suffix_matches, *[f"{left} {right}"] * 2]
    monkeypatch.setattr(passage_search, "_BLOCK_BYTES", 20_000)
    rows = collect_sorted_by_id(dedup_substrings(make_documents_df(spark, texts)))
    assert [row.text for row in rows[-2:]] == [right, ""]
    assert max(len(row.passages) for row in rows) < 20


@pytest.mark.parametrize("seed", range(5))
def test_source_index_never_prunes_a_source_that_adds_coverage(seed):
    rng = random.Random(seed)
    base = [*random_words("a", 70), *["la"] * 20, *random_words("a", 110)]

    def make_variant():
        start = rng.randrange(len(base))
        gap = rng.randrange(-6, 7)
        return replace_random_words(
            " ".join(base[:start] + base[start + gap :]), rng.randrange(16), rng
        )

    tokens = shingle_hashes(
        word_hashes(pa.array([make_variant() for _ in range(25)])), 5
    )
    index = SourceIndex(tokens, 46, 5, 0.8)
    n_candidates = 0
    for row in range(25):
        uncovered = np.zeros(tokens.lengths[row] + 4, bool)
        uncovered[rng.choice([0, -1, rng.randrange(len(uncovered))])] = True
        candidates = set(index.promising(tokens.row(row), uncovered, row))
        for source in set(range(row)) - candidates:
            passages = find_shared_passages(
                tokens.row(row), tokens.row(source), 46, 0.8
            )
            assert not any(
                uncovered[start : end + 4].any() for start, end, _ in passages
            )
        n_candidates += len(candidates)
    assert 0 < n_candidates < 25 * 24 // 2
