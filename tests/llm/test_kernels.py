"""Tests for executor-side array kernels against reference implementations, on synthetic inputs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passagemill.llm import arrays
from passagemill.llm.bit_slices import BitSlices
from passagemill.llm.chosen_path import ChosenPaths, minhash_signatures
from passagemill.llm.compact_windows import compact_windows
from passagemill.llm.edit_distance import find_best_match, is_within_edit_distance
from passagemill.llm.perfect_hash import PerfectHash
from passagemill.llm.quality import isotonic_means
from passagemill.llm.segments import segment_keys
from passagemill.llm.trigram_query import MATCH_ALL, trigram_query
from tests.llm.texts import edit_distance, shingle_set, add_typos

property_test_settings = settings(deadline=None, max_examples=200)


@property_test_settings
@given(
    st.lists(
        st.none() | st.text("aAÉé\0 \t\n\x0b\xa0", max_size=40), min_size=1, max_size=6
    )
)
def test_shingle_hashes_preserve_set_sizes_and_overlap(texts):
    sliced = pa.array(["ahead", *texts], pa.string())[1:]
    hashes = arrays.shingle_hashes(arrays.word_hashes(sliced), 3).distinct()
    shingle_sets = [shingle_set(text, 3) for text in texts]
    for row, shingles in enumerate(shingle_sets):
        assert len(hashes.row(row)) == len(shingles)
        assert len(np.intersect1d(hashes.row(row), hashes.row(0))) == len(
            shingles & shingle_sets[0]
        )


def test_blocks_cover_all_rows_without_splitting_long_rows():
    texts = pa.array(["a" * 400_000] * 5 + [None, "b" * 5_000_000, ""])
    parts = [texts[block] for block in arrays.blocks(texts)]
    assert len(parts) > 2 and pa.concat_arrays(parts) == texts
    assert list(arrays.blocks(texts[:0])) == []


@property_test_settings
@given(st.text("ab😀", max_size=30), st.randoms(), st.integers(0, 5), st.integers(0, 4))
def test_bit_parallel_edit_distances_match_dynamic_programming(
    text, rng, n_typos, max_edits
):
    edited = add_typos(text, n_typos, rng, "ab")
    assert is_within_edit_distance(text, edited, max_edits) == (
        edit_distance(text, edited) <= max_edits
    )
    haystack = f"bb{edited}aa"
    min_distance = edit_distance(text, haystack, anywhere=True)
    match = find_best_match(text, haystack, max_edits)
    assert (match is None) == (min_distance > max_edits)
    assert match is None or match[2] == min_distance == edit_distance(
        text, haystack[match[0] : match[1]]
    )


@pytest.mark.parametrize(("max_edits", "chars_per_edit"), [(1, 2), (3, 10), (5, 3)])
def test_near_duplicate_always_probes_a_segment_of_the_shorter_line(
    max_edits, chars_per_edit
):
    rng = random.Random(0)
    for _ in range(600):
        line = "".join(rng.choices("abcdé", k=rng.randrange(1, 70)))
        pair = sorted([line, add_typos(line, rng.randint(1, max_edits), rng)], key=len)
        if 0 < edit_distance(*pair) <= min(max_edits, len(pair[0]) // chars_per_edit):
            trims = rng.choice([(), (rng.randrange(30), rng.randrange(30))])
            keys = segment_keys(
                arrays.to_code_points(pair), max_edits, chars_per_edit, *trims
            )
            index_keys = keys.row(0)[keys.row(0) & 1 == 0]
            assert np.isin(index_keys >> 1, keys.row(1) >> 1).any()


@pytest.mark.parametrize("n_tokens", [1, 4, 1000])
def test_each_subsequence_is_in_exactly_one_window_with_its_min_hash(n_tokens):
    values = np.random.default_rng(0).integers(n_tokens, size=300).astype(np.uint64)
    tokens = arrays.Ragged.of_lengths(values, [120, 0, 9, 10, 161])
    hashes = compact_windows(tokens, 1, 2)[1]
    actual = [
        (row, start, min_hash)
        for row, min_hash, first, last in zip(
            *compact_windows(tokens, 10, 2), strict=True
        )
        for start in range(first, last + 1)
    ]
    assert actual == [
        (row, start, hashes[offset + start :][:10].min())
        for row, (offset, length) in enumerate(zip(tokens.offsets, tokens.lengths))
        for start in range(length - 9)
    ]


@pytest.mark.parametrize(
    ("n_rows", "reach"), [(1, 5), (64, 1), (300, 2), (300, 1 << 28)]
)
def test_bit_slices_return_top_inner_products_breaking_ties_by_lowest_id(n_rows, reach):
    rng = np.random.default_rng(0)
    ids = rng.permutation(n_rows) - 7
    vectors = rng.integers(-reach, reach + 1, (n_rows, 5))
    weights = np.vstack([vectors[:6], np.zeros((1, 5), int)])
    query_ids = np.append(ids[:6], ids[0])
    actual = BitSlices.of(ids, vectors).top(weights, 10, query_ids)
    for query, query_id in enumerate(query_ids):
        scores = sorted(
            (-int(v @ weights[query]), i) for i, v in zip(ids, vectors) if i != query_id
        )
        assert (
            sorted((-score, i) for q, i, score in actual if q == query) == scores[:10]
        )


def test_perfect_hash_maps_keys_to_contiguous_indices():
    keys = np.random.default_rng(0).integers(1 << 63, size=6000).astype(np.uint64)
    perfect_hash = PerfectHash(keys[:5000])
    assert sorted(perfect_hash(keys[:5000])) == list(range(5000))
    assert perfect_hash(keys[5000:]).max() < 5000


def test_minhash_agreement_approximates_jaccard_similarity():
    tokens = arrays.mix64(np.arange(50_000, dtype=np.uint64)).reshape(50, 1000)
    left, right = (
        minhash_signatures(arrays.Ragged.of_lengths(part.ravel(), [900] * 50))
        for part in (tokens[:, :900], tokens[:, 100:])
    )
    agreement = (left == right).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.015) and agreement.std() < 0.05


def test_required_tree_count_grows_with_depth_and_recall():
    baseline, high_recall = (
        ChosenPaths(0.8, recall, 256, 0) for recall in (0.99, 0.9999)
    )
    assert (
        baseline.trees_needed(5)
        < high_recall.trees_needed(5)
        < high_recall.trees_needed(20)
    )
    assert ChosenPaths(1.0, 0.9999, 256, 0).trees_needed(20) == 1


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@settings(deadline=None, max_examples=25)
@given(st.data())
@pytest.mark.parametrize(
    "pattern",
    [
        "(?ai)api_?key=(abc|[x-z]{2})",
        "ab(cd)+ef",
        "a[bc]{2,5}de(fg)?h",
        "abc.def|ghi*",
        "x[^a]yéz",
    ],
)
def test_every_regex_match_satisfies_the_trigram_query(pattern, data):
    assert matches_query(
        trigram_query(pattern), data.draw(st.from_regex(re.compile(pattern)))
    )


def test_trigram_query_uses_only_required_trigrams():
    assert trigram_query("AKIA[A-Z0-9]{12,}").trigrams() == {"aki", "kia"}
    assert not matches_query(
        trigram_query("(token|secret)=x+"), "a token and a secre=xxx"
    )
    for pattern in (
        "[0-9a-f]{32,}",
        "abc|d",
        "(abc)*",
        r"\p{L}abc",
        "[a[bc]]de",
        "[a&&b]cd",
    ):
        assert trigram_query(pattern) == MATCH_ALL


def test_isotonic_means_pools_adjacent_violators():
    means = isotonic_means(np.array([0, 3, 0, 1, 4]), np.array([2, 3, 1, 4, 4]))
    assert means.tolist() == [0, 0.5, 0.5, 0.5, 1]
