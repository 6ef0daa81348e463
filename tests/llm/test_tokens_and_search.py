"""Tests comparing byte-level BPE with tiktoken, and bit-sliced search with brute force."""

import base64
import hashlib
import math
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from passagemill.llm import bpe, queries
from passagemill.llm.pre_tokens import SPLIT_PATTERN, PatternSplitter, StandardSplitter
from passagemill.llm.top_k_search import build_index, quantise, search_index
from tests.comparison import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.fixture(scope="module")
def vocabulary():
    return queries.read_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def splitters():
    return StandardSplitter(), PatternSplitter(SPLIT_PATTERN)


def assert_round_trip(vocabulary, expected_ids, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [expected_ids(text or "") for text in texts]
    assert vocabulary.decode(token_ids).to_pylist() == [
        (text or "").encode() for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text() | st.text("ab ''strevmld1=\n\x1c\xa0"), min_size=1)
)
def test_token_ids_match_tiktoken_for_arbitrary_text(vocabulary, expected_ids, texts):
    assert_round_trip(vocabulary, expected_ids, texts)


def test_token_ids_match_tiktoken_for_long_pre_tokens_and_all_scripts(
    vocabulary, expected_ids
):
    characters = (
        chr(code) for code in range(0, 0x40000, 3) if not 0xD800 <= code < 0xE000
    )
    texts = [
        "'s".join(characters),
        "a" * 20_001,
        " " * 5000 + "x",
        "<|endoftext|>\U0010ffff",
    ]
    assert_round_trip(vocabulary, expected_ids, texts)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("é 'srel1-\n", max_size=25), min_size=1, max_size=4))
def test_standard_splitter_matches_pattern_splitter(splitters, texts):
    (actual, actual_offsets), (expected, expected_offsets) = (
        split(texts) for split in splitters
    )
    assert actual.to_pylist() == expected.to_pylist() and list(actual_offsets) == list(
        expected_offsets
    )


def test_decode_rejects_unknown_token_id():
    sparse_vocabulary = bpe.Vocabulary({bytes([byte]): 2 * byte for byte in range(256)})
    with pytest.raises(ValueError, match="not in the vocabulary"):
        sparse_vocabulary.decode(pa.array([[1]]))


def test_round_trip_query_hashes_token_ids_and_text_per_document(
    spark, tables_dir, expected_ids
):
    def build_expected_row(doc_id, text):
        token_ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(x).hexdigest() for x in (token_ids, text.encode())),
        )

    docs = (
        queries.read_table(spark, tables_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.token_round_trip(spark, tables_dir)
    assert sorted(collect_sorted_rows(result_df)) == sorted(
        build_expected_row(*doc) for doc in docs
    )
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("EvalPython")
        == 1
    )


@pytest.mark.parametrize("cramped", [False, True], ids=["broadcast", "grid"])
def test_search_matches_brute_force_on_ties_and_edge_case_vectors(
    spark, request, cramped
):
    if cramped:
        request.getfixturevalue("nothing_fits")
    values = (
        (np.random.default_rng(0).integers(-9, 9, (90, 4)) / 7)
        .astype(np.float32)
        .tolist()
    )
    valid_rows = list(
        enumerate([*values, *values[:1] * 45, [0.0] * 4, [], [0.5], [1e3] * 6], -10)
    )
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 500), (None, [9.0])]
    vectors_df = quantise(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))

    hits_df = search_index(
        build_index(vectors_df), vectors_df, skip_own_id=True, block_queries=50
    )

    quantised = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in valid_rows
    }
    expected = []
    for query_id, query_vector in quantised.items():
        scores = {
            vec_id: sum(map(math.prod, zip(query_vector, vector)))
            for vec_id, vector in quantised.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:10]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert sorted(collect_sorted_rows(hits_df)) == expected


@pytest.mark.parametrize(("count", "n_hits"), [(0, 0), (1, 0), (3, 6)])
def test_search_returns_all_other_rows_when_table_is_smaller_than_k(
    spark, count, n_hits
):
    df = spark.range(count).selectExpr(
        "id vec_id", "array(1f) embedding", "'' AS vector", "id"
    )
    vectors_df = quantise(df)
    assert (
        search_index(build_index(vectors_df), vectors_df, skip_own_id=True).count()
        == n_hits
    )
