"""Compare the per-task top-k kernel with brute-force search across batch shapes."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passagemill.kernels.scan import SearchSpec, scan_points
from passagemill.kernels.top_k import CandidateFilter
from passagemill.kernels.vectors import Vectors, round_scores, to_lists
from tests.brute_force import rank_points

DIM = 3
VECTOR_TYPE = pa.list_(pa.float32())
TEXT, LONG = pa.string(), pa.int64()
POINTS_SCHEMA = pa.schema(
    {"point_id": TEXT, "vector": VECTOR_TYPE, "id": TEXT, "cell_id": LONG}
)
QUERIES_SCHEMA = pa.schema(
    {"question_id": LONG, "query_vector": VECTOR_TYPE, "cells": pa.list_(LONG)}
)

# Use few distinct values so that ties and duplicates are common.
valid_vectors = st.lists(
    st.sampled_from([-2.0, -1.0, 0.0, 1.0, 2.0]), min_size=DIM, max_size=DIM
)
invalid_vectors = st.sampled_from(
    [None, [], [1.0], [1.0, None, 1.0], [np.nan, 1.0, 1.0], [np.inf, 0.0, 0.0]]
)
vectors = st.one_of(
    valid_vectors, valid_vectors, valid_vectors, valid_vectors, invalid_vectors
)
cells = st.integers(0, 3)


def search_batches(queries, points, spec, batch_size):
    batches = pa.Table.from_pylist(points, POINTS_SCHEMA).to_batches(batch_size)
    hits_by_query = {}
    for batch in scan_points(
        pa.Table.from_pylist(queries, QUERIES_SCHEMA), batches, spec
    ):
        for hit in batch.to_pylist():
            hits_by_query.setdefault(hit["question_id"], []).append(
                (hit["point_id"], hit["score"])
            )
    return hits_by_query


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    query_rows=st.lists(st.tuples(vectors, st.lists(cells, unique=True)), max_size=5),
    points_by_id=st.dictionaries(
        st.text("abé😀" + chr(0xFFFD), min_size=1, max_size=3),
        st.tuples(vectors, st.sampled_from("pqrstuvwxyz"), cells),
        min_size=10,
        max_size=70,
    ),
    k=st.integers(1, 5),
    batch_size=st.integers(1, 70),
    distinct=st.booleans(),
    by_cell=st.booleans(),
)
def test_matches_brute_force_for_any_batch_size(
    query_rows, points_by_id, k, batch_size, distinct, by_cell
):
    queries = [
        dict(zip(QUERIES_SCHEMA.names, (n, *query), strict=True))
        for n, query in enumerate(query_rows)
    ]
    points = [
        dict(zip(POINTS_SCHEMA.names, (key, *point), strict=True))
        for key, point in points_by_id.items()
    ]
    spec = SearchSpec(
        k, DIM, ("question_id",), ("point_id",), "id" if distinct else None, by_cell
    )

    hits_by_query = search_batches(queries, points, spec, batch_size)

    for question_id, (vector, probed_cells) in enumerate(query_rows):
        candidates = {
            key: p[0]
            for key, p in points_by_id.items()
            if not by_cell or p[2] in probed_cells
        }
        best_hits = {}
        for key, score in rank_points(vector, candidates, DIM):
            best_hits.setdefault(
                points_by_id[key][1] if distinct else key, (key, score)
            )
        assert hits_by_query.get(question_id, []) == list(best_hits.values())[:k]


def test_ranking_resolves_differences_below_float32_precision():
    rng = np.random.default_rng(1)
    base, query = rng.standard_normal((2, 384)).astype(np.float32)
    near_duplicates = (base + 4e-5 * rng.standard_normal((3000, 384))).astype(
        np.float32
    )
    vectors_by_id = {
        f"p{n:04d}": vector.tolist() for n, vector in enumerate(near_duplicates)
    }
    points = [
        {"point_id": key, "vector": vector} for key, vector in vectors_by_id.items()
    ]
    queries = [{"question_id": 0, "query_vector": query.tolist()}]

    hits_by_query = search_batches(
        queries, points, SearchSpec(7, 384, ("question_id",), ("point_id",)), 1000
    )

    assert hits_by_query[0] == rank_points(query, vectors_by_id)[:7]


def test_normalization_preserves_direction_at_extreme_magnitudes():
    column = pa.array([[3e38, 3e38, 0.0], [1e-44, 0.0, 0.0]], VECTOR_TYPE)
    unit_vectors = Vectors.usable(column, DIM).unit(np.float32)
    assert np.allclose(unit_vectors, [[0.5**0.5, 0.5**0.5, 0], [1, 0, 0]])


def test_scores_round_half_away_from_zero_without_negative_zero():
    rounded = round_scores(np.array([65 / 128, -65 / 128, -1e-9]))
    assert [repr(score) for score in rounded.tolist()] == [
        "0.507813",
        "-0.507813",
        "0.0",
    ]


def generate_word_counts(rng, n_rows, max_words):
    weights = 1 / np.arange(5, 389)
    counts = rng.multinomial(
        rng.integers(1, max_words, n_rows), weights / weights.sum()
    )
    return counts.astype(np.float32)


def assert_exact_hits(query_vectors, point_vectors, points_per_paper=1):
    ids = np.arange(len(point_vectors))[::-1]
    queries = pa.table(
        {
            "question_id": np.arange(len(query_vectors)),
            "query_vector": to_lists(query_vectors),
        }
    )
    points = pa.table(
        {
            "point_id": ids,
            "id": ids // points_per_paper,
            "vector": to_lists(point_vectors),
        }
    )
    spec = SearchSpec(
        7, 384, ("question_id",), ("point_id",), "id" if points_per_paper > 1 else None
    )

    hits = pa.Table.from_batches(scan_points(queries, points.to_batches(5000), spec))

    query_vectors = query_vectors.astype(float)
    point_vectors = point_vectors.astype(float)
    expected = []
    cosines = (
        query_vectors
        @ point_vectors.T
        / np.sqrt(np.outer((query_vectors**2).sum(1), (point_vectors**2).sum(1)))
    )
    for scores in round_scores(cosines):
        order = np.lexsort((ids, -scores))
        top_indices = order[
            np.sort(np.unique(ids[order] // points_per_paper, return_index=True)[1])[:7]
        ]
        expected += zip(ids[top_indices], scores[top_indices])
    assert (
        list(zip(hits["point_id"].to_pylist(), hits["score"].to_pylist())) == expected
    )


def test_sparse_queries_prune_most_dot_products(monkeypatch):
    def record_pair_count(
        self, queries, approx_scores, lanes, original_passing=CandidateFilter._passing
    ):
        pair_counts.append(approx_scores.size)
        return original_passing(self, queries, approx_scores, lanes)

    rng, pair_counts = np.random.default_rng(0), []
    monkeypatch.setattr(CandidateFilter, "_passing", record_pair_count)
    assert_exact_hits(
        generate_word_counts(rng, 100, 10), generate_word_counts(rng, 20_000, 60)
    )
    assert sum(pair_counts) < 0.2 * 100 * 20_000


@pytest.mark.parametrize("points_per_paper", [1, 40])
@pytest.mark.parametrize(
    "factors", [[1], [1, -1], [1, 1.3, -0.7], [1, 1, 1, 1e-30, 1e30]]
)
def test_hits_are_exact_for_any_density_sign_and_magnitude(factors, points_per_paper):
    rng = np.random.default_rng(0)
    query_vectors = np.vstack(
        [generate_word_counts(rng, 30, max_words) for max_words in (4, 12, 40, 900)]
    )
    point_vectors = np.tile(generate_word_counts(rng, 4000, 12), (3, 1))
    scaled = (
        matrix * rng.choice(np.float32(factors), matrix.shape)
        for matrix in (query_vectors, point_vectors)
    )
    assert_exact_hits(*scaled, points_per_paper)
