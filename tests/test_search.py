"""Tests for exact search, vector validation and context building on small datasets."""

import pytest
from pyspark.sql.functions import array, lit

from passagemill import schemas
from passagemill.functions.vectors import (
    cosine_similarity,
    is_finite,
    is_usable,
    is_valid,
)
from passagemill.operators.hits import build_context, collect_references
from passagemill.operators.neighbours import nearest
from passagemill.operators.retrieval import find_nearest_papers, search
from passagemill.sources.tables import read_tables
from tests.comparison import evaluate_column_function, collect_sorted_rows

VECTORS_2D = {
    "b": [5, 0],
    "a": [1, 0],
    "c": [1, 1],
    "d": [0, 1],
    "e": [-1, 0],
    "z": [0, 0],
    "s": [1],
}


@pytest.fixture
def plane(spark):
    rows = [
        (point_id, [float(x) for x in vector], None)
        for point_id, vector in VECTORS_2D.items()
    ]
    return spark.createDataFrame(rows, schemas.POINT_SCHEMA)


def test_search_ranks_by_cosine_then_id_and_excludes_unusable_points(plane):
    hits_df = search(plane, [1, 0], dim=2).select("rank", "point_id", "score")
    expected = [(1, "a", 1), (2, "b", 1), (3, "c", 0.707107), (4, "d", 0), (5, "e", -1)]
    assert collect_sorted_rows(hits_df) == expected


@pytest.mark.parametrize("vector", [[], [0, 0], [1, float("nan")]])
def test_unusable_query_vector_returns_no_hits(plane, vector):
    assert search(plane, vector, dim=2).count() == 0


@pytest.mark.usefixtures("nothing_fits")
def test_nearest_supports_self_join(plane):
    queries_df = plane.withColumnsRenamed(
        {"point_id": "question_id", "vector": "query_vector"}
    )
    hits_df = nearest(queries_df, plane, k=1, dim=2).select("question_id", "point_id")
    assert dict(collect_sorted_rows(hits_df)) == {
        "a": "a",
        "b": "a",
        "c": "c",
        "d": "d",
        "e": "e",
    }


def test_search_results_are_independent_of_partitioning(spark, odd_dir):
    questions_df, points_df = read_tables(spark, odd_dir, "questions", "points")
    repartitioned_hits_df = find_nearest_papers(questions_df, points_df.repartition(13))
    assert collect_sorted_rows(repartitioned_hits_df) == collect_sorted_rows(
        find_nearest_papers(questions_df, points_df)
    )


def test_vector_checks_never_return_null(spark):
    cases = [
        ([1.0, -2.0], [True, True, True]),
        ([0.0, -0.0], [True, True, False]),
        ([], [True, False, False]),
        ([1.0, None], [False, False, False]),
        ([1.0, float("nan")], [False, False, False]),
        ([1.0, float("-inf")], [False, False, False]),
        (None, [False, False, False]),
    ]

    def apply_checks(vector):
        return array(is_finite(vector), is_valid(vector, 2), is_usable(vector, 2))

    vectors, expected = map(list, zip(*cases, strict=True))
    assert (
        evaluate_column_function(spark, apply_checks, vectors, "array<float>")
        == expected
    )


def test_cosine_similarity_is_null_unless_both_vectors_are_usable(spark):
    def compute_similarity_to_diagonal(vector):
        return cosine_similarity(vector, lit([2.0, 2.0]), dim=2)

    vectors = [None, [3.0, 0.0], [0.0, 0.0], [1.0], [-1.0, -1.0]]
    similarities = evaluate_column_function(
        spark, compute_similarity_to_diagonal, vectors, "array<float>"
    )
    assert similarities == [None, 0.707107, None, None, -1]


def test_empty_hits_are_dropped_but_whitespace_only_hits_are_kept(spark):
    questions_df = spark.createDataFrame([(1,), (2,)], "question_id int")
    texts = ["A", "", " ", None, "B"]
    ranked_rows = [
        (1, rank, "7", None, "", "2020", text) for rank, text in enumerate(texts)
    ]
    hits_df = spark.createDataFrame(
        ranked_rows[::-1], f"question_id int, rank int, {schemas.CHUNK_SCHEMA}"
    )

    contexts_df = build_context(questions_df, hits_df, "question_id").select(
        "question_id", "context"
    )
    citations_df = collect_references(questions_df, hits_df, "question_id").select(
        "question_id", "citations"
    )

    assert collect_sorted_rows(contexts_df) == [(1, "A\n\n \n\nB"), (2, "")]
    assert collect_sorted_rows(citations_df) == [
        (1, ["- **N/A** (2020) — ** — `ID: 7`"] * 3),
        (2, []),
    ]
