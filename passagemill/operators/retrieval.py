"""Exact nearest-neighbour search over a collection, and analysis of the search results."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    desc_nulls_last,
    explode,
    isnotnull,
    length,
    lit,
    nullif,
    size,
    when,
)

from passagemill.defaults import BATCH_CONTEXT_CHARS, DIMENSION, TOP_K
from passagemill.functions.prompts import PASSAGE_SEPARATOR
from passagemill.functions.vectors import cosine_similarity, is_usable
from passagemill.operators.hits import get_max_scores, with_passages
from passagemill.operators.neighbours import nearest
from passagemill.operators.points import flatten_points
from passagemill.operators.writes import get_latest_valid_writes
from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import broadcast_if_small
from passagemill.plans.skew import skew_join_vectors, with_row_number


def knn_join(
    questions: DataFrame,
    points: DataFrame,
    k: int = TOP_K,
    key: str = "question_id",
    fields: Sequence[str] = (),
    dim: int = DIMENSION,
) -> DataFrame:
    """Return each question's ``k`` nearest points with their payload ``fields`` (default: all)."""
    hits = nearest(
        questions, flatten_points(points, *fields), k, query_key=[key], dim=dim
    )
    leading_cols = [key, "rank", "point_id", "score"]
    return hits.select(
        *leading_cols, *(name for name in hits.columns if name not in leading_cols)
    )


def search(
    points: DataFrame, vector: Sequence[float], k: int = TOP_K, dim: int = DIMENSION
) -> DataFrame:
    """Return the ``k`` points in the collection nearest to ``vector``, with their payloads."""
    vectors = pa.array([list(vector)], pa.list_(pa.float64()))
    query = points.sparkSession.createDataFrame(
        pa.table({"query": [1], "query_vector": vectors})
    )
    return knn_join(query, points, k, key="query", dim=dim).drop("query")


def filter_updated_since(points: DataFrame, min_year: int) -> DataFrame:
    """Keep points with a four-digit year of ``min_year`` or later."""
    year = col("payload.year")
    return points.where((year >= f"{min_year:04d}") & year.rlike(r"\A[0-9]{4}\z"))


def find_nearest_papers(
    questions: DataFrame, points: DataFrame, k: int = TOP_K, dim: int = DIMENSION
) -> DataFrame:
    """Return the top ``k`` distinct papers per question, each with its highest-scoring point."""
    paper_points = flatten_points(points, "id", "title").where(col("id") != "")
    hits = nearest(questions, paper_points, k, one_per="id", dim=dim)
    return hits.select("question_id", "rank", "id", "point_id", "score", "title")


def replay_searches(
    asks: DataFrame,
    points: DataFrame,
    logged_hits: DataFrame,
    k: int = TOP_K,
    dim: int = DIMENSION,
) -> DataFrame:
    """Find each searchable ask's exact neighbours and count how many are in ``logged_hits``."""
    hits = nearest(
        asks, points.select("point_id", "vector"), k, query_key=["ask_id"], dim=dim
    )
    logged_pairs = logged_hits.select(
        "ask_id", "point_id", lit(True).alias("logged")
    ).distinct()
    searchable = asks.where(is_usable("query_vector", dim)).select("ask_id")
    flagged_hits = hits.join(logged_pairs, ["ask_id", "point_id"], "left")
    return with_passages(searchable, flagged_hits, "ask_id").select(
        "ask_id",
        col("passages.point_id").alias("point_ids"),
        array_max("passages.score").alias("top_score"),
        array_min("passages.score").alias("last_score"),
        size(array_compact("passages.logged")).alias("n_logged"),
    )


def rescore_hits(
    logged_hits: DataFrame, asks: DataFrame, points: DataFrame, dim: int = DIMENSION
) -> DataFrame:
    """Rerank logged hits by exact cosine similarity. Hits with no similarity get a null rank."""
    pairs = get_max_scores(logged_hits).withColumnRenamed("score", "logged_score")
    pairs = skew_join_vectors(pairs, points, "point_id", "vector", dim)
    pairs = skew_join_vectors(pairs, asks, "ask_id", "query_vector", dim)
    scored = pairs.withColumn(
        "similarity", cosine_similarity("query_vector", "vector", dim)
    )
    order_by = [desc_nulls_last("similarity"), "point_id"]
    ranked = with_row_number(
        scored.drop("query_vector", "vector"), "ask_id", order_by, "place"
    )
    return ranked.select(
        "ask_id",
        "point_id",
        "logged_score",
        "similarity",
        (1 - col("similarity")).alias("distance"),
        when(isnotnull("similarity"), col("place").cast("int")).alias("rank"),
    )


def measure_retrieval_drift(
    questions: DataFrame,
    points: DataFrame,
    writes: DataFrame,
    k: int = TOP_K,
    dim: int = DIMENSION,
) -> DataFrame:
    """Compare each searchable question's nearest point ids before and after applying ``writes``.

    To cover both states in one scan, vectors are assigned to three cells and each question is
    queried twice: against unchanged and replaced vectors, and against unchanged and upserted ones.
    """
    unchanged, replaced, upserted = (lit(cell_id) for cell_id in range(3))
    latest_writes = materialize(get_latest_valid_writes(writes.drop("payload"), dim))
    upserted_ids = latest_writes.select("point_id", replaced.alias("cell_id"))
    upserted_ids = broadcast_if_small(upserted_ids, latest_writes.count())
    vectors = (
        points.join(upserted_ids, "point_id", "left")
        .select("point_id", "vector", coalesce("cell_id", unchanged).alias("cell_id"))
        .unionByName(
            latest_writes.select("point_id", "vector", upserted.alias("cell_id"))
        )
    )
    cells_by_state = create_map(
        lit("before"),
        array(unchanged, replaced),
        lit("after"),
        array(unchanged, upserted),
    )
    exploded_states = explode(cells_by_state).alias("state", "cells")
    queries = questions.select("question_id", "query_vector", exploded_states)
    hits = nearest(
        queries, vectors, k, query_key=["question_id", "state"], by_cell=True, dim=dim
    )

    def get_ids(state: str) -> Column:
        return F.filter("passages", lambda hit: hit["state"] == state)["point_id"]

    searchable = questions.where(is_usable("query_vector", dim)).select("question_id")
    return (
        with_passages(searchable, hits, "question_id")
        .select(
            "question_id",
            get_ids("before").alias("before_ids"),
            get_ids("after").alias("after_ids"),
        )
        .withColumn("n_shared", size(array_intersect("before_ids", "after_ids")))
        .withColumn("changed", col("before_ids") != col("after_ids"))
    )


def compare_depths(
    questions: DataFrame,
    points: DataFrame,
    depths: Sequence[int] = (1, 3, 7, 15, 30),
    max_chars: int = BATCH_CONTEXT_CHARS,
    dim: int = DIMENSION,
) -> DataFrame:
    """Compute mean score, paper count and context length per retrieval depth from one search."""
    hits = knn_join(questions, points, max(depths), fields=["id", "chunk"], dim=dim)
    separator_chars = len(PASSAGE_SEPARATOR)
    passage_chars = when(col("chunk") != "", length("chunk") + separator_chars)
    per_question = (
        hits.withColumn("k", explode(lit(list(depths))))
        .where(col("rank") <= col("k"))
        .groupBy("question_id", "k")
        .agg(
            count("*").alias("n_hits"),
            F.sum("score").alias("total_score"),
            size(collect_set(nullif("id", lit("")))).alias("n_papers"),
            coalesce(F.sum(passage_chars) - separator_chars, lit(0)).alias("chars"),
        )
    )
    return per_question.groupBy("k").agg(
        (F.sum("total_score") / F.sum("n_hits")).alias("mean_score"),
        avg("n_papers").alias("mean_papers"),
        avg("chars").alias("mean_chars"),
        count_if(col("chars") > max_chars).alias("n_over_limit"),
    )
