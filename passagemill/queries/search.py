"""Exact search queries over the collection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by

from passagemill.functions.vectors import is_usable
from passagemill.jobs.configured import get_configured_encoder
from passagemill.operators import hybrid, relevance, retrieval
from passagemill.operators.corpus import chunk_texts
from passagemill.operators.embedding import with_embedding
from passagemill.operators.neighbours import nearest
from passagemill.plans.sizing import repartition_if_small
from passagemill.sources.tables import read_tables

log = logging.getLogger(__name__)

_MIN_RECENT_YEAR = 2022


def search_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the passages nearest to the first standing question that has a usable vector."""
    questions, points = read_tables(spark, tables_dir, "questions", "points")
    first_vector = questions.where(is_usable("query_vector")).agg(
        min_by("query_vector", "question_id")
    )
    return retrieval.search(points, first_vector.first()[0] or [])


def knn_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the nearest passages for each standing question, with paper metadata."""
    return retrieval.knn_join(*read_tables(spark, tables_dir, "questions", "points"))


def replay_logged_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each logged request's exact neighbours and count how many the live search returned."""
    requests, points, logged_hits = read_tables(
        spark, tables_dir, "question_log", "points", "search_hits"
    )
    return retrieval.replay_searches(
        requests, repartition_if_small(points), logged_hits
    )


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk and embed documents, then find the nearest passages for each benchmark item."""
    documents, benchmark_items = read_tables(
        spark, tables_dir, "documents", "benchmark"
    )
    encoder = get_configured_encoder(spark)
    chunks = chunk_texts(repartition_if_small(documents, for_model=True), "text")
    hits = nearest(
        with_embedding(benchmark_items, "text", encoder, "query_vector"),
        with_embedding(chunks, "chunk", encoder, "vector"),
        query_key=["item_id"],
        point_key=["doc_id", "chunk_idx"],
        dim=encoder.dim,
    )
    return hits.select("item_id", "rank", "doc_id", "chunk_idx", "chunk", "score")


def search_recent_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each standing question's nearest passages among recently updated papers."""
    questions, points = read_tables(spark, tables_dir, "questions", "points")
    recent_points = retrieval.filter_updated_since(points, _MIN_RECENT_YEAR)
    return retrieval.knn_join(questions, recent_points, fields=["id", "year"])


def search_distinct_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top distinct papers per standing question, each with its highest-scoring passage."""
    return retrieval.find_nearest_papers(
        *read_tables(spark, tables_dir, "questions", "points")
    )


def search_hybrid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each standing question's top passages by fusing keyword and vector rankings."""
    questions, points = read_tables(spark, tables_dir, "questions", "points")
    return hybrid.search_hybrid(questions, repartition_if_small(points))


def score_retrieval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute recall, reciprocal rank and nDCG using each paper's title as the search query."""
    [points] = read_tables(spark, tables_dir, "points")
    scores = relevance.score_title_searches(points, get_configured_encoder(spark))
    log.info("Searching by title scores %s", relevance.mean_measures(scores))
    return scores


def rescore_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescore and rerank each request's logged candidates by exact cosine similarity."""
    tables = read_tables(spark, tables_dir, "search_hits", "question_log", "points")
    return retrieval.rescore_hits(*tables)


def retrieval_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how pending writes would change the search results for the standing questions."""
    tables = read_tables(spark, tables_dir, "questions", "points", "point_writes")
    return retrieval.measure_retrieval_drift(*tables)


def retrieval_depth_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare similarity, paper diversity and context length across retrieval depths."""
    return retrieval.compare_depths(
        *read_tables(spark, tables_dir, "questions", "points")
    )
