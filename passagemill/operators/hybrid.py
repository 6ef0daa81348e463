"""Hybrid search that combines BM25 and cosine rankings with reciprocal rank fusion (RRF)."""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    when,
)

from passagemill.defaults import DIMENSION, TOP_K
from passagemill.functions.text import extract_words, distinct_words, or_empty
from passagemill.kernels.hybrid import (
    RANKINGS,
    UNRANKED,
    HybridScorer,
    normalize_or_nan,
)
from passagemill.kernels.top_k import take_first_k_per_key
from passagemill.operators.hits import rank_hits
from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import (
    BROADCAST_BYTES,
    limit_partitions,
    share,
    get_size_limit,
)
from passagemill.plans.training import TrainingSet

RANK_OFFSET = 60
_PAIRS_SCHEMA = "asker bigint, point_id string, keyword bigint, vector bigint"
_HITS_SCHEMA = (
    "question_id bigint, point_id string, keyword_rank bigint, vector_rank bigint"
)
_PAIR_BYTES = 128
_MIN_BLOCK_BYTES = 1 << 20


def search_hybrid(
    questions: DataFrame, points: DataFrame, k: int = TOP_K, dim: int = DIMENSION
) -> DataFrame:
    """Return each question's top ``k`` points by reciprocal rank fusion.

    The score is the sum of 1 / (60 + rank) over both full rankings. ``keyword_rank`` covers the
    points that share a term with the question, and ``vector_rank`` those with a usable vector.
    Scores are rounded, and ties go to the lowest id.

    Neither ranking is fully sorted. A point ranked beyond 60 + 2k in both cannot reach the top k,
    so one scan finds the candidates, and a second counts the points that outrank each. Questions
    are broadcast in size-limited blocks, and the points are never shuffled.
    """
    words = distinct_words(or_empty("question")).alias("words")
    queries = questions.select("question_id", "query_vector", words)
    depth = RANK_OFFSET + 2 * k
    vector_bytes = 8 * array_size(coalesce("query_vector", array()))
    size = queries.agg(
        F.sum(vector_bytes + _PAIR_BYTES * (2 * depth + F.size("words")))
    ).first()[0]
    max_block_bytes = max(
        get_size_limit(points.sparkSession, BROADCAST_BYTES), _MIN_BLOCK_BYTES
    )
    n_blocks = math.ceil((size or 1) / max_block_bytes)
    block = pmod(F.hash("question_id"), lit(n_blocks))

    docs = points.withColumn("words", extract_words(or_empty("payload.chunk")))
    docs = docs.select("point_id", "vector", "words")
    parts = [
        _find_candidates(queries.where(block == n), docs, depth, dim)
        for n in range(n_blocks)
    ]
    scores = (
        coalesce(1 / (RANK_OFFSET + col(f"{name}_rank")), lit(0)) for name in RANKINGS
    )
    fused = reduce(DataFrame.union, parts).withColumn("score", F.round(sum(scores), 12))
    hits = rank_hits(fused, k)
    return hits.select(
        "question_id", "rank", "point_id", "score", "keyword_rank", "vector_rank"
    )


def _find_candidates(
    questions: DataFrame, points: DataFrame, depth: int, dim: int
) -> DataFrame:
    """Return both ranks for the top ``depth`` points of either ranking, for one question block."""
    spark = points.sparkSession
    queries = questions.toArrow()
    scorer = share(spark, _build_scorer(queries, questions, points, dim))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[pa.RecordBatch] = []
        for batch in batches:
            best = [
                _select_top_pairs(
                    pa.concat_batches([*best, scorer().leaders(batch, depth)]), depth
                )
            ]
        yield from best

    def rank_by(name: str) -> Column:
        window = Window.partitionBy("asker").orderBy(desc(name), "point_id")
        return when(col(name) != UNRANKED, row_number().over(window))

    pairs = limit_partitions(points).mapInArrow(scan, _PAIRS_SCHEMA)
    pairs = pairs.withColumn("place", least(*map(rank_by, RANKINGS)))
    pairs = pairs.where(col("place") <= depth).toArrow()
    shared_pairs = share(spark, pairs)

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        acc += scorer().count_ahead(batch, shared_pairs())

    ranks = 1 + TrainingSet(points).add_up(accumulate, (2, len(pairs)), np.int64)
    hits = {
        "question_id": queries["question_id"].take(pairs["asker"]),
        "point_id": pairs["point_id"],
    }
    for name, rank in zip(RANKINGS, ranks, strict=True):
        hits[f"{name}_rank"] = pa.array(rank, mask=np.asarray(pairs[name]) == UNRANKED)
    return materialize(spark.createDataFrame(pa.table(hits), _HITS_SCHEMA))


def _build_scorer(
    queries: pa.Table, questions: DataFrame, points: DataFrame, dim: int
) -> HybridScorer:
    """Build a scorer from the document frequencies of the block's query terms.

    The empty string is a sentinel term that matches every point and provides the corpus totals.
    """
    vocabulary = questions.select(
        explode(array_append("words", "")).alias("word")
    ).distinct()
    doc_term = explode(array_append(array_distinct("words"), "")).alias("word")
    postings = points.select(doc_term, F.size("words").alias("n_words"))
    counts = postings.join(broadcast(vocabulary), "word").groupBy("word")
    counts = counts.agg(count_if(col("n_words") > 0), F.sum("n_words")).collect()
    doc_freqs = {word: n_points for word, n_points, _ in counts}
    n_points, n_words = next((row[1:] for row in counts if not row.word), (0, 0))

    term_ids: dict[str, int] = {}
    query_words = queries["words"].to_pylist()
    terms = [
        [term_ids.setdefault(word, len(term_ids)) for word in words]
        for words in query_words
    ]
    n = np.array([doc_freqs.get(word, 0) for word in term_ids])
    idf = np.log1p((n_points - n + 0.5) / (n + 0.5))
    avg_doc_length = n_words / max(n_points, 1)
    unit_vectors = normalize_or_nan(queries["query_vector"], dim)
    return HybridScorer(
        terms, unit_vectors, pa.array(term_ids, pa.string()), idf, avg_doc_length
    )


def _select_top_pairs(pairs: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    query_ids = np.asarray(pairs["asker"])
    top_rows = []
    for name in RANKINGS:
        keys = [("asker", "ascending"), (name, "descending"), ("point_id", "ascending")]
        top_rows.append(
            take_first_k_per_key(
                depth, np.asarray(pc.sort_indices(pairs, keys)), query_ids, None
            )
        )
    return pairs.take(np.union1d(*top_rows))
