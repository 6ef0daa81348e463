"""Evaluate ranked hits against ground-truth relevance labels."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    element_at,
    isnotnull,
    least,
    lit,
    log2,
)

from passagemill.defaults import TOP_K
from passagemill.functions.json_values import digest
from passagemill.functions.vectors import is_usable
from passagemill.models.encoders import Encoder
from passagemill.operators.embedding import with_embedding
from passagemill.operators.neighbours import nearest
from passagemill.plans.scratch import materialize, working_table
from passagemill.plans.sizing import repartition_if_small

MEASURES = ("recall", "reciprocal_rank", "ndcg")


def score_hits(
    hits: DataFrame, relevant: DataFrame, key: str = "question_id", k: int = TOP_K
) -> DataFrame:
    """Compute ``n_relevant``, ``n_found`` and ``MEASURES`` at ``k`` for each key in ``relevant``.

    Both inputs have the key and a ``point_id``, and hits have a 1-based ``rank``. Duplicate pairs
    count once, at their best rank. A question with no relevant hit scores 0 on all three metrics.
    """
    join_keys = [key, "point_id"]
    ranks = (
        hits.where(col("rank") <= k)
        .groupBy(*join_keys)
        .agg(F.min("rank").alias("rank"))
    )
    relevant_ranks = (
        relevant.select(*join_keys).distinct().join(ranks, join_keys, "left")
    )
    ideal_dcgs = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = element_at(ideal_dcgs, least(count("*"), lit(k)).cast("int"))
    scores = relevant_ranks.groupBy(key).agg(
        count("*").alias("n_relevant"),
        count("rank").cast("int").alias("n_found"),
        (count("rank") / count("*")).alias("recall"),
        (1 / F.min("rank")).alias("reciprocal_rank"),
        (F.sum(1 / log2(col("rank") + 1)) / ideal_dcg).alias("ndcg"),
    )
    return scores.fillna(0.0, list(MEASURES))


def mean_measures(scores: DataFrame) -> dict[str, float | None]:
    """Return the question count and the mean of each metric in a ``score_hits`` result."""
    means = (avg(metric).alias(metric) for metric in MEASURES)
    return scores.agg(count("*").alias("questions"), *means).first().asDict()


def score_title_searches(
    points: DataFrame, encoder: Encoder, k: int = TOP_K
) -> DataFrame:
    """Evaluate an encoder without labels: each paper's title should retrieve its own passages.

    Returns the ``score_hits`` metrics per ``id`` and ``title``. Texts with a zero vector are
    excluded. Passages without an id or a title are never relevant, but remain as distractors.
    """
    texts = points.select("point_id", "payload.id", "payload.title", "payload.chunk")
    texts = repartition_if_small(texts.where(isnotnull("chunk")), for_model=True)
    encoded = with_embedding(texts, "chunk", encoder, "vector").drop("chunk")
    usable = encoded.where(is_usable("vector", encoder.dim))
    with working_table(usable.withColumn("paper", digest("id", "title"))) as passages:
        relevant = passages.where((col("id") != "") & isnotnull("title"))
        titles = relevant.select("paper", "id", "title").distinct()
        questions = with_embedding(titles, "title", encoder, "query_vector")
        questions = materialize(questions.where(is_usable("query_vector", encoder.dim)))
        vectors = passages.select("point_id", "vector")
        hits = nearest(questions, vectors, k, query_key=["paper"], dim=encoder.dim)
        scores = questions.join(score_hits(hits, relevant, "paper", k), "paper")
        return materialize(scores.drop("paper", "query_vector"))
