"""Validate the evaluation setup: the encoder, the question set and the judge."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    last,
    lit,
    log2,
    min_by,
    nullifzero,
    pmod,
    regr_intercept,
    regr_slope,
    signum,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from passagemill.defaults import DIMENSION, NO_CONTEXT, WITH_CONTEXT
from passagemill.functions.text import has_word
from passagemill.functions.verdicts import answer_failed, parse_verdict_scores
from passagemill.models.encoders import Encoder
from passagemill.operators.cells import Cells
from passagemill.operators.clustering import train_cells
from passagemill.operators.embedding import similarity_udf, filter_valid_questions
from passagemill.operators.scores import pivot_latest_by_arm
from passagemill.plans.scratch import materialize

_PASSAGES_PER_SHUFFLE_BUCKET = 10_000


def compare_encoders(
    chunks: DataFrame, encoders: Sequence[Encoder], seed: int = 0
) -> DataFrame:
    """Measure how often each encoder ranks a passage's own title above a random negative title.

    Use this to compare encoders without labelled questions before migrating a collection.
    Ties count as half, so an uninformative encoder has an ``accuracy`` of 0.5.
    """
    triplets = materialize(_sample_negative_titles(chunks, seed))
    positive_sim = col("similarities")[0]
    negative_sim = col("similarities")[1]

    def evaluate_encoder(encoder: Encoder) -> DataFrame:
        similarities = similarity_udf(chunks.sparkSession, encoder)(
            "chunk", "title", "other_title"
        )
        return triplets.select(similarities.alias("similarities")).agg(
            lit(encoder.name).alias("encoder"),
            count(positive_sim).alias("n_trials"),
            avg((1 + signum(positive_sim - negative_sim)) / 2).alias("accuracy"),
            avg(positive_sim).alias("mean_own_similarity"),
            avg(negative_sim).alias("mean_other_similarity"),
        )

    return reduce(DataFrame.unionByName, map(evaluate_encoder, encoders))


def select_evaluation_questions(
    asks: DataFrame,
    benchmark: DataFrame,
    n_topics: int = 20,
    seed: int = 0,
    dim: int = DIMENSION,
) -> DataFrame:
    """Cluster user questions into topics and select each topic's most representative question.

    ``n_standing`` is the number of ``benchmark`` questions in the topic. A low value relative to
    ``n_asks`` means the evaluation underrepresents that part of user traffic.
    """
    valid_asks = filter_valid_questions(asks)
    vectors = valid_asks.select("ask_id", "query_vector").toDF("point_id", "vector")
    clusters = train_cells(vectors, n_topics, seed, dim)
    # Trained centroids lag by one iteration, so use the mean direction of each cluster's members.
    topics = Cells(clusters.select("cell_id", col("total").alias("centre")), dim)
    distance_key = struct(-col("similarity"), "ask_id")
    representative = min_by(struct("ask_id", "question"), distance_key)
    topic_stats = (
        topics.assign(valid_asks, "ask_id", "query_vector")
        .where(isnotnull("cell_id"))
        .groupBy("cell_id")
        .agg(representative.alias("typical"), count("*").alias("n_asks"))
    )
    coverage = topics.assign(
        filter_valid_questions(benchmark), "question_id", "query_vector"
    )
    return topic_stats.join(
        coverage.groupBy("cell_id").count(), "cell_id", "left"
    ).select(
        col("cell_id").alias("topic"),
        "typical.*",
        "n_asks",
        coalesce("count", lit(0)).alias("n_standing"),
    )


def judge_agreement(first_scores: DataFrame, second_scores: DataFrame) -> DataFrame:
    """Measure per-metric agreement between two judges' scores for the same answers.

    Each input has one ``score`` per ``answer_id`` and ``metric``. ``kappa`` is Cohen's kappa with
    quadratic weights: 1 for perfect agreement and 0 for chance-level agreement.
    """
    join_keys = ["answer_id", "metric"]
    a, b = col("first"), col("second")
    pairs = first_scores.select(*join_keys, col("score").alias("first")).join(
        second_scores.select(*join_keys, col("score").alias("second")), join_keys
    )
    expected_disagreement = var_pop(a) + var_pop(b) + avg(b - a) ** 2
    return pairs.groupBy("metric").agg(
        count("*").alias("n_pairs"),
        avg((a == b).cast("int")).alias("equal_share"),
        avg(b - a).alias("mean_shift"),
        (1 - try_divide(avg((b - a) ** 2), expected_disagreement)).alias("kappa"),
    )


def length_adjusted_lift(judged: DataFrame) -> DataFrame:
    """Estimate the lift from context per metric, controlling for answer length.

    Judges tend to favour long answers, and context tends to lengthen them, so each ask's lift is
    regressed on the log2 ratio of its answer lengths. Failed and empty answers are excluded, and
    the coefficients are null if the length ratio is constant.
    """
    length = when(~answer_failed("answer"), nullifzero(F.length("answer")))
    result = struct(
        length.alias("chars"), parse_verdict_scores("evaluation").alias("scores")
    )
    baseline = col(NO_CONTEXT)
    with_context = col(WITH_CONTEXT)
    return (
        pivot_latest_by_arm(judged, result)
        .select("*", explode(baseline["scores"]).alias("metric", "bare_score"))
        .select(
            "metric",
            (with_context["scores"][col("metric")] - col("bare_score")).alias("lift"),
            log2(with_context["chars"] / baseline["chars"]).alias("doublings"),
        )
        .dropna()
        .groupBy("metric")
        .agg(
            count("*").alias("n_pairs"),
            avg("lift").alias("mean_lift"),
            regr_slope("lift", "doublings").alias("lift_per_doubling"),
            regr_intercept("lift", "doublings").alias("adjusted_lift"),
        )
    )


def _sample_negative_titles(chunks: DataFrame, seed: int) -> DataFrame:
    """Add a negative sample, ``other_title``, to each distinct ``chunk`` and ``title`` pair.

    Passages are bucketed and ordered by hash, and each takes the previous row's title, wrapping
    around within its bucket. Rows that receive their own title are dropped.
    """
    valid_chunks = chunks.where(has_word("title") & has_word("chunk"))
    passages = valid_chunks.select("title", "chunk").distinct()
    n_buckets = max(1, math.ceil(chunks.count() / _PASSAGES_PER_SHUFFLE_BUCKET))
    row_hash = xxhash64(lit(seed), "title", "chunk")
    window = Window.partitionBy(pmod(row_hash, lit(n_buckets))).orderBy(row_hash)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    negative_title = coalesce(
        lag("title").over(window), last("title").over(full_window)
    )
    triplets = passages.withColumn("other_title", negative_title)
    return triplets.where(col("other_title") != col("title"))
