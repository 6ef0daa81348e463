"""Statistical analysis of judge scores: variability, criterion weights and lift from context."""

import math
import zlib
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, stddev_samp

from passagemill.defaults import CRITERIA, METRICS, NO_CONTEXT, WITH_CONTEXT
from passagemill.functions.binding import materialize_column
from passagemill.functions.text import normalize_question
from passagemill.functions.verdicts import overall_score, parse_verdict_scores
from passagemill.operators.cells import Cells
from passagemill.operators.embedding import filter_valid_questions
from passagemill.operators.scores import (
    get_latest_answers,
    compute_paired_lifts,
    get_paired_overall_scores,
)
from passagemill.plans.scratch import materialize


def repeated_question_spread(asks: DataFrame, judged: DataFrame) -> DataFrame:
    """Summarize Overall score variability for each question and arm with at least two scores."""
    question = normalize_question("question").alias("question")
    questions = filter_valid_questions(asks).select("ask_id", question)
    scores = get_latest_answers(judged, overall_score("evaluation").alias("overall"))
    return (
        scores.join(questions, "ask_id")
        .groupBy("question", "arm")
        .agg(
            count("overall").alias("n_scores"),
            avg("overall").alias("mean_overall"),
            stddev_samp("overall").alias("stddev_overall"),
            F.min("overall").alias("min_overall"),
            F.max("overall").alias("max_overall"),
        )
        .where(col("n_scores") >= 2)
    )


def lift_by_topic(asks: DataFrame, judged: DataFrame, cells: Cells) -> DataFrame:
    """Compute the mean Overall lift from context for each non-empty question cluster (cell)."""
    topics = cells.assign(
        asks.select("ask_id", "query_vector"), "ask_id", "query_vector"
    )
    return (
        topics.where(isnotnull("cell_id"))
        .join(get_paired_overall_scores(judged), "ask_id", "left")
        .groupBy("cell_id")
        .agg(
            count("*").alias("n_asks"),
            count(WITH_CONTEXT).alias("n_pairs"),
            avg(WITH_CONTEXT).alias("mean_with_context"),
            avg(col(WITH_CONTEXT) - col(NO_CONTEXT)).alias("mean_lift"),
        )
    )


def bootstrap_lift(
    judged: DataFrame, seed: int = 0, n_resamples: int = 1000, confidence: float = 0.95
) -> DataFrame:
    """Compute mean lift from context per metric, with a percentile bootstrap confidence interval.

    Scores are single digits, so a metric has at most 19 distinct lift values. Resampling pairs is
    equivalent to drawing multinomial counts of those values, so cost is independent of pair count.
    """
    tail_prob = (1 - confidence) / 2

    def compute_interval(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("lift")
        metric = histogram["metric"].iloc[0]
        lifts = histogram["lift"].to_numpy()
        counts = histogram["count"].to_numpy()
        n_pairs = counts.sum()
        rng = np.random.default_rng([seed, zlib.crc32(metric.encode())])
        means = (
            rng.multinomial(n_pairs, counts / n_pairs, n_resamples) @ lifts / n_pairs
        )
        low, high = np.quantile(means, [tail_prob, 1 - tail_prob])
        return pd.DataFrame([(metric, n_pairs, counts @ lifts / n_pairs, low, high)])

    histograms = compute_paired_lifts(judged).groupBy("metric", "lift").count()
    schema = "metric string, n_pairs bigint, mean_lift double, low double, high double"
    return histograms.groupBy("metric").applyInPandas(compute_interval, schema)


def fit_judge_weights(judged: DataFrame) -> DataFrame:
    """Fit least-squares criterion weights for the Overall score. Weights are null if not unique.

    Score cross-products are summed in one pass. The sums are integers, so the five normal
    equations are solved in exact rational arithmetic and the singularity check needs no tolerance.
    """
    verdicts = (
        judged.select(
            "answer_id",
            materialize_column(parse_verdict_scores("evaluation")).alias("scores"),
        )
        .select(
            "answer_id", *(col("scores")[metric].alias(metric) for metric in METRICS)
        )
        .dropna()
        .distinct()
    )
    factors = ["1", *METRICS]
    sums = verdicts.selectExpr(
        *(f"sum({a} * {b})" for a in factors for b in factors)
    ).first()
    moments = np.array([Fraction(total or 0) for total in sums]).reshape(
        len(factors), -1
    )
    n_verdicts = int(moments[0, 0])

    terms = ["intercept", *CRITERIA]
    weights, rmse = [None] * len(terms), None
    if (solution := _solve_gauss_jordan(moments)) is not None:
        weights, rmse = map(float, solution[:-1]), math.sqrt(solution[-1] / n_verdicts)
    rows = [
        {"term": term, "weight": weight, "n_verdicts": n_verdicts, "rmse": rmse}
        for term, weight in zip(terms, weights, strict=True)
    ]
    schema = "term string, weight double, n_verdicts bigint, rmse double"
    return judged.sparkSession.createDataFrame(pa.Table.from_pylist(rows), schema)


def calibrate_context_benefit(candidates: DataFrame, judged: DataFrame) -> DataFrame:
    """Fit an isotonic regression of with-context win probability on the top retrieval score.

    Each task fits its own score range, and only the fitted steps are merged centrally. A task's
    steps are distinct ratios of wins to asks, so n asks produce at most about n^(2/3) steps.
    """
    top_scores = candidates.groupBy("ask_id").agg(F.max("score").alias("top_score"))
    is_win = col(WITH_CONTEXT) > col(NO_CONTEXT)
    win_rates = materialize(
        top_scores.join(get_paired_overall_scores(judged), "ask_id")
        .groupBy("top_score")
        .agg(count("*").alias("n_asks"), count_if(is_win).alias("n_wins"))
        .withColumn("win_share", col("n_wins") / col("n_asks"))
    )
    regression = IsotonicRegression(
        featuresCol="top_score",
        labelCol="win_share",
        weightCol="n_asks",
        predictionCol="win_chance",
    )
    return regression.fit(win_rates).transform(win_rates).drop("win_share")


def _solve_gauss_jordan(moments: np.ndarray) -> np.ndarray | None:
    """Solve the (X, y) moment matrix for the weights followed by the SSE, or None if singular."""
    moments = moments.copy()
    for pivot in range(len(moments) - 1):
        if moments[pivot, pivot] == 0:
            return None
        pivot_row = moments[pivot] / moments[pivot, pivot]
        moments -= np.outer(moments[:, pivot], pivot_row)
        moments[pivot] = pivot_row
    return moments[:, -1]
