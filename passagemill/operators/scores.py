"""Extract scores from a log of judged answers and compare the two arms.

The log may contain duplicate deliveries of a row and reruns of an ask. Verdicts are parsed first,
so only their scores are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    count,
    count_if,
    exists,
    explode,
    isnotnull,
    lit,
    map_keys,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from passagemill.defaults import ARMS, METRICS, NO_CONTEXT, WITH_CONTEXT
from passagemill.functions.binding import materialize_column
from passagemill.functions.text import or_empty
from passagemill.functions.verdicts import (
    answer_failed,
    compare_verdicts,
    overall_score,
    verdict_failed,
    parse_verdict_scores,
)


def get_latest_answers(judged: DataFrame, *cols: Column | str) -> DataFrame:
    """Return ``cols`` from the row with the highest ``answer_id`` per ``ask_id`` and ``arm``."""
    selected = judged.select(
        "ask_id", "arm", "answer_id", struct(*cols).alias("latest")
    )
    latest = selected.groupBy("ask_id", "arm").agg(
        max_by("latest", "answer_id").alias("latest")
    )
    return latest.select("ask_id", "arm", "latest.*")


def pivot_latest_by_arm(judged: DataFrame, value: Column) -> DataFrame:
    """Pivot to one row per ``ask_id`` with each arm's latest ``value``, or null if missing."""
    selected = judged.select("ask_id", "arm", "answer_id", value.alias("value"))
    answer_id_by_arm = {arm: when(col("arm") == arm, col("answer_id")) for arm in ARMS}
    latest_values = (max_by("value", answer_id_by_arm[arm]).alias(arm) for arm in ARMS)
    return selected.groupBy("ask_id").agg(*latest_values)


def parse_scores(verdicts: DataFrame) -> DataFrame:
    """Explode ``evaluation`` into one row per ``metric``, with ``metric_pos`` and ``score``."""
    scores = posexplode(parse_verdict_scores("evaluation")).alias(
        "metric_pos", "metric", "score"
    )
    parsed = verdicts.select("*", scores).drop("evaluation")
    return parsed.withColumn("metric_pos", col("metric_pos") + 1)


def collect_scores(judged: DataFrame) -> DataFrame:
    """Return one row per answer and metric, deduplicating redelivered answers."""
    scores = parse_scores(judged.select("answer_id", "ask_id", "arm", "evaluation"))
    return scores.select(
        "answer_id", "metric", "ask_id", "arm", "metric_pos", "score"
    ).distinct()


def compare_scores(judged: DataFrame) -> DataFrame:
    """Compare both arms' latest verdicts per ask and metric using ``compare_verdicts``."""
    verdicts = pivot_latest_by_arm(judged, parse_verdict_scores("evaluation"))
    comparisons = posexplode(compare_verdicts(col(NO_CONTEXT), col(WITH_CONTEXT)))
    return verdicts.select("ask_id", comparisons.alias("place", "bar")).select(
        "ask_id",
        "bar.metric",
        (col("place") + 1).alias("metric_pos"),
        *(f"bar.{arm}" for arm in ARMS),
    )


def get_latest_scores(judged: DataFrame, *cols: str) -> DataFrame:
    """Return ``metric``, ``score`` and any extra ``cols`` of the latest verdict per ask and arm."""
    latest = get_latest_answers(
        judged, *cols, parse_verdict_scores("evaluation").alias("scores")
    )
    return latest.select(
        "ask_id", "arm", *cols, explode("scores").alias("metric", "score")
    )


def summarize_scores(
    scores: DataFrame, group_cols: Sequence[str] = ("metric",)
) -> DataFrame:
    """Compute each arm's score count and mean per group, and the ``lift`` from context."""
    score_by_arm = {arm: when(col("arm") == arm, col("score")) for arm in ARMS}
    return (
        scores.where(col("arm").isin(*ARMS))
        .groupBy(*group_cols)
        .agg(
            *(count(score_by_arm[arm]).alias(f"n_{arm}") for arm in ARMS),
            *(avg(score_by_arm[arm]).alias(f"mean_{arm}") for arm in ARMS),
        )
        .withColumn("lift", col(f"mean_{WITH_CONTEXT}") - col(f"mean_{NO_CONTEXT}"))
    )


def compute_paired_lifts(
    judged: DataFrame, skip_failed_answers: bool = False
) -> DataFrame:
    """Compute the ``lift`` from context per ask and ``metric`` scored in both latest verdicts."""
    scores = parse_verdict_scores("evaluation")
    if skip_failed_answers:
        scores = when(~answer_failed("answer"), scores)
    baseline = explode(NO_CONTEXT).alias("metric", "bare")
    lift = col(WITH_CONTEXT)[col("metric")] - col("bare")
    pairs = pivot_latest_by_arm(judged, scores).select("ask_id", WITH_CONTEXT, baseline)
    return pairs.select("ask_id", "metric", lift.alias("lift")).dropna()


def get_paired_overall_scores(judged: DataFrame) -> DataFrame:
    """Return each arm's latest Overall score as a column, for asks where both arms have one."""
    return pivot_latest_by_arm(judged, overall_score("evaluation")).dropna()


def compute_win_rates(judged: DataFrame) -> DataFrame:
    """Count with-context wins, ties and losses per metric, excluding asks with a failed answer."""
    lift = col("lift")
    return (
        compute_paired_lifts(judged, skip_failed_answers=True)
        .groupBy("metric")
        .agg(
            count("*").alias("n_pairs"),
            count_if(lift > 0).alias("wins"),
            count_if(lift == 0).alias("ties"),
            count_if(lift < 0).alias("losses"),
            (count_if(lift > 0) / count("*")).alias("win_rate"),
            avg(lift).alias("mean_lift"),
        )
    )


def audit_verdicts(judged: DataFrame) -> DataFrame:
    """Return verdicts that fail format validation, with their ``fault`` and ``missing`` metrics."""
    expected = lit(list(METRICS))
    scores = col("scores")
    failure_reason = (
        when(or_empty("evaluation") == "", "absent")
        .when(verdict_failed("evaluation"), "failed")
        .when(size(scores) == 0, "no_scores")
        .when(size("missing") > 0, "incomplete")
        .when(
            exists(expected, lambda metric: ~scores[metric].between(1, 5)),
            "out_of_range",
        )
        .when(size(scores) > len(METRICS), "extra_metric")
    )
    return (
        judged.withColumn(
            "scores", materialize_column(parse_verdict_scores("evaluation"))
        )
        .withColumn("missing", array_except(expected, map_keys(scores)))
        .select("answer_id", failure_reason.alias("fault"), "missing")
        .where(isnotnull("fault"))
        .distinct()
    )
