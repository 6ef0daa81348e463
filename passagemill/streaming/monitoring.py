"""Streaming monitors for judged answers: winners, daily scores, failure bursts and unanswered requests."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    make_dt_interval,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from passagemill.defaults import ARMS, NO_CONTEXT, WITH_CONTEXT
from passagemill.functions.verdicts import (
    answer_failed,
    overall_score,
    verdict_failed,
    parse_verdict_scores,
)
from passagemill.operators.results import list_required_answers
from passagemill.operators.scores import pivot_latest_by_arm
from passagemill.plans.scratch import materialize
from passagemill.plans.skew import skew_join
from passagemill.sources.keyed_table import KeyedTable
from passagemill.streaming.runner import StreamRun

_SECONDS_PER_DAY = 86_400
_MICROS_PER_MINUTE = 60_000_000
_REQUEST_ARM_KEYS = ["ask_id", "arm"]
_MODEL_STAGE_KEYS = ["answer_model", "stage"]
_BURST_SCHEMA = "answer_model string, stage string, first_at timestamp, last_at timestamp, n_failures bigint"


def pairs_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``pair_verdicts_stream``."""
    schema = (
        "ask_id bigint, no_context_id bigint, with_context_id bigint, "
        "no_context int, with_context int, winner string"
    )
    return KeyedTable(spark, path, schema, ["ask_id"])


def pair_verdicts_stream(
    judged: DataFrame, pairs: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each request's latest Overall score per arm and the winner, once both arms arrive."""
    verdict = struct("answer_id", overall_score("evaluation").alias("overall"))
    no_context_score = col(NO_CONTEXT)
    with_context_score = col(WITH_CONTEXT)
    winner = (
        when(no_context_score > with_context_score, NO_CONTEXT)
        .when(no_context_score < with_context_score, WITH_CONTEXT)
        .when(no_context_score == with_context_score, "tie")
        .otherwise("undecided")
    )
    paired_df = (
        pivot_latest_by_arm(judged, verdict)
        .dropna()
        .select(
            "ask_id",
            *(col(f"{arm}.answer_id").alias(f"{arm}_id") for arm in ARMS),
            *(col(f"{arm}.overall").alias(arm) for arm in ARMS),
        )
        .withColumn("winner", winner)
    )
    return run.for_each_batch(paired_df, pairs.merge, "update")


def daily_scores_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``daily_scores_stream``."""
    schema = "day date, arm string, metric string, n_scores bigint, mean_score double"
    return KeyedTable(spark, path, schema, ["day", "arm", "metric"])


def daily_scores_stream(
    judged: DataFrame, daily: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain the mean score per UTC day, arm and metric over deduplicated answers."""
    day = date_from_unix_date(
        floor(unix_seconds("judged_at") / _SECONDS_PER_DAY).cast("int")
    )
    scores = parse_verdict_scores("evaluation").alias("scores")
    verdicts_df = judged.select("answer_id", "judged_at", "arm", scores)
    daily_stats_df = (
        run.drop_repeats(verdicts_df, ["answer_id"], "judged_at")
        .select(day.alias("day"), "arm", explode("scores").alias("metric", "score"))
        .groupBy("day", "arm", "metric")
        .agg(count("*").alias("n_scores"), avg("score").alias("mean_score"))
    )
    return run.for_each_batch(daily_stats_df, daily.merge, "update")


def bursts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``failure_bursts_stream``."""
    return KeyedTable(spark, path, _BURST_SCHEMA, [*_MODEL_STAGE_KEYS, "first_at"])


def failure_bursts_stream(
    judged: DataFrame, bursts: KeyedTable, run: StreamRun, gap_minutes: int = 30
) -> StreamingQuery:
    """Sessionize failed calls per model and stage into bursts with no gap above ``gap_minutes``.

    There are only a few models, so a session window would send all of a model's failures to one
    task. Instead they are pre-aggregated into tumbling windows (slots) of ``gap_minutes``, whose
    failures always belong to the same burst. Slots are stored in the run directory. Each batch
    re-sessionizes only the slots of neighbouring bursts and writes only the bursts that changed.
    """
    gap = make_dt_interval(mins=lit(gap_minutes))
    schema = f"{_BURST_SCHEMA}, slot timestamp"
    key_cols = [*_MODEL_STAGE_KEYS, "slot"]
    slots_table = KeyedTable(
        judged.sparkSession, f"{run.folder}/slots", schema, key_cols
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        if batch_df.isEmpty():
            return
        slots_table.merge(batch_df)
        start_time, end_time = _get_time_bounds(batch_df)
        is_within_gap = (col("last_at") >= start_time - gap) & (
            col("first_at") <= end_time + gap
        )
        existing_df = materialize(bursts.read().where(is_within_gap))
        time_ranges = existing_df.union(batch_df.select(existing_df.columns)).groupBy(
            *_MODEL_STAGE_KEYS
        )
        time_ranges = time_ranges.agg(
            F.min("first_at").alias("since"), F.max("last_at").alias("until")
        )
        affected_df = slots_table.read().join(time_ranges, _MODEL_STAGE_KEYS)
        affected_df = affected_df.where("first_at between since and until")
        updated_df = materialize(
            _sessionize_slots(affected_df, gap_minutes).select(existing_df.columns)
        )
        bursts.merge(
            updated_df.exceptAll(existing_df),
            deleted=existing_df.join(updated_df, bursts.key, "anti"),
        )

    answer_stage = when(answer_failed("answer"), "answer")
    judge_stage = when(verdict_failed("evaluation"), "judge")
    stage = explode(array_compact(array(answer_stage, judge_stage))).alias("stage")
    failures_df = judged.select("answer_id", "answer_model", "judged_at", stage)
    slots_df = (
        run.drop_repeats(failures_df, ["answer_id", "stage"], "judged_at")
        .groupBy("answer_model", "stage", window("judged_at", f"{gap_minutes} minutes"))
        .agg(
            F.min("judged_at").alias("first_at"),
            F.max("judged_at").alias("last_at"),
            count("*").alias("n_failures"),
        )
    )
    return run.for_each_batch(
        slots_df.withColumn("slot", col("window.start")), process_batch, "update"
    )


def open_unanswered_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``unanswered_questions_stream``."""
    return KeyedTable(
        spark, path, "ask_id bigint, arm string, asked_at timestamp", _REQUEST_ARM_KEYS
    )


def unanswered_questions_stream(
    requests_df: DataFrame,
    judged: DataFrame,
    unanswered: KeyedTable,
    run: StreamRun,
    timeout_minutes: int = 10,
) -> StreamingQuery:
    """Track (request, arm) pairs with no successful answer within ``timeout_minutes``.

    A request is flagged on arrival and cleared by an on-time answer. An answer may arrive before
    its request, so all successful answer timestamps are stored in a table in the run directory.
    """
    timeout_micros = timeout_minutes * _MICROS_PER_MINUTE
    schema = "ask_id bigint, arm string, answered bigint"
    key_cols = [*_REQUEST_ARM_KEYS, "answered"]
    answer_history = KeyedTable(
        requests_df.sparkSession, f"{run.folder}/answers", schema, key_cols
    )

    def get_on_time_keys(pending_df: DataFrame, answers_df: DataFrame) -> DataFrame:
        latency = col("answered") - unix_micros("asked_at")
        matched_df = skew_join(answers_df, pending_df, *_REQUEST_ARM_KEYS, how="inner")
        return (
            matched_df.where(latency.between(0, timeout_micros))
            .select(*_REQUEST_ARM_KEYS)
            .distinct()
        )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.distinct())
        new_requests_df = batch_df.where(isnull("answered")).drop("answered")
        new_answers_df = batch_df.where(isnotnull("answered")).drop("asked_at")
        event_time = coalesce("answered", unix_micros("asked_at"))
        start_time, end_time = batch_df.agg(
            F.min(event_time), F.max(event_time) + timeout_micros
        ).first()
        if start_time is None:
            return
        # Filter by time range so Parquet predicate pushdown can skip files from old batches.
        prior_answers_df = answer_history.read().where(
            col("answered").between(start_time, end_time)
        )
        on_time_df = get_on_time_keys(
            new_requests_df, prior_answers_df.unionByName(new_answers_df)
        )
        cleared_df = get_on_time_keys(unanswered.read(), new_answers_df)
        unanswered.merge(
            new_requests_df.join(on_time_df, _REQUEST_ARM_KEYS, "anti"), cleared_df
        )
        answer_history.append(
            new_answers_df.join(prior_answers_df, answer_history.key, "anti")
        )

    required_df = list_required_answers(requests_df).select(
        *_REQUEST_ARM_KEYS, "asked_at"
    )
    successful_df = judged.where(~answer_failed("answer"))
    answered_df = successful_df.select(
        *_REQUEST_ARM_KEYS, unix_micros("judged_at").alias("answered")
    )
    return run.for_each_batch(
        required_df.unionByName(answered_df, allowMissingColumns=True), process_batch
    )


def _get_time_bounds(slots_df: DataFrame) -> list[Column]:
    bounds = slots_df.agg(
        unix_micros(F.min("first_at")), unix_micros(F.max("last_at"))
    ).first()
    return [timestamp_micros(lit(micros)) for micros in bounds]


def _sessionize_slots(slots_df: DataFrame, gap_minutes: int) -> DataFrame:
    window_spec = Window.partitionBy("answer_model", "stage").orderBy("first_at")
    gap = unix_micros("first_at") - unix_micros(lag("last_at").over(window_spec))
    return (
        slots_df.withColumn("opens", gap > gap_minutes * _MICROS_PER_MINUTE)
        .withColumn("burst", count_if("opens").over(window_spec))
        .groupBy("answer_model", "stage", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_failures").alias("n_failures"),
        )
    )
