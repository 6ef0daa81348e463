"""Build nested per-question results, find pending model calls and analyze saved reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    flatten,
    get,
    inline,
    lit,
    map_keys,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from passagemill.defaults import ARMS, NO_CONTEXT, WITH_CONTEXT
from passagemill.functions.json_values import (
    array_elements,
    get_string_at_path,
    with_parsed_json,
)
from passagemill.functions.text import distinct_words, or_empty
from passagemill.functions.verdicts import (
    answer_failed,
    overall_score,
    verdict_failed,
    parse_verdict_scores,
)
from passagemill.operators.embedding import filter_valid_questions
from passagemill.operators.hits import drop_empty_hits, with_passages
from passagemill.operators.scores import (
    get_latest_answers,
    pivot_latest_by_arm,
    parse_scores,
    summarize_scores,
)
from passagemill.plans.skew import skew_join, with_lag


def assemble_results(verdicts: DataFrame, *group_cols: str) -> DataFrame:
    """Pivot one row per question and arm into one row per question, with a struct per arm.

    ``group_cols`` are the question key and any other columns shared by both arms.
    """
    result = struct("answer", "evaluation")
    arm_cols = (first(when(col("arm") == arm, result), True).alias(arm) for arm in ARMS)
    return verdicts.groupBy(*group_cols).agg(*arm_cols)


def assemble_logged_results(asks: DataFrame, judged: DataFrame) -> DataFrame:
    """Build a nested result per logged ask from each arm's latest row. Missing arms are null."""
    latest_by_arm = pivot_latest_by_arm(judged, struct("answer", "evaluation"))
    return asks.select("ask_id", "question").join(latest_by_arm, "ask_id", "left")


def list_required_answers(asks: DataFrame) -> DataFrame:
    """Return one row per non-blank ask and ``arm``."""
    return filter_valid_questions(asks).withColumn("arm", explode(lit(list(ARMS))))


def find_pending_calls(asks: DataFrame, judged: DataFrame) -> DataFrame:
    """Return unfinished (ask, arm) pairs with their ``reason`` and ``next_call``."""
    status = (
        when(answer_failed("answer"), "answer_failed")
        .when(or_empty("evaluation") == "", "no_verdict")
        .when(verdict_failed("evaluation"), "verdict_failed")
        .otherwise("finished")
    )
    latest = get_latest_answers(judged, "answer_id", status.alias("reason"))
    needs_answer = col("reason").isin("no_answer", "answer_failed")
    return (
        list_required_answers(asks.select("ask_id", "question"))
        .join(latest, ["ask_id", "arm"], "left")
        .fillna("no_answer", ["reason"])
        .where(col("reason") != "finished")
        .withColumn("next_call", when(needs_answer, "answer").otherwise("judge"))
        .select("ask_id", "arm", "reason", "next_call", "answer_id")
    )


def attribute_answers(judged: DataFrame, hits: DataFrame) -> DataFrame:
    """Measure each latest answer's word overlap with its ask's hits and find the best match."""
    answers = get_latest_answers(judged, "answer").where(~answer_failed("answer"))
    hit_texts = drop_empty_hits(hits).select("ask_id", "rank", "point_id", "chunk")
    arm_answers = collect_list(struct("arm", "answer"))
    answers_by_ask = answers.groupBy("ask_id").agg(arm_answers.alias("arms"))
    overlaps = transform("shared", size)
    max_overlap = coalesce(array_max(overlaps), lit(0))
    best_id = get(
        "passages.point_id", array_position(overlaps, max_overlap).cast("int") - 1
    )
    return (
        with_passages(answers_by_ask, hit_texts, "ask_id")
        .withColumn("known", transform("passages.chunk", distinct_words))
        .select("ask_id", "passages", "known", inline("arms"))
        .withColumn("words", distinct_words("answer"))
        .withColumn(
            "shared", transform("known", lambda vocab: array_intersect(vocab, "words"))
        )
        .select(
            "ask_id",
            "arm",
            size("words").alias("n_words"),
            size(array_distinct(flatten("shared"))).alias("n_supported"),
            when(max_overlap > 0, best_id).alias("best_point_id"),
            max_overlap.alias("n_best"),
        )
    )


def parse_reports(files: DataFrame) -> DataFrame:
    """Replace each file's ``body`` with parsed ``results``, or null if it is not one JSON array.

    Each result contains the ``question`` and one field per arm holding that arm's evaluation.
    Missing and non-string values become null.
    """

    def parse_result(value: Column) -> Column:
        verdicts = (
            get_string_at_path(value, f"$.{arm}.evaluation").alias(arm) for arm in ARMS
        )
        return struct(
            get_string_at_path(value, "$.question").alias("question"), *verdicts
        )

    parsed = with_parsed_json(files, "body", "results").drop("body")
    return parsed.withColumn(
        "results", transform(array_elements("results"), parse_result)
    )


def explode_results(reports: DataFrame) -> DataFrame:
    """Explode ``parse_reports`` output into one row per result, with a 1-based ``position``."""
    exploded = reports.select("report_id", "saved_at", posexplode("results"))
    return exploded.select(
        "report_id", "saved_at", (col("pos") + 1).alias("position"), "col.*"
    )


def compare_reports(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare the Overall scores and answers of two nested reports per question and arm.

    ``outcome`` is 'worse', 'same' or 'better', or 'unscored' if either run has no Overall score.
    """

    def unpivot(report: DataFrame, alias: str) -> DataFrame:
        unpivoted = report.unpivot(
            ["question_id", "question"], list(ARMS), "arm", "result"
        )
        overall = overall_score("result.evaluation").alias("overall")
        details = struct("question", "result.answer", overall)
        return unpivoted.select("question_id", "arm", details.alias(alias))

    before, after = col("before"), col("after")
    delta = after["overall"] - before["overall"]
    outcome = (
        when(delta < 0, "worse").when(delta == 0, "same").when(delta > 0, "better")
    )
    joined = unpivot(previous, "before").join(
        unpivot(current, "after"), ["question_id", "arm"], "full"
    )
    return joined.select(
        "question_id",
        "arm",
        coalesce(after["question"], before["question"], lit("")).alias("question"),
        before["overall"].alias("previous_overall"),
        after["overall"].alias("overall"),
        outcome.otherwise("unscored").alias("outcome"),
        (~after["answer"].eqNullSafe(before["answer"])).alias("answer_changed"),
    )


def scores_by_result(results: DataFrame) -> DataFrame:
    """Replace each arm's evaluation with its score, one row per result and scored ``metric``."""
    metrics = explode(array_union(map_keys(NO_CONTEXT), map_keys(WITH_CONTEXT)))
    return (
        results.withColumns({arm: parse_verdict_scores(arm) for arm in ARMS})
        .withColumn("metric", metrics)
        .withColumns({arm: col(arm)[col("metric")] for arm in ARMS})
    )


def question_scores(report: DataFrame) -> DataFrame:
    """Return both arms' scores per question and metric from nested results, for a bar chart."""
    verdicts = (col(f"{arm}.evaluation").alias(arm) for arm in ARMS)
    scores = scores_by_result(report.select("question_id", "question", *verdicts))
    return scores.select("question_id", "question", "metric", *ARMS)


def mean_scores(report: DataFrame) -> DataFrame:
    """Return each arm's mean score per metric from nested results, for a radar chart."""
    verdicts = report.unpivot([], list(ARMS), "arm", "outcome").select(
        "arm", "outcome.evaluation"
    )
    return summarize_scores(parse_scores(verdicts))


def summarize_reports(results: DataFrame) -> DataFrame:
    """Return both arms' scores per result and metric, joined with the report-level means.

    ``results`` is the output of ``explode_results`` or ``sources.reports.read_report_folders``.
    """
    scores = scores_by_result(results).select(
        "report_id", "position", "metric", "question", *ARMS
    )
    means = scores.groupBy("report_id", "metric")
    means = means.agg(*(avg(arm).alias(f"{arm}_mean") for arm in ARMS))
    return skew_join(scores, means, "report_id", "metric")


def find_regressions(results: DataFrame) -> DataFrame:
    """Find questions whose with-context Overall score dropped since their previous report.

    Takes the same ``results`` as ``summarize_reports``. Benchmark questions appear in every
    report, so long histories are split across tasks to avoid skew.
    """
    history = (
        results.groupBy("question", "saved_at", "report_id")
        .agg(avg(overall_score(WITH_CONTEXT)).alias("overall"))
        .dropna(subset=["question", "overall"])
    )
    order_by = ["saved_at", "report_id"]
    lagged = with_lag(
        history, "question", order_by, ["report_id", "overall"], "previous"
    )
    return lagged.where(col("overall") < col("previous.overall")).select(
        "question",
        "report_id",
        "overall",
        col("previous.report_id").alias("previous_report_id"),
        col("previous.overall").alias("previous_overall"),
    )
