"""Queries over judged answers and saved reports."""

from pyspark.sql import DataFrame, SparkSession

from passagemill.jobs.evaluation import summarize_report_files
from passagemill.operators import results, scores, statistics
from passagemill.operators.cells import Cells
from passagemill.operators.hits import get_retrieved_passages
from passagemill.plans.scratch import new_scratch_path
from passagemill.plans.sizing import repartition_if_small
from passagemill.sources.reports import write_report
from passagemill.sources.tables import read_table, read_tables, write_table


def parse_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the metric scores from each free-text verdict."""
    return scores.collect_scores(_read_judged_answers(spark, tables_dir))


def compare_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare both arms' scores per request and metric, for the comparison chart."""
    return scores.compare_scores(_read_judged_answers(spark, tables_dir))


def audit_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find malformed verdicts that would produce missing or incorrect scores."""
    return scores.audit_verdicts(_read_judged_answers(spark, tables_dir))


def score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute both arms' mean scores per answer model and metric, for a radar chart."""
    latest_scores = scores.get_latest_scores(
        _read_judged_answers(spark, tables_dir), "answer_model"
    )
    return scores.summarize_scores(latest_scores, ["answer_model", "metric"])


def arm_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute how often the with-context arm wins, ties or loses against no context, per metric."""
    return scores.compute_win_rates(_read_judged_answers(spark, tables_dir))


def assemble_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return a report with one nested result per logged request."""
    requests, judged_answers = read_tables(
        spark, tables_dir, "question_log", "judged_answers"
    )
    nested_results = results.assemble_logged_results(requests, judged_answers)
    return write_report(nested_results, new_scratch_path(spark, "report"), "ask_id")


def resume_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the model calls still pending after an interruption or outage."""
    requests, judged_answers = read_tables(
        spark, tables_dir, "question_log", "judged_answers"
    )
    return write_table(
        results.find_pending_calls(requests, judged_answers),
        new_scratch_path(spark, "owed-calls"),
    )


def attribute_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute each answer to the retrieved passage with the highest word overlap."""
    passages = get_retrieved_passages(
        *read_tables(spark, tables_dir, "search_hits", "points")
    )
    return results.attribute_answers(_read_judged_answers(spark, tables_dir), passages)


def summarize_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the data for each saved report's per-question and per-metric charts."""
    report_files = repartition_if_small(read_table(spark, tables_dir, "report_files"))
    return summarize_report_files(
        report_files, new_scratch_path(spark, "unreadable-reports")
    )


def report_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find questions whose with-context answer scored lower than in the previous evaluation."""
    report_files = repartition_if_small(read_table(spark, tables_dir, "report_files"))
    return results.find_regressions(
        results.explode_results(results.parse_reports(report_files))
    )


def repeated_question_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the variability of the Overall score across repeats of the same question."""
    requests, judged_answers = read_tables(
        spark, tables_dir, "question_log", "judged_answers"
    )
    return statistics.repeated_question_spread(requests, judged_answers)


def lift_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute lift per question cluster to show where context helps and where the corpus has gaps."""
    requests, centroids = read_tables(spark, tables_dir, "question_log", "index_cells")
    return statistics.lift_by_topic(
        requests, _read_judged_answers(spark, tables_dir), Cells(centroids)
    )


def bootstrap_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each metric's mean lift from context."""
    return statistics.bootstrap_lift(_read_judged_answers(spark, tables_dir))


def fit_judge_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the weights of the four criteria in the judge's Overall score."""
    return statistics.fit_judge_weights(_read_judged_answers(spark, tables_dir))


def calibrate_context_benefit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a curve mapping a request's top retrieval score to its with-context win probability."""
    candidates = read_table(spark, tables_dir, "search_hits")
    curve = statistics.calibrate_context_benefit(
        candidates, _read_judged_answers(spark, tables_dir)
    )
    return write_table(curve, new_scratch_path(spark, "benefit-curve"))


def _read_judged_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "judged_answers")
