"""Queries that validate the encoder, questions and judge used in the evaluation."""

from pyspark.sql import DataFrame, SparkSession

from passagemill.jobs.calls import save_verdicts
from passagemill.jobs.configured import get_configured_encoder, configured_models
from passagemill.operators import validation
from passagemill.operators.hits import get_retrieved_passages
from passagemill.operators.inference import prepare_judge_inputs
from passagemill.operators.scores import collect_scores, parse_scores
from passagemill.operators.topics import distinct_texts, fit_topic_encoder
from passagemill.plans.scratch import resolve_run_dir
from passagemill.plans.sizing import repartition_if_small
from passagemill.sources.tables import read_table, read_tables


def compare_encoders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the configured encoder with a fitted topic encoder on matching passages to their titles."""
    chunks = read_table(spark, tables_dir, "chunks")
    topic_encoder = fit_topic_encoder(repartition_if_small(distinct_texts(chunks)))
    return validation.compare_encoders(
        chunks, [get_configured_encoder(spark), topic_encoder]
    )


def select_evaluation_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select a representative logged question per topic and measure coverage by the standing questions."""
    requests, standing_questions = read_tables(
        spark, tables_dir, "question_log", "questions"
    )
    return validation.select_evaluation_questions(
        repartition_if_small(requests), standing_questions
    )


def judge_agreement(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Measure the configured judge's agreement with stored verdicts before it replaces the previous judge."""
    table_names = ("judged_answers", "question_log", "search_hits", "points")
    judged_answers, requests, candidates, points = read_tables(
        spark, tables_dir, *table_names
    )
    judge_inputs = prepare_judge_inputs(
        judged_answers, requests, get_retrieved_passages(candidates, points)
    )
    models = configured_models(spark)
    path = f"{resolve_run_dir(spark, run_dir)}/verdicts"
    new_verdicts = save_verdicts(
        repartition_if_small(judge_inputs, for_model=True), models, path
    )
    return validation.judge_agreement(
        collect_scores(judged_answers), parse_scores(new_verdicts)
    )


def length_adjusted_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each metric's lift from context, controlling for answer length."""
    return validation.length_adjusted_lift(
        read_table(spark, tables_dir, "judged_answers")
    )
