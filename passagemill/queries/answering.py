"""Queries that call answer generation and judge models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, regexp_extract

from passagemill.defaults import METRICS
from passagemill.functions.verdicts import overall_score, parse_verdict_scores
from passagemill.jobs import evaluation
from passagemill.jobs.calls import ModelConfig, save_answers, save_verdicts
from passagemill.jobs.configured import get_configured_encoder, configured_models
from passagemill.jobs.indexes import build_ann_index
from passagemill.jobs.loading import copy_points
from passagemill.jobs.maintenance import upsert_points
from passagemill.jobs.retriever import Retriever
from passagemill.models.chat import EchoModel
from passagemill.operators.cells import Cells
from passagemill.operators.hits import build_context, get_retrieved_passages
from passagemill.operators.inference import prepare_judge_inputs, expand_arms
from passagemill.plans.scratch import resolve_run_dir, new_scratch_path
from passagemill.plans.sizing import repartition_if_small
from passagemill.sources.cell_index import CellIndex
from passagemill.sources.tables import read_tables

_ECHO_MODELS = ModelConfig(EchoModel(), template="{context}\n\n{question}")


def ask_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return both answers, their verdicts, the comparison and citations per benchmark question."""
    questions, points = read_tables(spark, tables_dir, "questions", "points")
    return evaluation.ask(spark, questions, Retriever(points), configured_models(spark))


def evaluate_batch(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Answer and judge every benchmark question in both arms, and return the saved report."""
    questions, points = read_tables(spark, tables_dir, "questions", "points")
    models = configured_models(spark)
    report_path = f"{resolve_run_dir(spark, run_dir)}/report"
    return evaluation.evaluate_batch(
        spark, questions, Retriever(points), models, report_path
    )


def evaluate_corpus(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from raw papers to each question's two Overall scores."""
    papers, questions = read_tables(spark, tables_dir, "papers", "questions")
    run_dir = resolve_run_dir(spark, run_dir)
    encoder = get_configured_encoder(spark)
    models = configured_models(spark)
    return evaluation.evaluate_corpus(
        spark, repartition_if_small(papers), questions, run_dir, encoder, models
    )


def evaluate_through_index(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Evaluate the full question log, retrieving passages from a persisted cell index."""
    question_log, points, centroids = read_tables(
        spark, tables_dir, "question_log", "points", "index_cells"
    )
    index_path = new_scratch_path(spark, "index")
    report_path = f"{resolve_run_dir(spark, run_dir)}/report"
    build_ann_index(repartition_if_small(points), Cells(centroids), index_path)
    retriever = Retriever(points, index=CellIndex.open(spark, index_path))
    questions = repartition_if_small(question_log).withColumnRenamed(
        "ask_id", "question_id"
    )
    return evaluation.evaluate_batch(
        spark, questions, retriever, configured_models(spark), report_path
    )


def compare_evaluation_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which benchmark answers regress or improve after upserting the pending writes."""
    table_names = ("questions", "points", "point_writes")
    questions, points, writes = read_tables(spark, tables_dir, *table_names)
    before_path = new_scratch_path(spark, "report")
    after_path = new_scratch_path(spark, "report")
    collection = copy_points(points, new_scratch_path(spark, "collection"))
    evaluation.evaluate_batch(
        spark, questions, Retriever(collection), _ECHO_MODELS, before_path
    )
    upsert_points(collection, writes)
    evaluation.evaluate_batch(
        spark, questions, Retriever(collection), _ECHO_MODELS, after_path
    )
    return evaluation.compare_runs(spark, before_path, after_path)


def finish_evaluation(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Backfill answers and verdicts missing from the log without repeating successful calls."""
    judged_answers, question_log, passages = _load_attribution_inputs(spark, tables_dir)
    calls_dir = resolve_run_dir(spark, run_dir)
    return evaluation.resume_evaluation(
        question_log, judged_answers, passages, configured_models(spark), calls_dir
    )


def generate_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged question in both arms using a stub model that fails on long prompts."""
    return _answer_logged_questions(spark, tables_dir, _ECHO_MODELS)


def judge_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored answer against its question's context using the stub judge."""
    return _judge_stored_answers(spark, tables_dir, ModelConfig()).select(
        "answer_id",
        "evaluation",
        overall_score("evaluation").alias("overall"),
        isnotnull("error").alias("failed"),
    )


def generate_answers_hosted(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Answer every logged question in both arms via the configured, rate-limited endpoint.

    The ``model`` column records the model used, which is a stub if no endpoint is configured.
    """
    models = configured_models(spark)
    answers = _answer_logged_questions(spark, tables_dir, models, run_dir)
    return answers.withColumn("model", lit(models.answerer.name))


def judge_answers_hosted(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Return the configured judge's five scores and explanation for every stored answer.

    The ``model`` column records the judge used, which is a stub if no endpoint is configured.
    """
    models = configured_models(spark)
    verdicts = _judge_stored_answers(spark, tables_dir, models, run_dir)
    return verdicts.withColumn("scores", parse_verdict_scores("evaluation")).select(
        "answer_id",
        *(col("scores")[metric].alias(metric.lower()) for metric in METRICS),
        regexp_extract("evaluation", r"(?s)Explanation:\s*(.*)", 1).alias(
            "explanation"
        ),
        "error",
        lit(models.judge.name).alias("model"),
    )


def _answer_logged_questions(
    spark: SparkSession,
    tables_dir: str,
    models: ModelConfig,
    run_dir: str | None = None,
) -> DataFrame:
    table_names = ("question_log", "search_hits", "points")
    question_log, candidates, points = read_tables(spark, tables_dir, *table_names)
    contexts = build_context(
        question_log, get_retrieved_passages(candidates, points), "ask_id"
    )
    prompts = expand_arms(contexts, models.template).select("ask_id", "arm", "prompt")
    return save_answers(prompts, models, f"{resolve_run_dir(spark, run_dir)}/answers")


def _judge_stored_answers(
    spark: SparkSession,
    tables_dir: str,
    models: ModelConfig,
    run_dir: str | None = None,
) -> DataFrame:
    answers = prepare_judge_inputs(*_load_attribution_inputs(spark, tables_dir))
    path = f"{resolve_run_dir(spark, run_dir)}/verdicts"
    return save_verdicts(repartition_if_small(answers, for_model=True), models, path)


def _load_attribution_inputs(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, ...]:
    table_names = ("judged_answers", "question_log", "search_hits", "points")
    judged_answers, question_log, candidates, points = read_tables(
        spark, tables_dir, *table_names
    )
    return judged_answers, question_log, get_retrieved_passages(candidates, points)
