"""Jobs that retrieve passages, generate answers with and without context, and judge both."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, isnull, size

from passagemill.defaults import (
    ARMS,
    BATCH_CONTEXT_CHARS,
    CATEGORY,
    INTERACTIVE_CONTEXT_CHARS,
)
from passagemill.functions.binding import let
from passagemill.functions.verdicts import (
    compare_verdicts,
    overall_score,
    parse_verdict_scores,
)
from passagemill.jobs.calls import ModelConfig, save_answers, save_verdicts
from passagemill.jobs.loading import index_corpus
from passagemill.jobs.retriever import Retriever
from passagemill.models.encoders import Encoder
from passagemill.operators.embedding import filter_valid_questions
from passagemill.operators.hits import build_context, with_context, with_references
from passagemill.operators.inference import expand_arms, with_prompt
from passagemill.operators.results import (
    assemble_results,
    compare_reports,
    explode_results,
    mean_scores,
    find_pending_calls,
    parse_reports,
    summarize_reports,
)
from passagemill.operators.scores import get_latest_answers
from passagemill.plans.counting import fingerprint
from passagemill.plans.scratch import materialize, new_scratch_path
from passagemill.plans.sizing import repartition_if_small
from passagemill.sources import files
from passagemill.sources.collection import create_collection
from passagemill.sources.jsonl import read_lines, write_jsonl
from passagemill.sources.reports import load_questions, read_report, write_report
from passagemill.sources.tables import write_table

log = logging.getLogger(__name__)

Questions = DataFrame | str | Sequence[str]


def ask(
    spark: SparkSession,
    questions: Questions,
    retriever: Retriever,
    models: ModelConfig,
    max_chars: int = INTERACTIVE_CONTEXT_CHARS,
) -> DataFrame:
    """Return both answers, their verdicts, a score comparison and citations for each question.

    Blank questions are rejected before any search or model call.
    """
    if isinstance(questions, str) and not questions.strip():
        raise ValueError("The question is blank")
    retrieved = retriever.retrieve(
        filter_valid_questions(load_questions(spark, questions))
    )
    contexts = with_references(with_context(retrieved, max_chars))
    inputs = contexts.select("question_id", "question", "context", "citations")
    results = _answer_and_judge(
        materialize(inputs), models, new_scratch_path(spark, "ask")
    )
    baseline_scores, rag_scores = (
        parse_verdict_scores(f"{arm}.evaluation") for arm in ARMS
    )
    comparison = let(
        rag_scores, lambda scores: compare_verdicts(baseline_scores, scores)
    )
    return results.withColumn("comparison", comparison)


def evaluate_batch(
    spark: SparkSession,
    questions: Questions,
    retriever: Retriever,
    models: ModelConfig,
    report_path: str,
    max_chars: int = BATCH_CONTEXT_CHARS,
    calls_dir: str | None = None,
) -> DataFrame:
    """Evaluate every question, including blanks and duplicates, and overwrite the report.

    Answers and verdicts are cached in ``calls_dir``, by default next to the report. A rerun with
    the same directory makes only the missing calls; use a new directory to sample fresh answers.
    """
    questions_df = load_questions(spark, questions).fillna("", ["question"])
    retrieved = retriever.retrieve(questions_df, fields=["chunk"])
    contexts = with_context(retrieved, max_chars).select(
        "question_id", "question", "context"
    )
    calls_dir = calls_dir or f"{report_path.rstrip('/')}.calls"
    return write_report(
        _answer_and_judge(materialize(contexts), models, calls_dir), report_path
    )


def compare_runs(
    spark: SparkSession, earlier_report: str, later_report: str
) -> DataFrame:
    """Run ``compare_reports`` on two saved report directories, without searches or model calls."""
    return compare_reports(
        read_report(spark, earlier_report), read_report(spark, later_report)
    )


def evaluate_corpus(
    spark: SparkSession,
    papers: DataFrame | str,
    questions: Questions,
    run_dir: str,
    encoder: Encoder,
    models: ModelConfig,
    category: str = CATEGORY,
) -> DataFrame:
    """Index papers, evaluate questions, and return hit statistics and overall scores per question.

    Writes ``collection``, ``report`` and ``mean_scores`` under ``run_dir``. A rerun with the same
    directory skips stages that already completed on the same input. If the questions change,
    retrieval runs again. Changed papers raise an error, because the collection would also retain
    the old ones.
    """
    collection = create_collection(
        spark, f"{run_dir}/collection", encoder.dim, encoder.name
    )
    retriever = Retriever(collection, encoder)
    questions_df = (
        load_questions(spark, questions).select("question_id", "question").fillna("")
    )
    records = read_lines(spark, papers) if isinstance(papers, str) else papers
    _require_same_corpus(spark, run_dir, f"{category} {fingerprint(records)}")
    contexts_stage = f"contexts-{fingerprint(questions_df)}"

    def index_papers() -> None:
        index_corpus(spark, papers, collection.path, encoder, category)

    def retrieve_contexts() -> None:
        retrieved = retriever.retrieve(
            questions_df, fields=["chunk"], ties=["chunk", "point_id"]
        )
        hit_stats = {
            "n_hits": size("passages"),
            "top_score": array_max("passages.score"),
        }
        contexts = with_context(retrieved.withColumns(hit_stats)).drop("passages")
        write_table(contexts, f"{run_dir}/{contexts_stage}")

    _run_stage_once(spark, run_dir, "index", index_papers)
    _run_stage_once(spark, run_dir, contexts_stage, retrieve_contexts)
    results = _answer_and_judge(
        spark.read.parquet(f"{run_dir}/{contexts_stage}"), models, run_dir
    )
    report = write_report(results, f"{run_dir}/report")
    write_table(mean_scores(report), f"{run_dir}/mean_scores")
    score_cols = (
        overall_score(f"{arm}.evaluation").alias(f"{arm}_overall") for arm in ARMS
    )
    return report.select("question_id", "n_hits", "top_score", "context", *score_cols)


def resume_evaluation(
    asks: DataFrame,
    answer_log: DataFrame,
    hits: DataFrame,
    models: ModelConfig,
    calls_dir: str,
) -> DataFrame:
    """Make the model calls still pending in a log of judged answers and return the completed rows.

    A stored answer that is missing only its verdict is judged without being regenerated.
    """
    keys = ["ask_id", "arm"]
    pending = find_pending_calls(asks, answer_log).join(
        get_latest_answers(answer_log, "answer"), keys, "left"
    )
    contexts = build_context(asks, hits, "ask_id").select(
        "ask_id", "question", "context"
    )
    call_inputs = materialize(pending.join(contexts, "ask_id"))

    needs_answer = col("next_call") == "answer"
    prompts = with_prompt(
        call_inputs.where(needs_answer).drop("answer"), models.template
    )
    answers = save_answers(prompts, models, f"{calls_dir}/answers").drop("error")
    to_judge = answers.unionByName(call_inputs.where(~needs_answer))
    verdicts = save_verdicts(to_judge, models, f"{calls_dir}/verdicts")
    return verdicts.select(*keys, "reason", "answer", "evaluation")


def summarize_report_files(report_files: DataFrame, unreadable_path: str) -> DataFrame:
    """Return chart metrics for all readable reports and list the rest at ``unreadable_path``."""
    reports = materialize(parse_reports(report_files))
    unreadable = reports.where(isnull("results")).drop("results")
    if count := write_jsonl(unreadable, unreadable_path, replace=True):
        log.warning("%d unreadable reports are listed in %s", count, unreadable_path)
    return summarize_reports(explode_results(reports))


def _answer_and_judge(
    contexts: DataFrame, models: ModelConfig, calls_dir: str
) -> DataFrame:
    """Generate and judge an answer for each question and arm.

    ``contexts`` must already be materialized. It is joined back at the end, so neither the saved
    calls nor their aggregation carry a copy of it.
    """
    prompts = expand_arms(contexts, models.template).select(
        "question_id", "arm", "prompt"
    )
    answers = save_answers(prompts, models, f"{calls_dir}/answers")
    to_judge = answers.join(
        contexts.select("question_id", "question", "context"), "question_id"
    )
    verdicts = save_verdicts(
        repartition_if_small(to_judge, for_model=True), models, f"{calls_dir}/verdicts"
    )
    return contexts.join(assemble_results(verdicts, "question_id"), "question_id")


def _require_same_corpus(spark: SparkSession, run_dir: str, corpus: str) -> None:
    path = f"{run_dir}/_corpus"
    if not files.exists(spark, path):
        files.write_small_text(spark, path, corpus)
    elif files.read_small_text(spark, path) != corpus:
        raise ValueError(f"{run_dir} was started on other papers or another category")


def _run_stage_once(
    spark: SparkSession, run_dir: str, stage: str, run: Callable[[], object]
) -> None:
    marker_path = f"{run_dir}/_finished/{stage}"
    if not files.exists(spark, marker_path):
        run()
        files.create_marker(spark, marker_path)
