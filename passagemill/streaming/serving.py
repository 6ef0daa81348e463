"""Streaming search: match incoming questions to points, and incoming points to standing questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from passagemill.defaults import DIMENSION, INTERACTIVE_CONTEXT_CHARS, TOP_K
from passagemill.functions.prompts import build_rag_prompt
from passagemill.jobs.calls import ModelConfig, save_answers
from passagemill.jobs.retriever import Retriever
from passagemill.operators.embedding import filter_valid_questions
from passagemill.operators.hits import rank_hits, with_context
from passagemill.operators.retrieval import knn_join
from passagemill.sources.keyed_table import KeyedTable
from passagemill.streaming.runner import StreamRun


def open_answers_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``answer_questions_stream``."""
    schema = "ask_id bigint, point_ids array<string>, context string, answer string"
    return KeyedTable(spark, path, schema, ["ask_id"])


def answer_questions_stream(
    requests_df: DataFrame,
    retriever: Retriever,
    model_config: ModelConfig,
    answers: KeyedTable,
    run: StreamRun,
    max_chars: int = INTERACTIVE_CONTEXT_CHARS,
) -> StreamingQuery:
    """Answer each incoming non-blank question once, using its retrieved context.

    Each batch checkpoints its model calls in the run directory, so a replay skips completed calls.
    """

    def process_batch(batch_df: DataFrame) -> None:
        min_id, max_id = batch_df.agg(F.min("ask_id"), F.max("ask_id")).first()
        if min_id is None:
            return
        # Filter by id range so Parquet predicate pushdown can skip files from earlier batches.
        answered_df = answers.read().where(col("ask_id").between(min_id, max_id))
        unanswered_df = batch_df.join(answered_df, "ask_id", "anti")
        retrieved_df = retriever.retrieve(unanswered_df, "ask_id", fields=["chunk"])
        prompts_df = with_context(retrieved_df, max_chars).select(
            "ask_id",
            col("passages.point_id").alias("point_ids"),
            "context",
            build_rag_prompt("context", "question", model_config.template).alias(
                "prompt"
            ),
        )
        answers.append(
            save_answers(
                prompts_df, model_config, f"{run.folder}/calls/asks_{min_id}_{max_id}"
            )
        )

    return run.for_each_batch(filter_valid_questions(requests_df), process_batch)


def open_top_passages_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``standing_questions_stream``."""
    schema = "question_id bigint, rank int, point_id string, score double, id string"
    return KeyedTable(spark, path, schema, ["question_id", "rank"])


def standing_questions_stream(
    points_df: DataFrame,
    questions_df: DataFrame,
    top_passages: KeyedTable,
    run: StreamRun,
    k: int = TOP_K,
    dim: int = DIMENSION,
) -> StreamingQuery:
    """Incrementally maintain each question's ``k`` nearest points, scoring each point only once."""

    def process_batch(batch_df: DataFrame) -> None:
        hits_df = knn_join(questions_df, batch_df, k, fields=["id"], dim=dim)
        top_passages.overwrite(
            rank_hits(
                top_passages.read().unionByName(hits_df).drop("rank").distinct(), k
            )
        )

    return run.for_each_batch(points_df, process_batch)
