"""Streaming jobs that use a table's directory as a file source.

Each job processes the files and returns its output table, stored under ``table`` in the run
directory. Pass the ``run`` of an earlier call to resume from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from passagemill import schemas
from passagemill.jobs.configured import get_configured_encoder, configured_models
from passagemill.jobs.retriever import Retriever
from passagemill.plans.scratch import new_scratch_path
from passagemill.plans.sizing import repartition_if_small
from passagemill.sources.collection import create_collection
from passagemill.sources.tables import read_table, stream_table
from passagemill.streaming import ingest, monitoring, serving
from passagemill.streaming.runner import StreamRun


def stream_chunk_dump(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Chunk incoming dump lines in the default category and append the passages to the output."""
    run, output_path = _resolve_run_and_output(spark, run)
    lines = stream_table(spark, tables_dir, "dump_lines")
    ingest.chunk_dump_stream(lines, output_path, run).awaitTermination()
    chunks = spark.read.schema(
        f"line_no bigint, {schemas.NUMBERED_CHUNK_SCHEMA}"
    ).parquet(output_path)
    return chunks.select("line_no", "chunk_idx", *schemas.PAYLOAD_FIELDS)


def stream_index_papers(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Index the passages of each paper's latest revision into a collection."""
    run, output_path = _resolve_run_and_output(spark, run)
    papers = stream_table(spark, tables_dir, "papers")
    encoder = get_configured_encoder(spark)
    collection = create_collection(spark, output_path, encoder.dim, encoder.name)
    ingest.index_papers_stream(papers, collection, encoder, run).awaitTermination()
    points = collection.points().select("chunk_idx", "payload.*")
    return points.select("id", "chunk_idx", "title", "year", "chunk")


def stream_upsert_points(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Upsert a stream of possibly late or duplicate writes into a stored copy of the collection."""
    run, output_path = _resolve_run_and_output(spark, run)
    collection = create_collection(spark, output_path)
    if not collection.table.exists():
        collection.restore(
            repartition_if_small(read_table(spark, tables_dir, "points"))
        )
    writes = stream_table(spark, tables_dir, "point_writes")
    ingest.upsert_points_stream(writes, collection, run).awaitTermination()
    return collection.points().select("point_id", "vector", "payload.*", "write_id")


def stream_answer_questions(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Generate one answer per incoming question using retrieved context."""
    run, output_path = _resolve_run_and_output(spark, run)
    requests = stream_table(spark, tables_dir, "question_log")
    retriever = Retriever(repartition_if_small(read_table(spark, tables_dir, "points")))
    models = configured_models(spark)
    answers_table = serving.open_answers_table(spark, output_path)
    serving.answer_questions_stream(
        requests, retriever, models, answers_table, run
    ).awaitTermination()
    return answers_table.read()


def stream_standing_questions(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Maintain each standing question's top passages over the points ingested so far."""
    run, output_path = _resolve_run_and_output(spark, run)
    points = stream_table(spark, tables_dir, "points")
    questions = read_table(spark, tables_dir, "questions")
    top_passages_table = serving.open_top_passages_table(spark, output_path)
    serving.standing_questions_stream(
        points, questions, top_passages_table, run
    ).awaitTermination()
    return top_passages_table.read()


def stream_pair_verdicts(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Pair verdicts that arrive separately for each arm and track the winning arm per request."""
    run, output_path = _resolve_run_and_output(spark, run)
    judged_answers = stream_table(spark, tables_dir, "judged_answers")
    pairs_table = monitoring.pairs_table(spark, output_path)
    monitoring.pair_verdicts_stream(judged_answers, pairs_table, run).awaitTermination()
    return pairs_table.read()


def stream_daily_scores(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Compute the daily mean score per arm and metric."""
    run, output_path = _resolve_run_and_output(spark, run)
    judged_answers = stream_table(spark, tables_dir, "judged_answers")
    daily_scores_table = monitoring.daily_scores_table(spark, output_path)
    monitoring.daily_scores_stream(
        judged_answers, daily_scores_table, run
    ).awaitTermination()
    return daily_scores_table.read()


def stream_failure_bursts(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Detect model outages from bursts of failed answer or judge calls."""
    run, output_path = _resolve_run_and_output(spark, run)
    judged_answers = stream_table(spark, tables_dir, "judged_answers")
    bursts_table = monitoring.bursts_table(spark, output_path)
    monitoring.failure_bursts_stream(
        judged_answers, bursts_table, run
    ).awaitTermination()
    return bursts_table.read()


def stream_unanswered_questions(
    spark: SparkSession, tables_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Flag each request and arm that received no successful answer within ten minutes."""
    run, output_path = _resolve_run_and_output(spark, run)
    requests = stream_table(spark, tables_dir, "question_log")
    judged_answers = stream_table(spark, tables_dir, "judged_answers")
    unanswered_table = monitoring.open_unanswered_table(spark, output_path)
    monitoring.unanswered_questions_stream(
        requests, judged_answers, unanswered_table, run
    ).awaitTermination()
    return unanswered_table.read()


def _resolve_run_and_output(
    spark: SparkSession, run: StreamRun | None
) -> tuple[StreamRun, str]:
    run = run or StreamRun(new_scratch_path(spark, "stream"))
    return run, f"{run.folder}/table"
