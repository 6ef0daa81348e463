"""Streaming tests that send shuffled edge-case rows in micro-batches and inject a mid-batch failure.

Each output table must match the equivalent batch SQL query over the full input.
"""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from passagemill.jobs.calls import ModelConfig
from passagemill.jobs.loading import copy_points
from passagemill.jobs.maintenance import get_rejected_writes_table
from passagemill.jobs.retriever import Retriever
from passagemill.models.encoders import HashingEncoder
from passagemill.operators.inference import RateLimit
from passagemill.queries import streams, streams_sql
from passagemill.queries.collection_sql import POINTS_AFTER_WRITES
from passagemill.queries.rules_sql import is_valid_vector
from passagemill.sources.collection import create_collection
from passagemill.sources.keyed_table import KeyedTable
from passagemill.sources.tables import read_table, stream_table
from passagemill.streaming import ingest, monitoring, serving
from passagemill.streaming.runner import StreamRun
from tests.comparison import assert_matches_sql, column
from tests.fakes import CallLog, RecordingModel, crash_after
from tests.odd_tables import START_TIME, to_arrow_table

NUM_BATCHES = 3


class FailBeforeCommitRun(StreamRun):
    """A run that fails after the sink writes a batch but before the checkpoint commit."""

    def for_each_batch(self, stream, process_batch, mode="append"):
        def process_then_fail(batch):
            process_batch(batch)
            raise RuntimeError("stopped on purpose")

        return super().for_each_batch(stream, process_then_fail, mode)


@pytest.fixture
def feed(spark, odd_dir, tmp_path, configure):
    """Return a helper that runs ``start_query(*sources, run)`` for each batch of input files."""
    configure(
        {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )

    def write_batch(table_name, batch_id):
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        order = np.random.default_rng(0).permutation(len(table))
        source_dir = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            table.take(order[batch_id::NUM_BATCHES]), source_dir / f"{batch_id}.parquet"
        )

    def run_batches(start_query, *table_names, fail_on_batch=1):
        run_dir = str(tmp_path / "run")
        for batch_id in range(NUM_BATCHES):
            for name in table_names:
                write_batch(name, batch_id)
            sources = [stream_table(spark, str(tmp_path), name) for name in table_names]
            if batch_id == fail_on_batch:
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    start_query(
                        *sources, FailBeforeCommitRun(run_dir)
                    ).awaitTermination()
            start_query(*sources, StreamRun(run_dir)).awaitTermination()

    return run_batches


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_chunks_are_appended_once(spark, feed, odd_dir, output):
    def start_query(lines, run):
        return ingest.chunk_dump_stream(lines, output, run)

    feed(start_query, "dump_lines", fail_on_batch=None)
    assert_matches_sql(spark.read.parquet(output), streams_sql.CHUNKS_BY_LINE, odd_dir)


def test_paper_revisions_replace_existing_points(spark, feed, odd_dir, output):
    encoder = HashingEncoder(dim=8)
    collection = create_collection(spark, output, encoder.dim, encoder.name)
    feed(
        lambda papers, run: ingest.index_papers_stream(
            papers, collection, encoder, run
        ),
        "papers",
    )
    points = collection.points().select("*", "payload.*")
    assert_matches_sql(points, streams_sql.LATEST_PASSAGES, odd_dir)
    texts, vectors = zip(*points.select("chunk", "vector").collect(), strict=True)
    assert np.array_equal(vectors, encoder.encode(texts))


def test_upsert_keeps_latest_write_regardless_of_arrival_order(
    spark, feed, odd_dir, output
):
    collection = copy_points(read_table(spark, odd_dir, "points"), output)
    feed(
        lambda writes, run: ingest.upsert_points_stream(writes, collection, run),
        "point_writes",
    )
    assert_matches_sql(
        collection.points().select("*", "payload.*"), POINTS_AFTER_WRITES, odd_dir
    )
    rejected_sql = f"select distinct write_id from point_writes where not {is_valid_vector('vector')}"
    assert_matches_sql(
        get_rejected_writes_table(spark, output).read(), rejected_sql, odd_dir
    )


def test_each_question_is_answered_once(spark, feed, odd_dir, output, tmp_path):
    retriever = Retriever(read_table(spark, odd_dir, "points"))
    models = ModelConfig(
        RecordingModel(CallLog(tmp_path / "calls"), fails_on="Why trees?")
    )
    answers = serving.open_answers_table(spark, output)

    def start_query(requests, run):
        return serving.answer_questions_stream(
            requests, retriever, models, answers, run
        )

    feed(start_query, "question_log")
    assert_matches_sql(answers.read(), streams_sql.SERVED_CONTEXTS, odd_dir)
    assert 0 < answers.read().where("answer = 'Error: boom'").count() < answers.count()
    assert len(models.answerer.log) == answers.count()


def test_mid_batch_restart_skips_saved_answers(spark, odd_dir, tmp_path, monkeypatch):
    models = ModelConfig(
        RecordingModel(CallLog(tmp_path / "calls")), pacing=RateLimit(calls_per_save=15)
    )
    monkeypatch.setattr(streams, "configured_models", lambda _: models)
    run = StreamRun(str(tmp_path / "run"))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(KeyedTable, "append", crash_after(KeyedTable.append))
        streams.stream_answer_questions(spark, odd_dir, run)
    calls_before_restart = len(models.answerer.log)
    answers = streams.stream_answer_questions(spark, odd_dir, run)
    assert 0 < calls_before_restart < len(models.answerer.log) == answers.count()


def test_late_failure_rewrites_only_merged_bursts(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    run = StreamRun(str(tmp_path / "run"))
    (tmp_path / "judged_answers.parquet").mkdir()

    def ingest_failures(*minutes):
        failure = ("no_context", "small", "Error: timeout", None)
        rows = [(n, n, *failure, START_TIME + timedelta(minutes=n)) for n in minutes]
        path = tmp_path / "judged_answers.parquet" / f"{minutes[0]}.parquet"
        pq.write_table(to_arrow_table("judged_answers", rows), path)
        bursts = streams.stream_failure_bursts(spark, str(tmp_path), run)
        return sorted(column(bursts, "n_failures"))

    assert ingest_failures(0, 200, 225, 250, 310, 335, 600) == [1, 1, 2, 3]
    assert ingest_failures(280) == [1, 1, 6]
    assert spark.read.parquet(f"{run.folder}/table/version=2").count() == 2


def test_standing_questions_maintain_top_k_points(spark, feed, odd_dir, output):
    questions = read_table(spark, odd_dir, "questions")
    top_passages = serving.open_top_passages_table(spark, output)

    def start_query(points, run):
        return serving.standing_questions_stream(points, questions, top_passages, run)

    feed(start_query, "points")
    assert_matches_sql(top_passages.read(), streams_sql.TOP_PASSAGES, odd_dir)


@pytest.mark.parametrize(
    ("stream", "open_table", "sql"),
    [
        (
            monitoring.pair_verdicts_stream,
            monitoring.pairs_table,
            streams_sql.VERDICT_PAIRS,
        ),
        (
            monitoring.daily_scores_stream,
            monitoring.daily_scores_table,
            streams_sql.DAILY_SCORES,
        ),
        (
            monitoring.failure_bursts_stream,
            monitoring.bursts_table,
            streams_sql.FAILURE_BURSTS,
        ),
    ],
    ids=["pairs", "daily_scores", "failure_bursts"],
)
def test_late_and_duplicate_verdicts_are_counted_once(
    spark, feed, odd_dir, output, stream, open_table, sql
):
    table = open_table(spark, output)
    feed(
        lambda judged_answers, run: stream(judged_answers, table, run), "judged_answers"
    )
    assert_matches_sql(table.read(), sql, odd_dir)


def test_answers_match_requests_regardless_of_arrival_order(
    spark, feed, odd_dir, output
):
    unanswered = monitoring.open_unanswered_table(spark, output)

    def start_query(requests, judged_answers, run):
        return monitoring.unanswered_questions_stream(
            requests, judged_answers, unanswered, run
        )

    feed(start_query, "question_log", "judged_answers")
    assert_matches_sql(unanswered.read(), streams_sql.UNANSWERED_REQUESTS, odd_dir)


@pytest.mark.parametrize(
    ("query", "counted"),
    [
        (streams.stream_daily_scores, "n_scores"),
        (streams.stream_failure_bursts, "n_failures"),
    ],
    ids=["daily_scores", "failure_bursts"],
)
def test_drops_only_rows_older_than_watermark(
    spark, tmp_path, configure, query, counted
):
    configure({"spark.sql.shuffle.partitions": 2})
    run = StreamRun(str(tmp_path / "run"), max_lateness="2 days")
    (tmp_path / "judged_answers.parquet").mkdir()

    def ingest_verdicts(*days):
        verdict = ("no_context", "small", "Error: timeout", "- Overall: 3/5")
        rows = [(day, day, *verdict, START_TIME + timedelta(days=day)) for day in days]
        path = tmp_path / "judged_answers.parquet" / f"{days[0]}.parquet"
        pq.write_table(to_arrow_table("judged_answers", rows), path)
        return sum(column(query(spark, str(tmp_path), run), counted))

    assert ingest_verdicts(10) == 1
    assert ingest_verdicts(9, 10, 1) == 2
