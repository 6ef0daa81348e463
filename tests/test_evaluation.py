"""End-to-end tests for the answering jobs, using synthetic questions, passages and verdicts."""

import json
import re

import pytest

from passagemill import schemas
from passagemill.defaults import ARMS, METRICS
from passagemill.jobs import evaluation
from passagemill.jobs.calls import ModelConfig
from passagemill.jobs.loading import index_corpus
from passagemill.jobs.retriever import Retriever
from passagemill.models.encoders import HashingEncoder
from passagemill.operators.hits import get_retrieved_passages
from passagemill.operators.results import (
    find_pending_calls,
    question_scores,
    find_regressions,
    summarize_reports,
)
from passagemill.queries import answering
from passagemill.sources.collection import Collection
from passagemill.sources.reports import (
    read_report,
    read_report_files,
    read_report_folders,
)
from passagemill.sources.tables import read_tables
from tests.comparison import column, collect_sorted_rows
from tests.fakes import CallLog, FailingEncoder, RecordingModel

TREES_ABSTRACT = (
    "Decision trees split the data greedily. Deep trees overfit unless they are pruned."
)
AGENTS_ABSTRACT = (
    "An agent acts in its environment. Rewards tell the agent what to repeat."
)
VERDICT_PATTERN = re.compile(
    "".join(f"- {metric}: [1-5]/5\n" for metric in METRICS) + "\nExplanation: .+"
)


@pytest.fixture(scope="module")
def papers(spark):
    rows = [
        ("0704.0010", "On  trees", TREES_ABSTRACT, "A. Ash", "cs.AI", "2007-04-02"),
        ("0704.0020", "On agents", AGENTS_ABSTRACT, "B. Birch", "cs.AI", None),
    ]
    return spark.createDataFrame(rows, schemas.PAPER_SCHEMA)


@pytest.fixture(scope="module")
def retriever(spark, papers, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("collection"))
    index_corpus(spark, papers, path, HashingEncoder())
    return Retriever(Collection.open(spark, path), HashingEncoder(), k=1)


@pytest.fixture
def models(tmp_path):
    answerer = RecordingModel(CallLog(tmp_path / "answer-calls"), fails_on="Rewards")
    return ModelConfig(answerer, RecordingModel(CallLog(tmp_path / "judge-calls")))


def test_ask_returns_both_answers_with_comparison_and_citations(spark, retriever):
    [result] = evaluation.ask(
        spark, " Why do deep trees overfit? ", retriever, ModelConfig()
    ).collect()
    assert (result.question_id, result.question) == (1, " Why do deep trees overfit? ")
    assert result.context == result.with_context.answer == TREES_ABSTRACT
    assert result.citations == ["- **On trees** (2007) — *A. Ash* — `ID: 0704.0010`"]
    assert [entry.metric for entry in result.comparison] == list(METRICS)
    assert tuple(result.comparison[-1]) == ("Overall", 1, 5)


def test_rejects_blank_questions_before_calling_models(spark, retriever, models):
    with pytest.raises(ValueError, match="blank"):
        evaluation.ask(spark, " \n", retriever, models)
    assert evaluation.ask(spark, ["", "\xa0"], retriever, models).count() == 0
    assert len(models.answerer.log) == 0


def test_retriever_rejects_mismatched_encoder(retriever):
    other_encoder = HashingEncoder()
    other_encoder.name = "another"
    with pytest.raises(ValueError, match="not another"):
        Retriever(retriever.collection, other_encoder)


def test_batch_makes_four_calls_per_question_and_judges_failed_answers(
    spark, retriever, models, tmp_path
):
    questions = ["Deep trees?", "An agent?", "Deep trees?", ""]
    report_dir = tmp_path / "report"

    evaluation.evaluate_batch(spark, questions, retriever, models, str(report_dir))

    assert len(models.answerer.log) == len(models.judge.log) == 8
    judge_inputs = [
        (call["question"], call["context"]) for call in models.judge.log.calls()
    ]
    expected_inputs = list(
        zip(
            questions,
            [TREES_ABSTRACT, AGENTS_ABSTRACT, TREES_ABSTRACT, ""],
            strict=True,
        )
    )
    assert sorted(judge_inputs) == sorted(expected_inputs * 2)
    lines = "".join(
        path.read_text() for path in sorted(report_dir.glob("part-*"))
    ).splitlines()
    results = [json.loads(line) for line in lines]
    numbered_questions = [
        (result["question_id"], result["question"]) for result in results
    ]
    assert numbered_questions == list(enumerate(questions, 1))
    assert results[1]["with_context"] == {
        "answer": "Error: boom",
        "evaluation": "- Overall: 4/5",
    }
    scores = question_scores(read_report(spark, str(report_dir)))
    assert collect_sorted_rows(scores) == [
        (*pair, "Overall", 4, 4) for pair in numbered_questions
    ]

    rerun = evaluation.evaluate_batch(
        spark, questions[:1], retriever, models, str(report_dir)
    )
    assert [row.asDict(recursive=True) for row in rerun.collect()] == results[:1]
    assert len(models.answerer.log) == len(models.judge.log) == 8


def test_stub_judge_verdicts_match_requested_format(spark, odd_dir):
    results = answering.evaluate_batch(spark, odd_dir).collect()
    verdicts = [result[arm].evaluation for result in results for arm in ARMS]
    for text in verdicts:
        assert VERDICT_PATTERN.fullmatch(text) or text.startswith("Evaluation error:\n")
    assert len({result.no_context.answer for result in results}) == 1


def test_restarted_run_skips_stages_with_unchanged_input(
    spark, papers, models, tmp_path, monkeypatch
):
    run_dir = str(tmp_path / "run")
    encoder = FailingEncoder(CallLog(tmp_path / "encoder-calls"))
    first = collect_sorted_rows(
        evaluation.evaluate_corpus(spark, papers, ["Trees?"], run_dir, encoder, models)
    )
    logs = (encoder.log, models.answerer.log, models.judge.log)
    call_counts = [len(log) for log in logs]

    monkeypatch.delattr(evaluation, "index_corpus")
    second = evaluation.evaluate_corpus(
        spark, papers, ["Trees?"], run_dir, encoder, models
    )

    assert collect_sorted_rows(second) == first and first[0][-2:] == (4, 4)
    assert [len(log) for log in logs] == call_counts
    assert collect_sorted_rows(spark.read.parquet(f"{run_dir}/mean_scores")) == [
        ("Overall", 1, 1, 4, 4, 0)
    ]
    third = evaluation.evaluate_corpus(
        spark, papers, ["Agents?", ""], run_dir, encoder, models
    )
    assert [row[:2] for row in collect_sorted_rows(third)] == [(1, 2), (2, 0)]
    with pytest.raises(ValueError, match="other papers"):
        evaluation.evaluate_corpus(
            spark, papers.limit(1), ["Trees?"], run_dir, encoder, models
        )


def test_detects_regression_between_evaluation_reports(spark, retriever, tmp_path):
    degraded_models = ModelConfig(RecordingModel(CallLog(tmp_path / "calls")))
    for name, models in (("a.report", ModelConfig()), ("b.report", degraded_models)):
        report_dir = f"{tmp_path}/{name}"
        evaluation.evaluate_batch(
            spark, ["", "Deep trees?"], retriever, models, report_dir
        )

    results = read_report_folders(spark, f"{tmp_path}/*.report")

    [regression] = find_regressions(results).collect()
    assert (regression.question, regression.previous_overall, regression.overall) == (
        "Deep trees?",
        5,
        1,
    )
    assert regression.previous_report_id.endswith(
        "/a.report"
    ) and regression.report_id.endswith("/b.report")
    overall_scores = summarize_reports(results).where(
        "metric = 'Overall' and question != ''"
    )
    assert collect_sorted_rows(overall_scores.select("position", "with_context")) == [
        (2, 1),
        (2, 5),
    ]
    comparison = evaluation.compare_runs(
        spark, f"{tmp_path}/a.report", f"{tmp_path}/b.report"
    )
    regressed = comparison.where("outcome = 'worse'")
    assert collect_sorted_rows(regressed) == [
        (2, "with_context", "Deep trees?", 5, 1, "worse", True)
    ]


def test_resume_makes_exactly_the_pending_calls(spark, odd_dir, models, tmp_path):
    table_names = ("question_log", "judged_answers", "search_hits", "points")
    question_log, judged, candidates, points = read_tables(spark, odd_dir, *table_names)
    hits = get_retrieved_passages(candidates, points)

    results = evaluation.resume_evaluation(
        question_log, judged, hits, models, str(tmp_path / "calls")
    )

    pending_calls = column(find_pending_calls(question_log, judged), "next_call")
    assert (
        0
        < len(models.answerer.log)
        == pending_calls.count("answer")
        < len(pending_calls)
    )
    assert column(results, "evaluation") == ["- Overall: 4/5"] * len(models.judge.log)
    assert len(models.judge.log) == len(pending_calls)


def test_reads_multiline_reports_and_lists_unreadable_files(spark, tmp_path):
    result = {"question": "Why?", "no_context": {"evaluation": "- Overall: 2/5"}}
    body = json.dumps([result], indent=2)
    (tmp_path / "good.json").write_text(body)
    (tmp_path / "cut.json").write_text(body[:-1])
    (tmp_path / "empty.json").touch()
    unreadable_path = str(tmp_path / "unreadable")

    reports = read_report_files(spark, f"{tmp_path}/*.json")
    scores = evaluation.summarize_report_files(reports, unreadable_path)

    assert collect_sorted_rows(scores.drop("report_id")) == [
        (1, "Overall", "Why?", 2, None, 2.0, None)
    ]
    unreadable_ids = column(spark.read.json(unreadable_path), "report_id")
    assert sorted(path.rpartition("/")[2] for path in unreadable_ids) == [
        "cut.json",
        "empty.json",
    ]
