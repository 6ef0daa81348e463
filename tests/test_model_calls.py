"""Tests for model calls. All prompts, responses, endpoints and API keys are synthetic."""

import json
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from passagemill.jobs import configured
from passagemill.jobs.calls import ModelConfig, save_answers
from passagemill.models.chat import ChatJudge, EchoModel, HostedChatModel
from passagemill.operators.inference import RateLimit, generate_answers
from passagemill.plans.sizing import core_count
from passagemill.queries.answering import (
    finish_evaluation,
    generate_answers_hosted,
    judge_answers_hosted,
)
from passagemill.queries.validation import judge_agreement
from passagemill.sources.keyed_table import KeyedTable
from passagemill.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.fakes import CallLog, RecordingModel, crash_after

ENDPOINT = "https://models.invalid/v1/"


@pytest.fixture
def log(tmp_path):
    return CallLog(tmp_path / "calls")


@pytest.fixture
def saved(tmp_path):
    return str(tmp_path / "answers")


def make_prompts_df(spark, *prompts):
    return spark.createDataFrame(list(enumerate(prompts)), "number int, prompt string")


def make_response_body(content):
    return json.dumps({"choices": [{"message": {"content": content}}]}).encode()


def test_failed_call_is_recorded_as_error_row_without_retry(spark, log, saved):
    model_config = ModelConfig(RecordingModel(log, fails_on="bad"))
    answers_df = save_answers(
        make_prompts_df(spark, "good", "bad", "good"), model_config, saved
    )
    first_row, failed_row, third_row = collect_sorted_rows(answers_df)

    assert failed_row == (1, "Error: boom", "boom")
    assert first_row[1] == first_row[1].strip() != third_row[1] and first_row[2] is None
    assert collect_sorted_rows(answers_df) == [first_row, failed_row, third_row]
    assert [(call["max_tokens"], call["temperature"]) for call in log.calls()] == [
        (512, 0.7)
    ] * 3


def test_rerun_calls_model_only_for_changed_requests(spark, log, saved):
    model_config = ModelConfig(RecordingModel(log))
    first_run = collect_sorted_rows(
        save_answers(make_prompts_df(spark, "a", "b", "c"), model_config, saved)
    )
    second_run = collect_sorted_rows(
        save_answers(make_prompts_df(spark, "a", "changed"), model_config, saved)
    )
    assert len(log) == 4 and len(second_run) == 2
    assert second_run[0] == first_run[0] and second_run[1] != first_run[1]

    save_answers(
        make_prompts_df(spark, "a"), replace(model_config, temperature=0.0), saved
    )
    assert len(log) == 5


def test_failed_calls_are_retried_only_when_retry_failed_is_set(spark, log, saved):
    prompts_df = make_prompts_df(spark, "good", "bad")
    healthy_config = ModelConfig(RecordingModel(log))
    save_answers(prompts_df, ModelConfig(RecordingModel(log, fails_on="bad")), saved)
    assert [
        row[2]
        for row in collect_sorted_rows(save_answers(prompts_df, healthy_config, saved))
    ] == [None, "boom"]
    retried_df = save_answers(
        prompts_df, replace(healthy_config, retry_failed=True), saved
    )
    assert [row[2] for row in collect_sorted_rows(retried_df)] == [None, None]
    assert len(log) == 3


def test_crash_between_batches_preserves_completed_calls(
    spark, log, saved, monkeypatch
):
    prompts_df = make_prompts_df(spark, *"abcdefghijkl")
    model_config = ModelConfig(RecordingModel(log), pacing=RateLimit(calls_per_save=4))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(KeyedTable, "append", crash_after(KeyedTable.append))
        save_answers(prompts_df, model_config, saved)
    assert 0 < len(log) < 12

    assert save_answers(prompts_df, model_config, saved).count() == len(log) == 12


def test_rate_limit_is_enforced_cluster_wide(spark, log):
    rate_limit = RateLimit.per_minute(600, concurrency=2)
    prompts_df = make_prompts_df(spark, *"abcdefghijkl").repartition(6)
    generate_answers(prompts_df, RecordingModel(log), pacing=rate_limit).collect()
    call_times = np.array([call["at"] for call in log.calls()])
    assert len(call_times) == 12
    assert (call_times[2:] - call_times[:-2]).min() >= 0.2


def test_concurrency_limit_above_core_count_is_enforced_with_one_task_per_core(
    spark, log
):
    concurrency = 2 * core_count(spark)
    prompts_df = make_prompts_df(spark, *map(str, range(3 * concurrency))).coalesce(1)
    answers_df = generate_answers(
        prompts_df, RecordingModel(log), pacing=RateLimit.hosted(0.5, concurrency)
    )
    partition_ids = {
        row.task
        for row in answers_df.withColumn("task", spark_partition_id()).collect()
    }
    call_times = np.array([call["at"] for call in log.calls()])
    assert (
        len(partition_ids) == core_count(spark) and len(call_times) == 3 * concurrency
    )
    assert (
        np.diff(call_times).min()
        < 0.5
        <= (call_times[concurrency:] - call_times[:-concurrency]).min()
    )


def test_per_question_delay_is_enforced_across_tasks(spark, log):
    prompts_df = make_prompts_df(spark, *map(str, range(16))).coalesce(1)
    answers_df = generate_answers(
        prompts_df, RecordingModel(log), pacing=RateLimit.per_question(0.6)
    )
    partition_ids = {
        row.task
        for row in answers_df.withColumn("task", spark_partition_id()).collect()
    }
    call_times = np.array([call["at"] for call in log.calls()])
    assert len(partition_ids) > 1 and (call_times[4:] - call_times[:-4]).min() >= 0.6


def test_only_hosted_models_are_rate_limited_by_default():
    assert RateLimit.default_for(EchoModel()) == RateLimit()
    hosted_limit = RateLimit.default_for(ChatJudge(HostedChatModel(ENDPOINT, "judge")))
    assert 4 * hosted_limit.pause / hosted_limit.concurrency == 2


@pytest.mark.parametrize(
    "query",
    [generate_answers_hosted, judge_answers_hosted, finish_evaluation, judge_agreement],
)
def test_resumed_query_does_not_repeat_saved_calls(
    spark, odd_dir, log, saved, monkeypatch, query
):
    model_config = ModelConfig(
        RecordingModel(log), RecordingModel(log), pacing=RateLimit(calls_per_save=70)
    )
    monkeypatch.setattr(f"{query.__module__}.configured_models", lambda _: model_config)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(KeyedTable, "append", crash_after(KeyedTable.append))
        query(spark, odd_dir, saved)
    n_calls_before_crash = len(log)

    query(spark, odd_dir, saved).count()

    outcomes_df = spark.read.schema("error string").parquet(
        f"{saved}/*/version=*/part-*"
    )
    assert 0 < n_calls_before_crash < len(log) == outcomes_df.count()


def test_session_config_sets_rate_limit_and_retry_behaviour(spark, configure):
    configure(
        {
            configured.CHAT_URL: ENDPOINT,
            configured.ANSWER_MODEL: "small",
            configured.JUDGE_MODEL: "strict",
            configured.PAUSE: 6,
            configured.CONCURRENCY: 1,
            configured.RETRY_FAILED: True,
        }
    )
    model_config = configured.configured_models(spark)
    assert (
        model_config.pacing.pause,
        model_config.pacing.concurrency,
        model_config.retry_failed,
    ) == (1.5, 1, True)


def test_client_sends_single_user_message_with_api_key_from_environment(monkeypatch):
    sent_requests = []

    def fake_transport(url, headers, body, timeout):
        sent_requests.append((url, headers.get("Authorization"), json.loads(body)))
        return make_response_body("fine")

    model = HostedChatModel(ENDPOINT, "small", transport=fake_transport)
    monkeypatch.setenv("CHAT_API_KEY", "made-up-key")
    assert model.complete("Why?", 512, 0.0) == "fine"
    monkeypatch.delenv("CHAT_API_KEY")
    ChatJudge(model, "{question}|{context}|{answer}").assess("{answer}", "c", "a")

    def make_request_body(prompt):
        return {"model": "small", "messages": [{"role": "user", "content": prompt}]}

    url = f"{ENDPOINT}chat/completions"
    assert sent_requests == [
        (
            url,
            "Bearer made-up-key",
            {**make_request_body("Why?"), "max_tokens": 512, "temperature": 0.0},
        ),
        (url, None, make_request_body("{answer}|c|a")),
    ]


def test_client_raises_on_error_in_successful_response():
    model = HostedChatModel(
        ENDPOINT, "small", transport=lambda *_: b'{"error": "over quota"}'
    )
    with pytest.raises(RuntimeError, match="over quota"):
        model.complete("Why?")


def test_hosted_queries_call_configured_models(spark, odd_dir, configure, monkeypatch):
    def fake_transport(url, headers, body, timeout):
        is_judge_request = json.loads(body)["model"] == "strict"
        verdict = "- Clarity: 2/5\n- Overall: 3/5\nExplanation: Thin."
        return make_response_body(verdict if is_judge_request else " Yes. ")

    offline_model = partial(HostedChatModel, transport=fake_transport)
    monkeypatch.setattr(configured, "HostedChatModel", offline_model)
    configure(
        {
            configured.CHAT_URL: ENDPOINT,
            configured.ANSWER_MODEL: "small",
            configured.JUDGE_MODEL: "strict",
            configured.CALLS_PER_MINUTE: 600_000,
        }
    )

    answer_counts_df = (
        generate_answers_hosted(spark, odd_dir)
        .groupBy("answer", "error", "model")
        .count()
    )
    verdicts_df = (
        judge_answers_hosted(spark, odd_dir).drop("answer_id", "model").distinct()
    )

    n_requests = read_table(spark, odd_dir, "question_log").count()
    assert collect_sorted_rows(answer_counts_df) == [
        ("Yes.", None, "small", 2 * n_requests)
    ]
    assert collect_sorted_rows(verdicts_df) == [(None, None, None, 2, 3, "Thin.", None)]
