"""Checkpointed model calls, so that restarts and downstream reads do not repeat paid requests."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from passagemill.defaults import MAX_TOKENS, TEMPERATURE
from passagemill.functions.json_values import digest
from passagemill.models.chat import ChatModel, Judge, OverlapJudge, QuotingModel
from passagemill.models.templates import ANSWER_TEMPLATE
from passagemill.operators.inference import RateLimit, generate_answers, judge_answers
from passagemill.plans.instalments import instalments
from passagemill.plans.scratch import materialize
from passagemill.sources.keyed_table import KeyedTable

_REQUEST_KEY = "request_key"


@dataclass(frozen=True)
class ModelConfig:
    """The answer model, the judge model and their call settings. Defaults to offline stub models.

    If ``pacing`` is unset, each model uses ``RateLimit.default_for``. With ``retry_failed``, a
    rerun against the same directory retries the calls that failed.
    """

    answerer: ChatModel = field(default_factory=QuotingModel)
    judge: Judge = field(default_factory=OverlapJudge)
    template: str = ANSWER_TEMPLATE
    max_tokens: int = MAX_TOKENS
    temperature: float = TEMPERATURE
    pacing: RateLimit | None = None
    retry_failed: bool = False

    def answer(self, prompts: DataFrame) -> DataFrame:
        """Run ``generate_answers`` with these settings."""
        options = (self.max_tokens, self.temperature, self.pacing)
        return generate_answers(prompts, self.answerer, *options)

    def assess(self, answers: DataFrame) -> DataFrame:
        """Run ``judge_answers`` with these settings and drop the large ``context`` column."""
        return judge_answers(answers, self.judge, self.pacing).drop("context")


def save_answers(prompts: DataFrame, models: ModelConfig, path: str) -> DataFrame:
    """Generate an answer to each distinct row's ``prompt``, checkpointing results at ``path``.

    Returns the saved rows with ``answer`` and the model's ``error``.
    """
    requests = _with_request_key(
        prompts, f"{models.answerer.name} {models.max_tokens} {models.temperature}"
    )
    rate_limit = models.pacing or RateLimit.default_for(models.answerer)
    return _call_with_checkpoint(
        requests, models.answer, path, rate_limit.calls_per_save, models.retry_failed
    )


def save_verdicts(answers: DataFrame, models: ModelConfig, path: str) -> DataFrame:
    """Judge each distinct row's ``answer`` against its ``question`` and ``context``.

    Returns the saved rows with ``evaluation`` and the judge's ``error`` in place of the context.
    """
    requests = _with_request_key(answers.drop("error"), models.judge.name)
    rate_limit = models.pacing or RateLimit.default_for(models.judge)
    return _call_with_checkpoint(
        requests, models.assess, path, rate_limit.calls_per_save, models.retry_failed
    )


def _with_request_key(requests: DataFrame, model_id: str) -> DataFrame:
    """Add a cache key hashed from all columns and the model, so any change triggers a new call."""
    return requests.withColumn(
        _REQUEST_KEY, digest(*requests.columns, lit(model_id).alias("_model"))
    )


def _call_with_checkpoint(
    requests: DataFrame,
    call_model: Callable[[DataFrame], DataFrame],
    path: str,
    calls_per_save: int | None,
    retry_failed: bool,
) -> DataFrame:
    """Run the requests not yet checkpointed at ``path`` and return the results of all requests."""
    table = KeyedTable(
        requests.sparkSession, path, call_model(requests).schema, [_REQUEST_KEY]
    )
    is_resuming = table.exists()
    if is_resuming or calls_per_save:
        requests = materialize(requests)
    pending_df, write_batch = requests, table.append
    if is_resuming:
        completed_df = table.read()
        if retry_failed:
            completed_df = completed_df.where(isnull("error"))
            write_batch = table.merge
        pending_df = requests.join(completed_df, _REQUEST_KEY, "anti")
    for batch_df in instalments(pending_df, _REQUEST_KEY, calls_per_save):
        write_batch(call_model(batch_df))
    results_df = (
        table.read().join(requests, _REQUEST_KEY, "semi")
        if is_resuming
        else table.read()
    )
    return results_df.drop(_REQUEST_KEY)
