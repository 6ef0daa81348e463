"""Model inference over DataFrames. Failed calls are recorded per row and do not fail the job."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, when

from passagemill.defaults import (
    ANSWER_ERROR,
    ARMS,
    BATCH_CONTEXT_CHARS,
    HOSTED_PAUSE_PER_QUESTION,
    JUDGE_ERROR,
    MAX_TOKENS,
    NO_CONTEXT,
    TEMPERATURE,
)
from passagemill.functions.prompts import build_rag_prompt
from passagemill.functions.text import or_empty
from passagemill.models.chat import ChatModel, Judge
from passagemill.models.templates import ANSWER_TEMPLATE
from passagemill.operators.hits import build_context
from passagemill.plans.sizing import core_count, share
from passagemill.plans.skew import skew_join

_CALLS_PER_QUESTION = 2 * len(ARMS)
HOSTED_CONCURRENCY = 4
_CHECKPOINT_CALLS_PER_CALLER = 100
# Hosted calls are I/O-bound, so one core can run several concurrently.
_HOSTED_CALLERS_PER_TASK = 16


@dataclass(frozen=True)
class RateLimit:
    """Concurrency, throttling and checkpoint settings for model calls.

    At most ``concurrency`` callers run at once; None uses the whole cluster. Each makes one call
    at a time and sleeps ``pause`` seconds after it. Callers get their own task if there are enough
    cores; otherwise each task runs up to ``callers_per_task`` of them as threads. Jobs checkpoint
    every ``calls_per_save`` calls, or only once if it is None.
    """

    concurrency: int | None = None
    pause: float = 0.0
    calls_per_save: int | None = None
    callers_per_task: int = 1

    @staticmethod
    def hosted(pause: float, concurrency: int = HOSTED_CONCURRENCY) -> RateLimit:
        """Create a limit for slow, paid APIs: many callers per core and frequent checkpoints."""
        calls_per_save = concurrency * _CHECKPOINT_CALLS_PER_CALLER
        return RateLimit(concurrency, pause, calls_per_save, _HOSTED_CALLERS_PER_TASK)

    @staticmethod
    def per_minute(calls: float, concurrency: int = HOSTED_CONCURRENCY) -> RateLimit:
        """Keep the whole cluster at or under a provider's limit of calls per minute."""
        return RateLimit.hosted(60 * concurrency / calls, concurrency)

    @staticmethod
    def per_question(
        seconds: float = HOSTED_PAUSE_PER_QUESTION,
        concurrency: int = HOSTED_CONCURRENCY,
    ) -> RateLimit:
        """Throttle the cluster to one question (two answers, two evaluations) per ``seconds``."""
        return RateLimit.hosted(
            seconds * concurrency / _CALLS_PER_QUESTION, concurrency
        )

    @staticmethod
    def default_for(model: ChatModel | Judge) -> RateLimit:
        """Return the default limit: a short pause for hosted models, no throttling otherwise."""
        return RateLimit.per_question() if model.hosted else RateLimit()


def run_inference(
    requests: DataFrame,
    model_fn: Callable[..., str],
    input_cols: Sequence[str],
    output_col: str,
    error_prefix: str,
    pacing: RateLimit,
) -> DataFrame:
    """Call a model once per row on ``input_cols``, without retries.

    Adds the stripped response as ``output_col`` and a null ``error``. If the call raises, ``error``
    holds the message and ``output_col`` holds the message prefixed with ``error_prefix``. Every
    action on the result calls the model again, so materialize it before reuse.
    """
    shared_model_fn = share(requests.sparkSession, model_fn)
    pause, threads = pacing.pause, pacing.callers_per_task
    if pacing.concurrency is not None:
        threads = min(
            threads, math.ceil(pacing.concurrency / core_count(requests.sparkSession))
        )
        requests = requests.repartition(pacing.concurrency // threads)

    def call_model(arguments: Sequence[str]) -> dict[str, str]:
        try:
            return {"reply": shared_model_fn()(*arguments).strip()}
        except Exception as error:
            return {"reply": f"{error_prefix}{error}", "error": str(error)}
        finally:
            if pause:
                time.sleep(pause)

    @arrow_udf("reply string, error string")
    def infer(*columns: pa.Array) -> pa.Array:
        # Load the model first so an unpickling error fails the job instead of becoming a row error.
        shared_model_fn()
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        with ThreadPoolExecutor(threads) as pool:
            results = list(
                pool.map(call_model, rows) if threads > 1 else map(call_model, rows)
            )
        encoded = [
            {k: v.encode(errors="replace") for k, v in result.items()}
            for result in results
        ]
        return pa.array(
            encoded, pa.struct({"reply": pa.string(), "error": pa.string()})
        )

    responses = requests.withColumn(
        "_call", infer.asNondeterministic()(*map(or_empty, input_cols))
    )
    result_cols = {output_col: col("_call.reply"), "error": col("_call.error")}
    return responses.withColumns(result_cols).drop("_call")


def with_prompt(df: DataFrame, template: str = ANSWER_TEMPLATE) -> DataFrame:
    """Add ``prompt``: the question alone for the no-context arm, else the rendered template."""
    baseline = when(col("arm") == NO_CONTEXT, or_empty("question"))
    return df.withColumn(
        "prompt", baseline.otherwise(build_rag_prompt("context", "question", template))
    )


def expand_arms(contexts: DataFrame, template: str = ANSWER_TEMPLATE) -> DataFrame:
    """Explode each ``question`` and ``context`` into one row per ``arm``, with its ``prompt``."""
    return with_prompt(contexts.withColumn("arm", explode(lit(list(ARMS)))), template)


def generate_answers(
    prompts: DataFrame,
    model: ChatModel,
    max_tokens: int = MAX_TOKENS,
    temperature: float = TEMPERATURE,
    pacing: RateLimit | None = None,
) -> DataFrame:
    """Replace each ``prompt`` with the model's ``answer`` and any ``error``."""

    def complete(prompt: str) -> str:
        return model.complete(prompt, max_tokens, temperature)

    pacing = pacing or RateLimit.default_for(model)
    answers = run_inference(
        prompts, complete, ["prompt"], "answer", ANSWER_ERROR, pacing
    )
    return answers.drop("prompt")


def judge_answers(
    answers: DataFrame, judge: Judge, pacing: RateLimit | None = None
) -> DataFrame:
    """Add the judge's ``evaluation`` of each ``question``, ``context`` and ``answer``."""
    input_cols = ["question", "context", "answer"]
    error_prefix = f"{JUDGE_ERROR}\n"
    pacing = pacing or RateLimit.default_for(judge)
    return run_inference(
        answers, judge.assess, input_cols, "evaluation", error_prefix, pacing
    )


def prepare_judge_inputs(
    judged: DataFrame,
    requests: DataFrame,
    hits: DataFrame,
    max_chars: int = BATCH_CONTEXT_CHARS,
) -> DataFrame:
    """Deduplicate stored answers and join their ``question`` and ``context`` ('' if missing).

    Both arms get the same context, including the arm that answered without it.
    """
    answers = judged.select("answer_id", "ask_id", "arm", "answer").distinct()
    questions = requests.select("ask_id", "question")
    judged_questions = (
        judged.select("ask_id").distinct().join(questions, "ask_id", "left")
    )
    contexts = build_context(judged_questions, hits, "ask_id", max_chars)
    context_lookup = contexts.select(
        "ask_id", or_empty("question").alias("question"), "context"
    )
    return skew_join(answers, context_lookup, "ask_id")
