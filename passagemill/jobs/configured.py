"""Build models from the Spark session config, with fallback models for anything not configured."""

import logging
from importlib.util import find_spec

from pyspark.sql import SparkSession

from passagemill.defaults import DIMENSION, HOSTED_PAUSE_PER_QUESTION, SENTENCE_MODEL
from passagemill.jobs.calls import ModelConfig
from passagemill.models.chat import ChatJudge, HostedChatModel
from passagemill.models.encoders import (
    Encoder,
    HashingEncoder,
    OnnxEncoder,
    SentenceTransformerEncoder,
)
from passagemill.operators.inference import HOSTED_CONCURRENCY, RateLimit
from passagemill.sources.fitted import load_topic_encoder

log = logging.getLogger(__name__)

ENCODER = "spark.passagemill.encoder"
ENCODER_DIMENSION = "spark.passagemill.encoder.dimension"
CHAT_URL = "spark.passagemill.chat.url"
ANSWER_MODEL = "spark.passagemill.chat.answerModel"
JUDGE_MODEL = "spark.passagemill.chat.judgeModel"
CALLS_PER_MINUTE = "spark.passagemill.chat.callsPerMinute"
CONCURRENCY = "spark.passagemill.chat.concurrency"
PAUSE = "spark.passagemill.chat.pausePerQuestion"
RETRY_FAILED = "spark.passagemill.chat.retryFailed"


def get_configured_encoder(spark: SparkSession) -> Encoder:
    """Return the encoder selected in the session config.

    Supported values are 'onnx:FOLDER', 'sentence-transformers[:MODEL]', 'fitted:PATH' and
    'hashing' (the default).
    """
    encoder_spec = spark.conf.get(ENCODER, None)
    dim = int(spark.conf.get(ENCODER_DIMENSION, str(DIMENSION)))
    if encoder_spec is None:
        log.warning(
            "%s is not set, so the word-count stand-in encodes the texts", ENCODER
        )
    encoder_type, _, argument = (encoder_spec or "hashing").partition(":")
    match encoder_type:
        case "hashing":
            return HashingEncoder(dim)
        case "onnx":
            return OnnxEncoder(argument, dim)
        case "sentence-transformers":
            return SentenceTransformerEncoder(argument or SENTENCE_MODEL, dim)
        case "fitted":
            return load_topic_encoder(spark, argument)
    raise ValueError(f"{ENCODER} names an unknown kind of encoder: {encoder_type}")


def get_pretrained_encoder(spark: SparkSession) -> Encoder:
    """Like ``get_configured_encoder``, but default to sentence-transformers if it is installed."""
    if spark.conf.get(ENCODER, None) is None and find_spec("sentence_transformers"):
        return SentenceTransformerEncoder()
    return get_configured_encoder(spark)


def configured_models(spark: SparkSession) -> ModelConfig:
    """Return the answer model, judge and rate limit for the configured chat endpoint."""
    url = spark.conf.get(CHAT_URL, None)
    if url is None:
        log.warning("%s is not set, so stand-ins answer and judge", CHAT_URL)
        return ModelConfig()
    concurrency = int(spark.conf.get(CONCURRENCY, str(HOSTED_CONCURRENCY)))
    if calls_per_minute := spark.conf.get(CALLS_PER_MINUTE, None):
        rate_limit = RateLimit.per_minute(float(calls_per_minute), concurrency)
    else:
        pause = float(spark.conf.get(PAUSE, str(HOSTED_PAUSE_PER_QUESTION)))
        rate_limit = RateLimit.per_question(pause, concurrency)
    answer_model = HostedChatModel(url, spark.conf.get(ANSWER_MODEL))
    judge = ChatJudge(HostedChatModel(url, spark.conf.get(JUDGE_MODEL)))
    retry_failed = spark.conf.get(RETRY_FAILED, "false").lower() == "true"
    return ModelConfig(
        answer_model, judge, pacing=rate_limit, retry_failed=retry_failed
    )
