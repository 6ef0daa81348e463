"""Save and load fitted models."""

import numpy as np
from pyspark.sql import SparkSession

from passagemill.models.codec import Codec
from passagemill.models.topic_encoder import TopicEncoder
from passagemill.sources.tables import read_arrays, write_arrays


def save_codec(spark: SparkSession, codec: Codec, path: str) -> None:
    """Save a vector codec to ``path``."""
    write_arrays(spark, path, codebooks=codec.codebooks)


def load_codec(spark: SparkSession, path: str) -> Codec:
    """Load a vector codec from ``path``."""
    return Codec(**read_arrays(spark, path))


def save_topic_encoder(spark: SparkSession, encoder: TopicEncoder, path: str) -> None:
    """Save a fitted topic encoder to ``path``."""
    write_arrays(
        spark, path, idf=encoder.idf, topics=encoder.topics, dim=np.array([encoder.dim])
    )


def load_topic_encoder(spark: SparkSession, path: str) -> TopicEncoder:
    """Load a fitted topic encoder from ``path``."""
    arrays = read_arrays(spark, path)
    return TopicEncoder(arrays["idf"], arrays["topics"], arrays["dim"].item())
