"""Generate embeddings for passages and questions."""

import logging
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count_if, isnotnull, lit

from passagemill.defaults import DIMENSION, EMBED_BATCH, LARGE_EMBED_BATCH
from passagemill.functions.json_values import encode_record_with_raw_json, encode_vector
from passagemill.functions.text import has_text, or_empty, strip_text
from passagemill.functions.vectors import is_valid
from passagemill.kernels.vectors import scatter, to_lists, normalize_rows
from passagemill.models.encoders import Encoder, ModelUnavailable
from passagemill.plans.sizing import share
from passagemill.schemas import PAYLOAD_FIELDS

log = logging.getLogger(__name__)

_HEALTH_CHECK_TEXT = "A working encoder can encode this sentence."


def embedding_udf(
    spark: SparkSession,
    encoder: Encoder,
    batch_size: int = EMBED_BATCH,
    batch_counter: Accumulator | None = None,
) -> Callable[[Column | str], Column]:
    """Create a UDF that embeds non-null text, returning null where encoding fails.

    Only the text column is sent to Python, and each worker loads the encoder once. Duplicate
    texts within an Arrow batch, such as boilerplate shared by many papers, are encoded once.

    Every failure is logged. If a whole batch fails and the encoder then fails a health check,
    the job is aborted before it can commit anything.
    """
    shared_encoder = share(spark, encoder)

    @arrow_udf("array<float>")
    def encode(column: pa.Array) -> pa.Array:
        vectors, inverse = _encode_distinct(shared_encoder(), column, batch_size)
        if batch_counter is not None:
            batch_counter.add(math.ceil(len(vectors) / batch_size))
        valid_rows = np.flatnonzero(np.isfinite(vectors).all(axis=1))
        return scatter(to_lists(vectors[valid_rows]), valid_rows, len(vectors)).take(
            inverse
        )

    # Catalyst would duplicate a deterministic UDF call in each downstream filter on its result.
    return encode.asNondeterministic()


def similarity_udf(
    spark: SparkSession, encoder: Encoder, batch_size: int = LARGE_EMBED_BATCH
) -> Callable[..., Column]:
    """Create a UDF that computes the cosine similarity of the first text to each of the others.

    Inputs must be non-null. The UDF returns null if any of them fails to encode. A zero vector
    has similarity 0.
    """
    shared_encoder = share(spark, encoder)

    @arrow_udf("array<double>")
    def similarities(*columns: pa.Array) -> pa.Array:
        vectors, inverse = _encode_distinct(
            shared_encoder(), pa.concat_arrays(columns), batch_size
        )
        first, *others = np.split(normalize_rows(vectors)[inverse], len(columns))
        cosines = np.column_stack([np.vecdot(first, other) for other in others]).astype(
            np.float64
        )
        valid_rows = np.flatnonzero(np.isfinite(cosines).all(axis=1))
        return scatter(to_lists(cosines[valid_rows]), valid_rows, len(cosines))

    return similarities.asNondeterministic()


def with_embedding(
    df: DataFrame,
    text: Column | str,
    encoder: Encoder,
    output_col: str = "embedding",
    batch_size: int = EMBED_BATCH,
) -> DataFrame:
    """Add a column with the embedding of ``text``, or null where encoding fails."""
    embed = embedding_udf(df.sparkSession, encoder, batch_size)
    return df.withColumn(output_col, embed(or_empty(text)))


def prepare_chunks(chunks: DataFrame) -> DataFrame:
    """Trim passages, drop blank ones and replace null metadata with empty strings."""
    fields = {field: or_empty(field) for field in PAYLOAD_FIELDS}
    return chunks.where(has_text("chunk")).withColumns(
        {**fields, "chunk": strip_text("chunk")}
    )


def embed_chunks(
    chunks: DataFrame, encoder: Encoder, batch_size: int = EMBED_BATCH
) -> DataFrame:
    """Prepare passages and add their ``embedding``, dropping rows that fail to encode."""
    encoded = with_embedding(
        prepare_chunks(chunks), "chunk", encoder, batch_size=batch_size
    )
    return encoded.where(isnotnull("embedding"))


def embed_chunks_as_lines(
    chunks: DataFrame, encoder: Encoder, batch_size: int, batch_counter: Accumulator
) -> DataFrame:
    """Embed passages as in ``embed_chunks`` and serialize each row to a JSON ``line``.

    Spark chains the two nested UDFs in one step, so the vectors reach the JVM already serialized.
    """
    embed = embedding_udf(chunks.sparkSession, encoder, batch_size, batch_counter)
    encoded = prepare_chunks(chunks).withColumn(
        "embedding", encode_vector(embed("chunk"))
    )
    line = encode_record_with_raw_json(chunks.columns, "embedding", "embedding")
    return encoded.where(isnotnull("embedding")).select(line.alias("line"))


def embed_points(points: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed each point's payload text into ``vector``, which is null where encoding fails."""
    return with_embedding(points, "payload.chunk", encoder, "vector")


def filter_valid_questions(questions: DataFrame) -> DataFrame:
    """Return the non-blank questions without trimming them."""
    return questions.where(has_text("question"))


def embed_questions(questions: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed each question's text into ``query_vector``."""
    return with_embedding(questions, "question", encoder, "query_vector")


def find_pending_chunks(
    chunks: DataFrame, embedded: DataFrame, dim: int = DIMENSION
) -> DataFrame:
    """Return passages with fewer valid embeddings than input rows, along with the counts."""
    valid = embedded.where(is_valid("embedding", dim))
    completed = valid.select(*PAYLOAD_FIELDS, lit(True).alias("done"))
    expected = chunks.select(*PAYLOAD_FIELDS, lit(False).alias("done"))
    return (
        prepare_chunks(expected.unionByName(completed))
        .groupBy(*PAYLOAD_FIELDS)
        .agg(count_if(~col("done")).alias("n_wanted"), count_if("done").alias("n_done"))
        .withColumn("n_pending", col("n_wanted") - col("n_done"))
        .where(col("n_pending") > 0)
    )


def _encode_distinct(
    encoder: Encoder, column: pa.Array, batch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a column's distinct texts and return the vectors and each row's index into them."""
    dict_encoded = column.dictionary_encode()
    texts = dict_encoded.dictionary.to_pylist()
    vectors = np.empty((len(texts), encoder.dim), np.float32)
    for start in range(0, len(texts), batch_size):
        batch = slice(start, start + batch_size)
        vectors[batch] = _encode_or_skip(encoder, texts[batch])
        all_failed = np.isnan(vectors[batch, 0]).all()
        if (
            all_failed
            and np.isnan(_encode_or_skip(encoder, [_HEALTH_CHECK_TEXT])).any()
        ):
            raise ModelUnavailable(
                f"{encoder.name} fails on every text, even a plain one"
            )
    return vectors, np.asarray(dict_encoded.indices)


def _encode_or_skip(encoder: Encoder, texts: Sequence[str]) -> np.ndarray:
    """Encode a batch, retrying texts individually on failure. Failed texts get NaN vectors."""
    try:
        vectors = np.array(encoder.encode(texts), np.float32)
    except (ModelUnavailable, MemoryError):
        raise
    except Exception as error:
        if len(texts) > 1:
            return np.vstack([_encode_or_skip(encoder, [text]) for text in texts])
        log.warning(
            "%s failed on the text starting %.60r: %s", encoder.name, texts[0], error
        )
        return np.full((1, encoder.dim), np.nan)
    if vectors.shape != (len(texts), encoder.dim):
        raise ValueError(
            f"{encoder.name} gave shape {vectors.shape}, not dimension {encoder.dim}"
        )
    for row in np.flatnonzero(~np.isfinite(vectors).all(axis=1)):
        log.warning(
            "%s gave a non-finite vector for the text %.60r", encoder.name, texts[row]
        )
        vectors[row] = np.nan
    return vectors
