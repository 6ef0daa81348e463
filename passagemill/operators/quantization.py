"""Product quantization: train a codec on a collection's vectors and encode them compactly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, isnotnull

from passagemill.defaults import DIMENSION, TOP_K
from passagemill.functions.vectors import cosine_similarity
from passagemill.kernels.vectors import Vectors, scatter, to_lists
from passagemill.models.codec import Codec
from passagemill.operators.hits import rank_hits
from passagemill.operators.neighbours import filter_by_cells, nearest
from passagemill.operators.seeding import sample_distinct_directions
from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import broadcast_if_small, ids_fit_broadcast, share
from passagemill.plans.skew import skew_join
from passagemill.plans.training import TrainingSet

VALUES_PER_BYTE = 4
_BYTE_VALUES = 256


def fit_codec(
    points: DataFrame, n_iter: int = 4, seed: int = 0, dim: int = DIMENSION
) -> Codec:
    """Run k-means on all subspaces of the unit vectors at once, in one full pass per iteration."""
    if dim % VALUES_PER_BYTE:
        raise ValueError(
            f"The dimension must be a multiple of {VALUES_PER_BYTE}, not {dim}"
        )
    with TrainingSet(points.select("vector")) as data:
        sample = (
            sample_distinct_directions(data.rows, _BYTE_VALUES, seed, dim)
            .toArrow()
            .sort_by("number")
        )
        unit_vectors = Vectors.usable(sample["vector"], dim).unit(np.float32)
        centroids = np.resize(unit_vectors, (_BYTE_VALUES, dim))
        codec = Codec(
            centroids.reshape(_BYTE_VALUES, -1, VALUES_PER_BYTE).swapaxes(0, 1).copy()
        )
        for _ in range(n_iter):
            codec = _update_codebooks(codec, data)
    return codec


def encode_vectors(points: DataFrame, codec: Codec) -> DataFrame:
    """Quantize each usable point's unit vector to a ``code`` and add its ``squared_error``."""
    shared_codec = share(points.sparkSession, codec)

    @arrow_udf("code binary, squared_error double")
    def encode(column: pa.Array) -> pa.Array:
        model = shared_codec()
        vectors = Vectors.usable(column, model.dim)
        unit_vectors = vectors.unit()
        codes = model.encode(unit_vectors)
        errors = ((model.decode(codes) - unit_vectors) ** 2).sum(axis=1)
        packed = pa.array([code.tobytes() for code in codes], pa.binary())
        encoded = pa.StructArray.from_arrays(
            [packed, errors], ["code", "squared_error"]
        )
        return scatter(encoded, vectors.rows, len(column))

    # Catalyst would duplicate a deterministic UDF call in the filter on its result.
    encoded = points.withColumn("coded", encode.asNondeterministic()("vector"))
    return encoded.where(isnotnull("coded")).select(
        *points.drop("vector").columns, "coded.*"
    )


def decode_vectors(
    encoded: DataFrame, codec: Codec, output_col: str = "decoded"
) -> DataFrame:
    """Add the vector reconstructed from each ``code``."""
    decode = arrow_udf(_make_decoder(encoded.sparkSession, codec), "array<float>")
    return encoded.withColumn(output_col, decode("code"))


def shortlist_by_code(
    questions: DataFrame, codes: DataFrame, codec: Codec, size: int
) -> DataFrame:
    """Find each question's nearest codes in one scan. Decoded vectors never enter the JVM."""
    points = codes.drop("squared_error").withColumnRenamed("code", "vector")
    decode = _make_decoder(codes.sparkSession, codec)
    return nearest(questions, points, size, dim=codec.dim, decode=decode)


def search_codes(
    questions: DataFrame,
    codes: DataFrame,
    codec: Codec,
    entries: DataFrame,
    k: int = TOP_K,
    shortlist_size: int = 5 * TOP_K,
) -> DataFrame:
    """Find each question's approximate top ``k``: shortlist by code, then re-rank by exact cosine.

    ``codes`` must be built from the ``entries`` of a cell index and retain their ``cell_id``, so
    the original vectors can be read from only the shortlisted cells.
    """
    shortlist = materialize(
        shortlist_by_code(questions, codes, codec, shortlist_size).drop("score", "rank")
    )
    count = shortlist.count()
    if ids_fit_broadcast(codes.sparkSession, count):
        entries = filter_by_cells(
            entries, shortlist.select("cell_id").distinct().toArrow()["cell_id"]
        )
    vectors = entries.select("point_id", "vector")
    pairs = skew_join(
        broadcast_if_small(shortlist, count), vectors, "point_id", how="inner"
    )
    pairs = pairs.join(questions.select("question_id", "query_vector"), "question_id")
    score = cosine_similarity("query_vector", "vector", codec.dim).alias("score")
    hits = rank_hits(pairs.select("question_id", "point_id", score), k)
    return hits.select("question_id", "rank", "point_id", "score")


def _make_decoder(spark: SparkSession, codec: Codec) -> Callable[[pa.Array], pa.Array]:
    shared_codec = share(spark, codec)

    def decode(column: pa.Array) -> pa.Array:
        model = shared_codec()
        codes = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
        return to_lists(model.decode(codes.reshape(-1, model.parts)))

    return decode


def _update_codebooks(codec: Codec, data: TrainingSet) -> Codec:
    """Set each centroid to the mean of its subvectors, leaving empty clusters unchanged."""
    shared_codec = share(data.rows.sparkSession, codec)

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        model = shared_codec()
        unit_vectors = Vectors.usable(batch["vector"], model.dim).unit(np.float32)
        centroid_ids = (
            model.encode(unit_vectors) + np.arange(model.parts) * _BYTE_VALUES
        ).ravel()
        for sums, weights in zip(
            acc, [*unit_vectors.reshape(-1, VALUES_PER_BYTE).T, None], strict=True
        ):
            sums += np.bincount(centroid_ids, weights, len(sums))

    totals = data.add_up(accumulate, (VALUES_PER_BYTE + 1, codec.parts * _BYTE_VALUES))
    totals = totals.T.reshape(codec.parts, _BYTE_VALUES, -1)
    sums = totals[:, :, :-1]
    counts = totals[:, :, -1:]
    means = np.where(counts > 0, sums / np.maximum(counts, 1), codec.codebooks)
    return Codec(np.ascontiguousarray(means, np.float32))
