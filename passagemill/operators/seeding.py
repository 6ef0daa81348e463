"""Random centroid initialization for k-means."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    row_number,
)

from passagemill.defaults import DIMENSION
from passagemill.kernels.vectors import Vectors, scatter
from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import broadcast_if_small

# Unit vectors that are equal after quantization at this resolution count as the same direction.
_DIRECTION_QUANTIZATION_STEPS = 10_000
_EXTRA_SAMPLES = 100


def sample_distinct_directions(
    points: DataFrame, n_samples: int | None, seed: int, dim: int = DIMENSION
) -> DataFrame:
    """Sample up to ``n_samples`` vectors with distinct directions, each with a 0-based ``number``.

    If ``n_samples`` is None, use the square root of the number of usable points. The sample depends
    only on the vectors and the seed, and duplicates do not increase a vector's sampling probability.
    """
    keyed = points.select(
        _direction_sample_key("vector", seed, dim).alias("lot"), "vector"
    )
    n_usable, n_directions = keyed.agg(
        count("lot"), approx_count_distinct("lot")
    ).first()
    if n_samples is None:
        n_samples = math.ceil(math.sqrt(n_usable))
    # Sample the smallest keys. Pre-filter to about twice the sample size to limit the shuffle.
    candidates = keyed.where(
        col("lot") * n_directions <= 2 * n_samples + _EXTRA_SAMPLES
    )
    candidates = materialize(
        candidates.groupBy("lot").agg(F.min("vector").alias("vector"))
    )
    sampled_keys = candidates.select("lot").orderBy("lot").limit(n_samples)
    ranked = sampled_keys.withColumn(
        "number", row_number().over(Window.orderBy("lot")) - 1
    )
    return candidates.join(broadcast_if_small(ranked, n_samples), "lot").select(
        "number", "vector"
    )


def _direction_sample_key(vector_col: str, seed: int, dim: int) -> Column:
    """Hash a vector to a scale-invariant sampling key from 0 to 1, or null if it is unusable."""

    @arrow_udf("double")
    def hash_direction(column: pa.Array) -> pa.Array:
        vectors = Vectors.usable(column, dim)
        quantized = np.rint(vectors.unit() * _DIRECTION_QUANTIZATION_STEPS).astype(
            np.int64
        )
        multipliers = np.random.default_rng(seed).integers(1 << 63, size=dim) | 1
        hashes = (quantized @ multipliers).view(np.uint64)
        return scatter(pa.array(hashes / 2.0**64), vectors.rows, len(column))

    # Catalyst would inline a deterministic UDF call into every downstream filter on its result.
    return hash_direction.asNondeterministic()(vector_col)
