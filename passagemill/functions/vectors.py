"""Validation, hashing and similarity functions for vector columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    coalesce,
    concat,
    greatest,
    lit,
    lpad,
    size,
    xxhash64,
)

from passagemill.defaults import DIMENSION
from passagemill.kernels.vectors import (
    Vectors,
    lengths,
    paired_cosines,
    round_scores,
    scatter,
)


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is non-null and has no null, NaN or infinity. Empty vectors pass."""
    # array_contains returns null, not false, when there is no match and the array has a null.
    no_nan_or_null = ~array_contains(vector, lit(float("nan")).cast("float"))
    max_abs = greatest(array_max(vector), -array_min(vector), lit(0.0))
    return coalesce(no_nan_or_null & (max_abs < float("inf")), lit(False))


def is_valid(vector: Column | str, dim: int = DIMENSION) -> Column:
    """Check that the vector has exactly ``dim`` finite values, as a collection requires."""
    return array_size(vector).eqNullSafe(dim) & is_finite(vector)


def is_usable(vector: Column | str, dim: int = DIMENSION) -> Column:
    """Check that the vector is valid and nonzero, so that cosine similarity is defined."""
    return is_valid(vector, dim) & ((array_max(vector) > 0) | (array_min(vector) < 0))


def norm(vector: Column | str) -> Column:
    """Return the L2 norm in double precision: NaN if an element is null, 0 if there are none.

    Spark interprets ``aggregate`` element by element, which is slower than an Arrow UDF round trip.
    """

    @arrow_udf("double")
    def l2_norm(vectors: pa.Array) -> pa.Array:
        return pa.array(lengths(vectors))

    return l2_norm(vector)


def vector_hash(vector: Column | str, *extra_cols: Column | str) -> Column:
    """Return a 128-bit hash of a vector and any extra columns, for use as a compact surrogate key.

    All NaNs hash equally, and -0 hashes as 0. Null values are skipped.
    """
    hashes = xxhash64(vector, *extra_cols), xxhash64(size(vector), vector, *extra_cols)
    return concat(*(lpad(F.hex(hash64), 16, "0") for hash64 in hashes))


def cosine_similarity(
    left: Column | str, right: Column | str, dim: int = DIMENSION, rounded: bool = True
) -> Column:
    """Return the cosine similarity, by default rounded; null if either vector is invalid or zero."""

    @arrow_udf("double")
    def cosine(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        a = Vectors.usable(left_batch, dim)
        b = Vectors.usable(right_batch, dim)
        rows, a_idx, b_idx = np.intersect1d(
            a.rows, b.rows, assume_unique=True, return_indices=True
        )
        scores = paired_cosines(a, a_idx, b, b_idx)
        return scatter(
            pa.array(round_scores(scores) if rounded else scores), rows, len(left_batch)
        )

    return cosine(left, right)
