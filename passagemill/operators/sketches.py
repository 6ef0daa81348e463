"""Single-pass approximate aggregations that shuffle sketches instead of raw text."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    length,
    percentile_approx,
    when,
    xxhash64,
)

from passagemill.functions.text import normalize_question, or_empty
from passagemill.operators.embedding import filter_valid_questions
from passagemill.plans.sizing import limit_partitions

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch of m entries overcounts by at most 3.5 N / m.
_SKETCH_ERROR_FACTOR = 3.5


def profile_chunks(chunks: DataFrame) -> DataFrame:
    """Count chunks per year and estimate distinct papers, distinct texts and length percentiles."""
    length_percentiles = percentile_approx(
        length("chunk"), [0.5, 0.99], _QUANTILE_ACCURACY
    )
    return (
        limit_partitions(chunks.where(col("chunk") != ""))
        .groupBy(or_empty("year").alias("year"))
        .agg(
            count("*").alias("n_chunks"),
            _estimate_distinct("id").alias("n_papers"),
            _estimate_distinct("chunk").alias("n_texts"),
            length_percentiles[0].alias("median_chars"),
            length_percentiles[1].alias("p99_chars"),
        )
    )


def find_frequent_questions(
    asks: DataFrame, support: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find all questions with relative frequency at least ``support``, ignoring case and spacing.

    ``n_asks`` is accurate to within ``error * n_total``. Questions with a frequency below
    ``support - 2 * error`` are never returned.
    """
    threshold = support - error
    max_tracked = math.ceil(_SKETCH_ERROR_FACTOR / error)
    top_k = expr(
        f"approx_top_k(question, {math.ceil(1 / (threshold - error))}, {max_tracked})"
    )
    questions = filter_valid_questions(asks).select(
        normalize_question("question").alias("question")
    )
    return (
        limit_partitions(questions)
        .agg(top_k.alias("top"), count("*").alias("n_total"))
        .select(inline("top").alias("question", "n_asks"), "n_total")
        .where(col("n_asks") >= threshold * col("n_total"))
    )


def _estimate_distinct(column: str) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _REGISTER_BITS))
