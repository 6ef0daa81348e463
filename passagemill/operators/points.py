"""Convert embedded records to points, and validate both."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    min_by,
    nullif,
    size,
    struct,
    uuid,
    when,
)

from passagemill.functions.json_values import digest
from passagemill.functions.text import or_empty
from passagemill.functions.vectors import is_finite, norm
from passagemill.schemas import PAYLOAD_FIELDS


def content_id() -> Column:
    """Hash a passage, its paper's metadata and its ``chunk_idx`` into a deterministic point id."""
    return digest(*PAYLOAD_FIELDS, "chunk_idx")


def to_points(
    embedded: DataFrame, ids: Literal["content", "random"] = "content"
) -> DataFrame:
    """Convert embedded records to points.

    Content ids make a load reproducible, but duplicate records then share an id and must be
    deduplicated before they are written. Random UUIDs give every record a unique point id.
    """
    if "chunk_idx" not in embedded.columns:
        embedded = embedded.withColumn("chunk_idx", lit(None).cast("int"))
    return embedded.select(
        {"content": content_id, "random": uuid}[ids]().alias("point_id"),
        col("embedding").alias("vector"),
        struct(*PAYLOAD_FIELDS).alias("payload"),
        "chunk_idx",
    )


def chunks_to_points(chunks: DataFrame) -> DataFrame:
    """Convert already deduplicated passages to points with content ids and no vectors."""
    return to_points(chunks.withColumn("embedding", lit(None))).drop("vector")


def flatten_points(points: DataFrame, *fields: str) -> DataFrame:
    """Select the id, vector and given payload fields (all by default) as top-level columns."""
    payload_cols = (f"payload.{field}" for field in fields or PAYLOAD_FIELDS)
    return points.select("point_id", "vector", *payload_cols)


def infer_embedding_dimension(embedded: DataFrame) -> int | None:
    """Return the dimension of the first non-empty embedding by ``line_no``, if there is one."""
    non_empty = embedded.where(size("embedding") > 0)
    return non_empty.agg(min_by(size("embedding"), "line_no")).first()[0]


def vector_dimension(points: DataFrame) -> int | None:
    """Return the common vector dimension, or None if there are no points. Raise on a mismatch."""
    min_dim, max_dim = points.agg(
        F.min(array_size("vector")), F.max(array_size("vector"))
    ).first()
    if min_dim != max_dim:
        raise ValueError(
            f"Vectors differ in dimension, from {min_dim} to {max_dim} values"
        )
    return min_dim


def with_validation_errors(embedded: DataFrame, dim: int | None) -> DataFrame:
    """Add a rejection ``reason`` (null if valid), plus ``missing`` and ``n_values`` diagnostics."""
    missing = (when(isnull(field), field) for field in (*PAYLOAD_FIELDS, "embedding"))
    reason = (
        when(size("missing") > 0, "missing_field")
        .when(~col("n_values").eqNullSafe(dim), "wrong_dimension")
        .when(~is_finite("embedding"), "not_finite")
    )
    details = {
        "missing": array_compact(array(*missing)),
        "n_values": array_size("embedding"),
    }
    return embedded.withColumns(details).withColumn("reason", reason)


def describe_points(points: DataFrame) -> DataFrame:
    """Compute data quality statistics per vector dimension. A healthy collection yields one row."""
    vector_norm = col("length")
    finite = coalesce(vector_norm < float("inf"), lit(False))
    usable_norm = when(finite & (vector_norm > 0), vector_norm)
    point_stats = points.select(
        array_size("vector").alias("dim"),
        norm("vector").alias("length"),
        (or_empty("payload.chunk") == "").alias("no_text"),
        nullif("payload.id", lit("")).alias("paper"),
    )
    return point_stats.groupBy("dim").agg(
        count("*").alias("n_points"),
        count_if(~finite).alias("n_not_finite"),
        count_if(vector_norm == 0).alias("n_zero"),
        count_if("no_text").alias("n_no_text"),
        count_distinct("paper").alias("n_papers"),
        F.min(usable_norm).alias("min_norm"),
        F.max(usable_norm).alias("max_norm"),
    )
