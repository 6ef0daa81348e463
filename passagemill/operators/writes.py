"""Validate and deduplicate late-arriving and repeated point writes using last-write-wins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from passagemill.defaults import DIMENSION
from passagemill.functions.vectors import is_valid
from passagemill.plans.sizing import ids_fit_broadcast

# Writes to the same point are ordered by these columns, and the latest takes precedence.
_WRITE_ORDER_COLUMNS = ("sent_at", "write_id")


def find_invalid_writes(writes: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Return writes with an invalid vector, deduplicated by ``write_id``."""
    return writes.where(~is_valid("vector", dim)).dropDuplicates(["write_id"])


def get_latest_valid_writes(writes: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Return the latest valid write per point. Hot keys are pre-aggregated before the shuffle."""
    payload = struct(*(name for name in writes.columns if name != "point_id"))
    return (
        writes.where(is_valid("vector", dim))
        .groupBy("point_id")
        .agg(max_by(payload, struct(*_WRITE_ORDER_COLUMNS)).alias("write"))
        .select("point_id", "write.*")
    )


def find_unapplied_writes(
    writes: DataFrame, stored_points: DataFrame, dim: int = DIMENSION
) -> DataFrame:
    """Return each point's latest valid write, unless it or a newer one is already applied.

    For a small batch, a broadcast semi join filters out unaffected points before the shuffle.
    """
    written = stored_points.where(isnotnull("write_id"))
    if ids_fit_broadcast(writes.sparkSession, writes.count()):
        written = written.join(broadcast(writes.select("point_id")), "point_id", "semi")
    write_order = struct(*_WRITE_ORDER_COLUMNS)
    applied = written.select(
        col("point_id").alias("applied_to"), write_order.alias("applied")
    )
    is_stale = [col("point_id") == col("applied_to"), write_order <= col("applied")]
    return get_latest_valid_writes(writes, dim).join(applied, is_stale, "anti")


def with_action(after: DataFrame, before: DataFrame) -> DataFrame:
    """Compare two snapshots and add an ``action`` column: inserted, replaced or untouched."""
    previous = before.select("point_id", struct("write_id").alias("earlier"))
    action = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier.write_id") == col("write_id"), "untouched")
        .otherwise("replaced")
    )
    # Most points in a collection have never received a write and can skip the join.
    unwritten = after.where(isnull("write_id")).withColumn("action", lit("untouched"))
    written = after.where(isnotnull("write_id")).join(previous, "point_id", "left")
    return unwritten.unionByName(written.withColumn("action", action).drop("earlier"))
