"""Joins and window functions that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lit,
    max_by,
    row_number,
    size,
    spark_partition_id,
    struct,
    when,
)

from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import (
    WINDOW_ROWS,
    broadcast_if_small,
    has_at_most_rows,
    get_shuffle_partitions,
    get_size_limit,
    max_broadcast_vector_rows,
)


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with few rows per key.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffles
    and no downstream operator relies on the join's partitioning. A null-safe join is partitioned
    differently from any adjacent ``groupBy`` or regular join, which ensures both conditions hold.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_join_vectors(
    rows: DataFrame, lookup_df: DataFrame, key: str, vector_col: str, dim: int
) -> DataFrame:
    """Add ``vector_col`` using ``skew_join``, setting it to null unless its length is ``dim``.

    A sort-merge join spills vectors from both sides, so a shuffle hash join is used instead when
    the lookup table's average partition fits the size limit. ``rows`` is then the streamed side.
    """
    fits_hash_join = has_at_most_rows(
        lookup_df,
        get_shuffle_partitions(rows.sparkSession)
        * max_broadcast_vector_rows(lookup_df, vector_col, dim),
    )
    lookup_df = lookup_df.select(
        key, when(size(vector_col) == dim, col(vector_col)).alias(vector_col)
    )
    return skew_join(
        rows, lookup_df.hint("shuffle_hash") if fits_hash_join else lookup_df, key
    )


def fetch(rows: DataFrame, lookup_df: DataFrame, *join_keys: str) -> DataFrame:
    """Run an inner ``skew_join`` against a lookup table that may be far larger than ``rows``.

    ``rows`` is materialized and counted first. If it is small enough to broadcast, the lookup
    table is scanned but not shuffled.
    """
    rows = materialize(rows)
    return skew_join(
        broadcast_if_small(rows, rows.count()), lookup_df, *join_keys, how="inner"
    )


def with_row_number(
    rows: DataFrame, key: str, order: Sequence[Column | str], output: str
) -> DataFrame:
    """Add a skew-tolerant, 1-based row number per non-null key. ``order`` must be a total order."""
    rows = materialize(rows)
    if _fits_one_task(rows):
        return rows.withColumn(
            output, row_number().over(Window.partitionBy(key).orderBy(*order))
        )
    partitioned = _slice(rows, key, order)
    offsets = _compute_partition_carryover(
        partitioned, key, count("*"), F.sum("_summary")
    )
    local_row_number = row_number().over(
        Window.partitionBy(key, "_slice").orderBy(*order)
    )
    return (
        partitioned.join(offsets, [key, "_slice"], "left")
        .withColumn(output, local_row_number + coalesce("_carried", lit(0)))
        .drop("_slice", "_carried")
    )


def with_lag(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    value_cols: Sequence[str],
    output: str,
) -> DataFrame:
    """Add a struct of ``value_cols`` from the previous row with the same non-null key, or null."""
    rows = materialize(rows)
    value = struct(*value_cols)
    if _fits_one_task(rows):
        return rows.withColumn(
            output, lag(value).over(Window.partitionBy(key).orderBy(*order))
        )
    partitioned = _slice(rows, key, order)
    boundary_values = _compute_partition_carryover(
        partitioned, key, max_by(value, struct(*order)), last("_summary")
    )
    local_lag = lag(value).over(Window.partitionBy(key, "_slice").orderBy(*order))
    return (
        partitioned.join(boundary_values, [key, "_slice"], "left")
        .withColumn(output, coalesce(local_lag, "_carried"))
        .drop("_slice", "_carried")
    )


def _fits_one_task(rows: DataFrame) -> bool:
    return has_at_most_rows(rows, get_size_limit(rows.sparkSession, WINDOW_ROWS))


def _slice(rows: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add the partition ID. A hot key spans multiple partitions."""
    partitioned = rows.repartitionByRange(col(key), *order)
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _compute_partition_carryover(
    partitioned: DataFrame, key: str, partial_agg: Column, running_agg: Column
) -> DataFrame:
    """For each key and partition, compute the key's running aggregate over preceding partitions.

    Only a partition's first key can appear in earlier partitions, so the broadcast has at most
    one row per partition.
    """
    preceding = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partials = partitioned.groupBy(key, "_slice").agg(partial_agg.alias("_summary"))
    carryover = partials.select(
        key, "_slice", running_agg.over(preceding).alias("_carried")
    )
    return broadcast(carryover.where(col("_carried").isNotNull()))
