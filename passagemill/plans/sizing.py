"""Size checks for broadcast decisions and task parallelism."""

import math
import pickle
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, size
from pyspark.sql.types import FloatType

T = TypeVar("T")

BROADCAST_BYTES = "spark.passagemill.broadcastBytes"
TILE_ROWS = "spark.passagemill.tileRows"
WINDOW_ROWS = "spark.passagemill.windowRows"
_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 256 << 20,
    TILE_ROWS: 16_384,
    WINDOW_ROWS: 2_000_000,
}

# Estimated size of one row of IDs in a broadcast hash table.
_ID_ROW_BYTES = 256

_MIN_TASK_BYTES = 128 << 10
# Spark's file splits are at least 4 MB, so half that much input per core idles half the cores.
_HALF_SPLIT_BYTES = 2 << 20
_ROW_GROUP_BYTES = 128 << 20
_SUMMARY_TASKS = 4096
_SUMMARY_TASKS_PER_CORE = 4


def get_size_limit(spark: SparkSession, conf_key: str) -> int:
    """Read a size limit from the session config, falling back to its default."""
    return int(spark.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def core_count(spark: SparkSession) -> int:
    """Return the number of concurrent tasks, as given by the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def max_broadcast_vector_rows(
    df: DataFrame, vector_col: str, dim: int, n_ids: int = 0
) -> int:
    """Return the broadcast row limit for rows that hold a vector and a list of ``n_ids`` IDs."""
    element_bytes = (
        4 if df.schema[vector_col].dataType.elementType == FloatType() else 8
    )
    row_bytes = _ID_ROW_BYTES + element_bytes * dim + 8 * n_ids
    return get_size_limit(df.sparkSession, BROADCAST_BYTES) // row_bytes


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Check for at most ``max_rows`` rows, reading no columns and stopping at the first extra."""
    return df.select().offset(max_rows).isEmpty()


def ids_fit_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Check whether ``n_rows`` rows of IDs fit within the broadcast limit."""
    return n_rows * _ID_ROW_BYTES <= get_size_limit(spark, BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` rows of IDs fit the limit; otherwise return ``df``."""
    return broadcast(df) if ids_fit_broadcast(df.sparkSession, n_rows) else df


def collect_vectors_if_small(
    df: DataFrame, vector_col: str, dim: int
) -> pa.Table | None:
    """Collect rows with vectors of length ``dim``; return None if ``df`` is too big to broadcast."""
    fits_broadcast = has_at_most_rows(
        df, max_broadcast_vector_rows(df, vector_col, dim)
    )
    return df.where(size(vector_col) == dim).toArrow() if fits_broadcast else None


def share(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a bounded-size value and return a getter that unpickles it once per Python worker."""
    broadcast_var = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> T:
        cache = broadcast_var.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]

    return get_value


def repartition_if_small(df: DataFrame, for_model: bool = False) -> DataFrame:
    """Repartition an input that is too small to use all cores; otherwise return it unchanged.

    Model inference costs far more than a shuffle, so ``for_model`` also repartitions inputs that
    have enough splits but may have too few row groups to fill them.
    """
    n_cores = core_count(df.sparkSession)
    input_bytes = _estimate_input_bytes(df)
    n_tasks = min(n_cores, math.ceil(input_bytes / _MIN_TASK_BYTES))
    threshold_bytes = n_cores * (_ROW_GROUP_BYTES if for_model else _HALF_SPLIT_BYTES)
    return (
        df.repartition(n_tasks) if n_tasks > 1 and input_bytes < threshold_bytes else df
    )


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce partitions to limit the number of per-task partial aggregates to merge."""
    cluster_tasks = _SUMMARY_TASKS_PER_CORE * core_count(df.sparkSession)
    return df.coalesce(max(_SUMMARY_TASKS, cluster_tasks))


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum Spark's size estimates for all source relations in the analyzed plan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
