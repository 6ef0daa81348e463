"""Split expensive work into batches so that an interruption loses only the current batch."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod

from passagemill.plans.scratch import new_scratch_path
from passagemill.plans.sizing import core_count

# Maximum partition directories per write. Oversized partitions are split recursively.
_FOLDERS_PER_SPLIT = 1024


def instalments(
    df: DataFrame, key: str, batch_size: int | None, max_input_rows: float = math.inf
) -> Iterator[DataFrame]:
    """Hash-partition ``df`` by ``key`` into disjoint batches of about ``batch_size`` rows.

    If ``batch_size`` is None or the known upper bound ``max_input_rows`` fits in one batch, yield
    ``df`` unchanged without counting it.
    """
    if batch_size is None or max_input_rows <= batch_size:
        yield df
    elif n_batches := math.ceil(df.count() / batch_size):
        yield from _split(df, pmod(F.hash(key), lit(n_batches)), range(n_batches))


def _split(df: DataFrame, batch_id: Column, batch_ids: range) -> Iterator[DataFrame]:
    if len(batch_ids) == 1:
        yield df
        return
    spark = df.sparkSession
    batches_per_dir = math.ceil(len(batch_ids) / _FOLDERS_PER_SPLIT)
    path = new_scratch_path(spark, "instalments")
    assigned_df = df.withColumn(
        "_folder", floor((batch_id - batch_ids.start) / batches_per_dir)
    )
    assigned_df.hint("rebalance", "_folder").write.partitionBy("_folder").parquet(path)
    staged_df = spark.read.schema(assigned_df.schema).parquet(path)
    for dir_id, start in enumerate(range(0, len(batch_ids), batches_per_dir)):
        partition_df = staged_df.where(col("_folder") == dir_id).drop("_folder")
        # Repartition because one directory has too few row groups to saturate a large cluster.
        partition_df = partition_df.repartition(core_count(spark))
        yield from _split(
            partition_df, batch_id, batch_ids[start : start + batches_per_dir]
        )
