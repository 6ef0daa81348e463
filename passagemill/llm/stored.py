"""Narrow intermediate results that are materialized once, with counts observed in the same pass."""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, struct

from passagemill.plans.key_filter import KeyBloomFilter, estimate_false_positive_rate
from passagemill.plans.scratch import materialize, eager_shuffle_cleanup
from passagemill.plans.sizing import broadcast_if_small, core_count, ids_fit_broadcast
from passagemill.plans.skew import skew_join

ROWS_PER_TASK = 1_000_000
# Number of small structs in an array that take up as much space as one row.
_ITEMS_PER_ROW = 4
# A Bloom filter that passes more than this fraction of a table is not worth its cost.
_MAX_FILTER_PASS_RATE = 0.5


class Stored:
    """Checkpointed ``rows``, coalesced to only as many partitions as needed, and their ``count``.

    ``counts`` holds the number of rows matching each named condition. Elements of ``list_column``
    count towards the size estimate.
    """

    def __init__(
        self, rows: DataFrame, list_column: str | None = None, **conditions: Column
    ):
        n_items = size(list_column) if list_column else lit(0)
        condition_counts = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        observation = Observation()
        totals = count("*").alias("rows"), F.sum(n_items).alias("items")
        with eager_shuffle_cleanup(rows.sparkSession):
            rows = materialize(rows.observe(observation, *totals, *condition_counts))
        self.counts = observation.get
        self.count = observation.get["rows"]
        self._size = self.count + (self.counts["items"] or 0) // _ITEMS_PER_ROW
        n_partitions = max(
            core_count(rows.sparkSession), math.ceil(self._size / ROWS_PER_TASK)
        )
        self.rows = rows.coalesce(n_partitions)

    @property
    def side(self) -> DataFrame:
        """The rows as a join input, broadcast when small to avoid shuffling the other side."""
        return broadcast_if_small(self.rows, self._size)

    def fetch(self, df: DataFrame, *key: str) -> DataFrame:
        """Inner join with a much larger DataFrame, minimizing the shuffle of its unmatched rows."""
        df = df if self._fits_broadcast() else self.thin_out(df, *key)
        return skew_join(self.side, df, *key, how="inner")

    def thin_out(self, df: DataFrame, *key: str) -> DataFrame:
        """Prefilter ``df`` without a shuffle, dropping most rows whose ``key`` has no match."""
        if self._fits_broadcast():
            return skew_join(df, self.side.select(*key), *key, how="left_semi")
        if self._fits_filter():
            return KeyBloomFilter(self.rows, key, self.count).passing(df)
        return df

    def add_to(self, df: DataFrame, key: str, output: str) -> DataFrame:
        """Left join the stored rows onto ``df``, matching its ``key`` to their first column.

        The remaining columns are added as the struct ``output``. When most of ``df`` has no match,
        a Bloom filter lets those rows bypass the shuffle.
        """
        key_column, *value_columns = self.rows.columns
        columns = col(key_column).alias(key), struct(*value_columns).alias(output)
        lookup_df = self.side.select(*columns)
        use_bloom_filter = self._fits_filter() and not self._fits_broadcast()
        if not use_bloom_filter or self.count > _MAX_FILTER_PASS_RATE * df.count():
            return skew_join(df, lookup_df, key)
        bloom_filter = KeyBloomFilter(lookup_df, [key], self.count)
        null_struct = lit(None).cast(lookup_df.schema[output].dataType)
        unmatched_df = bloom_filter.failing(df).withColumn(output, null_struct)
        return skew_join(bloom_filter.passing(df), lookup_df, key).union(unmatched_df)

    def _fits_broadcast(self) -> bool:
        return ids_fit_broadcast(self.rows.sparkSession, self._size)

    def _fits_filter(self) -> bool:
        return estimate_false_positive_rate(self.count) <= _MAX_FILTER_PASS_RATE
