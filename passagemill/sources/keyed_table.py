"""A merge-on-read Parquet table with upserts and snapshot isolation for readers."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnull, lit
from pyspark.sql.types import StructType

from passagemill.plans.counting import RowCounts
from passagemill.plans.key_filter import KeyBloomFilter, estimate_false_positive_rate
from passagemill.plans.sizing import ids_fit_broadcast
from passagemill.sources import files

# Deltas are compacted into a new snapshot once they exceed this fraction of the table. Each version
# directory also counts as a fixed number of rows to account for the cost of listing it.
_COMPACTION_RATIO = 0.25
_FOLDER_ROWS = 10_000
_MIN_ROWS_TO_COMPACT = 300_000
# Compaction also runs when the Bloom filter of changed keys would exceed this false positive rate.
_MAX_FALSE_POSITIVE_RATE = 0.03


class _Version(NamedTuple):
    number: int
    kind: str
    rows: int


class KeyedTable:
    """A table with a unique, non-null key, stored as a snapshot plus subsequent deltas.

    Each write goes to a new ``version=N`` directory and becomes visible when the next numbered file
    in ``_commits`` lists it as live. Files are never modified or deleted, so write cost scales with
    the size of the change, interrupted writes are invisible, and a DataFrame keeps seeing the table
    as of the time it was read. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return files.exists(self.spark, self._commit_path(1))

    def last_commit(self) -> int:
        """Return the latest commit number, which increases with every change, or 0 if none."""
        return _find_latest_version(
            0, lambda number: files.exists(self.spark, self._commit_path(number))
        )

    def read(self) -> DataFrame:
        """Return the current rows.

        If there are too many changed keys to broadcast, only the rows that pass a Bloom filter of
        those keys are joined, so the bulk of the table is never shuffled.
        """
        live_versions = self._live_versions()
        df = self._scan(live_versions)
        merges = [version for version in live_versions if version.kind == "merge"]
        if not merges:
            return df.select(*self.schema.names)
        latest_versions_df = (
            self._scan(merges).groupBy(*self.key).agg(F.max("version").alias("_newest"))
        )
        n_changes = sum(merge.rows for merge in merges)
        if ids_fit_broadcast(self.spark, n_changes):
            return self._current(df, broadcast(latest_versions_df))
        changed_keys_filter = KeyBloomFilter(self._scan(merges), self.key, n_changes)
        unchanged_df = changed_keys_filter.failing(df).select(*self.schema.names)
        return unchanged_df.union(
            self._current(changed_keys_filter.passing(df), latest_versions_df)
        )

    def count(self) -> int:
        """Return the row count, using commit metadata unless there are merges to resolve."""
        live_versions = self._live_versions()
        if any(version.kind == "merge" for version in live_versions):
            return self.read().count()
        return sum(version.rows for version in live_versions)

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        return self._commit("snapshot", rows)

    def append(self, rows: DataFrame) -> int:
        """Append rows whose keys are known to be new and return the number of rows written."""
        return self._change("append", rows)

    def merge(self, rows: DataFrame, deleted: DataFrame | None = None) -> int:
        """Atomically upsert ``rows`` and remove the ``deleted`` keys. The two must not share keys.

        Returns the number of keys written or removed.
        """
        if not self.exists():
            return self.append(rows)
        if deleted is not None:
            tombstones_df = deleted.select(*self.key, lit(True).alias("_deleted"))
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        return self._change("merge", rows)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, safe to delete once no reader needs them."""
        live = {version.number for version in self._live_versions()}
        dir_names = (
            name for name in files.list_names(self.spark, self.path) if "=" in name
        )
        unused = {int(name.removeprefix("version=")) for name in dir_names} - live
        return [
            self._folder(number)
            for number in sorted(unused)
            if number < max(live, default=0)
        ]

    def _current(self, rows: DataFrame, latest_versions_df: DataFrame) -> DataFrame:
        is_current = (col("version") >= coalesce("_newest", lit(0))) & isnull(
            "_deleted"
        )
        return (
            rows.join(latest_versions_df, self.key, "left")
            .where(is_current)
            .select(*self.schema.names)
        )

    def _change(self, kind: str, rows: DataFrame) -> int:
        row_count = self._commit(kind, rows)
        live_versions = self._live_versions()
        n_merged = sum(
            version.rows for version in live_versions if version.kind == "merge"
        )
        n_total = sum(version.rows for version in live_versions)
        compaction_threshold = max(_COMPACTION_RATIO * n_total, _MIN_ROWS_TO_COMPACT)
        is_filter_saturated = (
            estimate_false_positive_rate(n_merged) > _MAX_FALSE_POSITIVE_RATE
        )
        if (
            n_merged + _FOLDER_ROWS * len(live_versions) > compaction_threshold
            or is_filter_saturated
        ):
            self.overwrite(self.read())
        return row_count

    def _commit(self, kind: str, rows: DataFrame) -> int:
        live_versions = self._live_versions()
        last_committed = live_versions[-1].number if live_versions else 0
        number = (
            _find_latest_version(
                last_committed, lambda n: files.exists(self.spark, self._folder(n))
            )
            + 1
        )
        counts = RowCounts()
        output_df = counts.watch(_align_to_schema(rows, self._stored_schema()), "rows")
        output_df.write.partitionBy(*self.partition_by).parquet(self._folder(number))
        row_count = counts.result()["rows"]
        if row_count or kind == "snapshot":
            live_versions = [
                *([] if kind == "snapshot" else live_versions),
                _Version(number, kind, row_count),
            ]
            commit_path = self._commit_path(self.last_commit() + 1)
            files.write_small_text(self.spark, commit_path, json.dumps(live_versions))
        return row_count

    def _live_versions(self) -> list[_Version]:
        if not (commit := self.last_commit()):
            return []
        manifest = json.loads(
            files.read_small_text(self.spark, self._commit_path(commit))
        )
        return [_Version(*version) for version in manifest]

    def _scan(self, versions: list[_Version]) -> DataFrame:
        schema = self._stored_schema().add("version", "long")
        version_dirs = [
            self._folder(version.number) for version in versions if version.rows
        ]
        if not version_dirs:
            return _align_to_schema(self.spark.range(0).select(), schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*version_dirs)
        )

    def _stored_schema(self) -> StructType:
        return self.schema.toNullable().add("_deleted", "boolean")

    def _folder(self, number: int) -> str:
        return f"{self.path}/version={number}"

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010d}.json"


def _find_latest_version(last_known: int, exists: Callable[[int], bool]) -> int:
    """Find the last consecutive version from ``last_known`` in O(log n) probes, with no listing."""
    step = 1
    while exists(last_known + step):
        last_known, step = last_known + step, 2 * step
    while step := step // 2:
        if exists(last_known + step):
            last_known += step
    return last_known


def _align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast to ``schema``, adding missing columns as null. ``DataFrame.to`` would rebuild every vector."""
    missing_cols = {
        name: lit(None) for name in schema.names if name not in rows.columns
    }
    cast_cols = (col(field.name).cast(field.dataType) for field in schema)
    return rows.withColumns(missing_cols).select(*cast_cols)
