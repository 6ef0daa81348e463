"""Persisted IVF cell index: the centroids, and the vectors partitioned by cell."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from passagemill.sources import files
from passagemill.sources.collection import Collection
from passagemill.sources.keyed_table import KeyedTable

_CENTROID_SCHEMA = "cell_id bigint, centre array<double>"
# A point without a cell keeps its row so that stale, out-of-order writes are still rejected.
_ENTRY_SCHEMA = (
    "point_id string, vector array<float>, similarity double, "
    "write_id bigint, sent_at timestamp, cell_id bigint"
)


class CellIndex:
    """A directory with the centroid and entry tables. It can be opened only after ``publish``."""

    def __init__(self, spark: SparkSession, path: str, dim: int):
        self.spark = spark
        self.path = path
        self.dim = dim
        self.centres = KeyedTable(
            spark, f"{path}/centres", _CENTROID_SCHEMA, ["cell_id"]
        )
        self.table = KeyedTable(
            spark, f"{path}/entries", _ENTRY_SCHEMA, ["point_id"], ["cell_id"]
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a published index exists at ``path``."""
        return files.exists(spark, _settings_path(path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> CellIndex:
        """Open the published index at ``path``."""
        if not cls.exists(spark, path):
            raise FileNotFoundError(f"There is no finished index at {path}")
        return cls(
            spark,
            path,
            **json.loads(files.read_small_text(spark, _settings_path(path))),
        )

    def publish(self) -> None:
        """Mark the index as complete by writing its settings file."""
        files.write_small_text(
            self.spark, _settings_path(self.path), json.dumps({"dim": self.dim})
        )

    def entries(self) -> DataFrame:
        """Return the indexed points. Filtering on ``cell_id`` prunes partitions."""
        indexed_df = self.table.read().where(isnotnull("cell_id"))
        return indexed_df.select("point_id", "vector", "cell_id", "similarity")

    def note_match(self, collection: Collection) -> None:
        """Mark the index as in sync with the collection until either one changes."""
        if not self.known_to_match(collection):
            files.create_marker(self.spark, self._match_marker(collection))

    def known_to_match(self, collection: Collection) -> bool:
        """Return whether the index and the collection are both unchanged since ``note_match``."""
        return files.exists(self.spark, self._match_marker(collection))

    def _match_marker(self, collection: Collection) -> str:
        path_hash = hashlib.sha256(collection.path.encode()).hexdigest()[:16]
        commits = f"{collection.table.last_commit()}-{self.table.last_commit()}"
        return f"{self.path}/_matches/{path_hash}-{commits}"


def _settings_path(path: str) -> str:
    return f"{path}/index.json"
