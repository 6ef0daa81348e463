"""Persisted collection of points (vectors and their passages) for cosine similarity search."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from passagemill import schemas
from passagemill.defaults import DIMENSION, SHARDS
from passagemill.sources import files
from passagemill.sources.keyed_table import KeyedTable

# write_id and sent_at identify a point's latest write, so late-arriving older writes are ignored.
_STORED_POINT_SCHEMA = f"{schemas.POINT_SCHEMA}, chunk_idx int, write_id bigint, sent_at timestamp, shard int"
_FAILED_POINT_SCHEMA = f"point_id string, payload struct<{schemas.CHUNK_SCHEMA}>"


@dataclass(frozen=True)
class CollectionSettings:
    """Settings fixed at collection creation. ``encoder`` is None if unknown."""

    dim: int = DIMENSION
    encoder: str | None = None
    shards: int = SHARDS
    metric: str = "cosine"


class Collection:
    """A directory with the collection's settings and a keyed table of its points.

    A shard is a partition with any number of files, so the shard count does not limit parallelism.
    """

    def __init__(self, spark: SparkSession, path: str, settings: CollectionSettings):
        self.spark = spark
        self.path = path
        self.settings = settings
        self.table = KeyedTable(
            spark, f"{path}/points", _STORED_POINT_SCHEMA, ["point_id"], ["shard"]
        )
        self._failed = KeyedTable(
            spark, f"{path}/failed_points", _FAILED_POINT_SCHEMA, ["point_id"]
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a collection exists at ``path``."""
        return files.exists(spark, _settings_path(path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Collection:
        """Open the existing collection at ``path``."""
        if not cls.exists(spark, path):
            raise FileNotFoundError(f"There is no collection at {path}")
        settings = json.loads(files.read_small_text(spark, _settings_path(path)))
        return cls(spark, path, CollectionSettings(**settings))

    def require_space(self, dim: int, encoder: str | None) -> None:
        """Raise ValueError unless ``dim`` and, if given, ``encoder`` match the collection's."""
        settings = self.settings
        if dim != settings.dim:
            raise ValueError(
                f"{self.path} holds vectors of {settings.dim} values, not {dim}"
            )
        if encoder and encoder != settings.encoder:
            stored_encoder = settings.encoder or "an unnamed encoder"
            raise ValueError(
                f"{self.path} was encoded with {stored_encoder}, not {encoder}"
            )

    def points(self) -> DataFrame:
        """Return the current points."""
        return self.table.read().drop("shard")

    def size(self) -> int:
        """Return the number of points."""
        return self.table.count()

    def add(self, points_df: DataFrame) -> int:
        """Append points with new ids. Any vector of the wrong dimension fails the whole write."""
        return self.table.append(self._sharded(self._checked(points_df)))

    def upsert(self, points_df: DataFrame, deleted: DataFrame | None = None) -> int:
        """Atomically upsert points by id and remove the ``deleted`` ids."""
        return self.table.merge(self._sharded(self._checked(points_df)), deleted)

    def restore(self, points_df: DataFrame) -> int:
        """Overwrite the collection with ``points_df`` without validating the vectors."""
        return self.table.overwrite(self._sharded(points_df))

    def note_failed(self, points_df: DataFrame) -> int:
        """Record the ids and payloads of points that failed to encode and return their count."""
        return self._failed.merge(points_df)

    def failed_points(self) -> DataFrame:
        """Return the points that failed to encode and are still missing from the collection."""
        return self._failed.read().join(self.points(), "point_id", "anti")

    def _checked(self, points_df: DataFrame) -> DataFrame:
        dim = self.settings.dim
        error_msg = format_string(
            f"The vector of point %s does not have {dim} values", "point_id"
        )
        vector = when(F.size("vector") == dim, col("vector")).otherwise(
            raise_error(error_msg)
        )
        return points_df.withColumn("vector", vector)

    def _sharded(self, points_df: DataFrame) -> DataFrame:
        shard = pmod(xxhash64("point_id"), lit(self.settings.shards))
        return points_df.withColumn("shard", shard.cast("int"))


def create_collection(
    spark: SparkSession,
    path: str,
    dim: int = DIMENSION,
    encoder: str | None = None,
    shards: int = SHARDS,
) -> Collection:
    """Create a cosine collection, or open an existing one and check its dimension and encoder."""
    if Collection.exists(spark, path):
        collection = Collection.open(spark, path)
        collection.require_space(dim, encoder)
        return collection
    settings = CollectionSettings(dim, encoder, shards)
    files.write_small_text(spark, _settings_path(path), json.dumps(asdict(settings)))
    return Collection(spark, path, settings)


def _settings_path(path: str) -> str:
    return f"{path}/collection.json"
