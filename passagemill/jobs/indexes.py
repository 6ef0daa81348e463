"""Jobs that build and update a cell-based ANN index, and that fit codecs and encoders."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from passagemill.defaults import DIMENSION
from passagemill.functions.vectors import is_usable, vector_hash
from passagemill.models.codec import Codec
from passagemill.models.topic_encoder import TopicEncoder
from passagemill.operators.cells import Cells
from passagemill.operators.quantization import encode_vectors, fit_codec
from passagemill.operators.topics import fit_topic_encoder
from passagemill.operators.writes import find_unapplied_writes
from passagemill.plans.counting import RowCounts, fingerprint
from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import broadcast_if_small, core_count
from passagemill.plans.skew import skew_join
from passagemill.sources import fitted
from passagemill.sources.cell_index import CellIndex
from passagemill.sources.tables import write_table

log = logging.getLogger(__name__)

_MIN_ENTRIES_PER_TASK = 1000
_MAX_ENTRIES_PER_TASK = 500_000


def build_ann_index(points: DataFrame, cells: Cells, path: str) -> dict[str, int]:
    """Assign points to cells and write them as a new index.

    An existing index is never rebuilt in place, because it may be in use.
    """
    index = _create_index(cells.centres, path, cells.dim)
    row_counts = RowCounts()
    entries = _partition_by_cell(materialize(cells.assign(points.drop("payload"))))
    num_written = index.table.overwrite(
        row_counts.watch(entries, "left_out", isnull("cell_id"))
    )
    index.publish()
    counts = {
        "indexed": num_written - row_counts.result()["left_out"],
        **row_counts.result(),
    }
    log.info("Built the index at %s: %s", path, counts)
    return counts


def copy_index(
    entries: DataFrame, centroids: DataFrame, path: str, dim: int = DIMENSION
) -> CellIndex:
    """Write the given entries and centroids, unmodified, as a new index."""
    index = _create_index(centroids, path, dim)
    index.table.overwrite(_partition_by_cell(entries))
    index.publish()
    return index


def require_index_in_sync(index: CellIndex, points: DataFrame) -> None:
    """Raise unless the index contains exactly the points with valid vectors.

    Both tables are scanned but not shuffled.
    """
    vectors = points.select("point_id", col("vector").cast("array<float>"))
    valid_vectors = vectors.where(is_usable("vector", index.dim))
    if fingerprint(valid_vectors) != fingerprint(
        index.entries().select(valid_vectors.columns)
    ):
        raise ValueError(
            f"The index at {index.path} is out of date; synchronise it first"
        )


def index_cells(index: CellIndex) -> Cells:
    """Load the cells of a stored index."""
    return Cells(index.centres.read(), index.dim)


def update_ann_index(index: CellIndex, writes: DataFrame) -> DataFrame:
    """Upsert writes as the collection does and return each changed point's old and new cell."""
    existing = index.table.read()
    unapplied_writes = find_unapplied_writes(
        writes.drop("payload"), existing, index.dim
    )
    entries = materialize(index_cells(index).assign(unapplied_writes))
    index.table.merge(_partition_by_cell(entries))

    old_cell = col("old_cell_id")
    new_cell = col("new_cell_id")
    action = (
        when(old_cell.isNull() & new_cell.isNull(), "skipped")
        .when(old_cell.isNull(), "added")
        .when(new_cell.isNull(), "removed")
        .when(old_cell == new_cell, "stayed")
        .otherwise("moved")
    )
    return (
        entries.select("point_id", col("cell_id").alias("new_cell_id"))
        .join(
            existing.select("point_id", col("cell_id").alias("old_cell_id")),
            "point_id",
            "left",
        )
        .select("point_id", old_cell, new_cell, action.alias("action"))
    )


def sync_ann_index(index: CellIndex, points: DataFrame) -> DataFrame:
    """Sync an index with its collection after loads, revisions or a compaction.

    Returns each point's old and new cell, and whether it was 'removed', 'added', 'kept' or
    'reassigned'. Changes are detected by point id and vector hash. Only new or changed vectors,
    and those whose cell no longer exists, are assigned; the rest keep their current cell.
    """
    plan = materialize(_plan_sync(index, points))
    counts = dict(plan.groupBy("action").count().collect())
    to_assign = plan.where(col("action").isin("added", "reassigned")).select("point_id")
    to_assign = broadcast_if_small(
        to_assign, counts.get("added", 0) + counts.get("reassigned", 0)
    )
    changed_points = points.drop("payload").join(to_assign, "point_id", "semi")
    entries = materialize(
        index_cells(index).assign(changed_points).where(isnotnull("cell_id"))
    )
    stale = plan.where(col("action").isin("removed", "reassigned"))
    index.table.merge(
        _partition_by_cell(entries), deleted=stale.join(entries, "point_id", "anti")
    )
    log.info("Synchronised the index at %s: %s", index.path, counts)
    assignments = index.entries().select(
        "point_id", col("cell_id").alias("new_cell_id")
    )
    outcomes = plan.join(assignments, "point_id", "left")
    return outcomes.select("point_id", "old_cell_id", "new_cell_id", "action")


def compress_vectors(
    points: DataFrame, path: str, seed: int = 0, dim: int = DIMENSION
) -> tuple[Codec, DataFrame]:
    """Fit a codec, save it and the quantized vectors under ``path``, and return both as stored."""
    spark = points.sparkSession
    fitted.save_codec(spark, fit_codec(points, seed=seed, dim=dim), f"{path}/codec")
    codec = fitted.load_codec(spark, f"{path}/codec")
    return codec, write_table(encode_vectors(points, codec), f"{path}/codes")


def fit_text_encoder(
    texts: DataFrame, path: str, seed: int = 0, dim: int = DIMENSION
) -> TopicEncoder:
    """Fit an encoder on the ``chunk`` column and save it to ``path``."""
    encoder = fit_topic_encoder(texts, seed=seed, dim=dim)
    fitted.save_topic_encoder(texts.sparkSession, encoder, path)
    log.info("Stored the encoder %s at %s", encoder.name, path)
    return encoder


def _create_index(centroids: DataFrame, path: str, dim: int) -> CellIndex:
    if CellIndex.exists(centroids.sparkSession, path):
        raise FileExistsError(f"There is already an index at {path}")
    index = CellIndex(centroids.sparkSession, path, dim)
    index.centres.overwrite(centroids)
    return index


def _plan_sync(index: CellIndex, points: DataFrame) -> DataFrame:
    valid_points = points.where(is_usable("vector", index.dim))
    expected = valid_points.select("point_id", vector_hash("vector").alias("wanted"))
    # Rows with a write_id but no cell only track an applied write; they are not index entries.
    entries = index.table.read().where(isnotnull("cell_id") | isnull("write_id"))
    indexed = entries.select("point_id", "cell_id", vector_hash("vector").alias("held"))
    centroids = index.centres.read().where(is_usable("centre", index.dim))
    indexed = skew_join(
        indexed, centroids.select("cell_id", lit(True).alias("has_centre")), "cell_id"
    )
    action = (
        when(isnull("wanted"), "removed")
        .when(isnull("held"), "added")
        .when((col("wanted") == col("held")) & col("has_centre"), "kept")
        .otherwise("reassigned")
    )
    diff = expected.join(indexed, "point_id", "full").withColumn("action", action)
    return diff.select("point_id", col("cell_id").alias("old_cell_id"), "action")


def _partition_by_cell(entries: DataFrame) -> DataFrame:
    """Range-partition entries so a small cell goes to one file and a large one spans many tasks.

    Partitions are balanced by row count rather than shuffle size: a cell full of duplicates
    compresses to almost nothing but takes as long to write as any other.
    """
    num_entries = entries.count()
    parallelism = min(
        core_count(entries.sparkSession), num_entries // _MIN_ENTRIES_PER_TASK
    )
    num_partitions = max(1, parallelism, math.ceil(num_entries / _MAX_ENTRIES_PER_TASK))
    return entries.repartitionByRange(num_partitions, "cell_id", "point_id")
