"""Jobs that update, compact and export a live collection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from passagemill import schemas
from passagemill.defaults import CATEGORY
from passagemill.functions.vectors import is_finite
from passagemill.models.encoders import Encoder
from passagemill.operators.corpus import chunk_papers, filter_category
from passagemill.operators.embedding import embed_points
from passagemill.operators.points import flatten_points, chunks_to_points
from passagemill.operators.upkeep import fingerprint_points, find_duplicate_points
from passagemill.operators.writes import find_invalid_writes, find_unapplied_writes
from passagemill.plans.counting import RowCounts
from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import broadcast_if_small
from passagemill.plans.skew import skew_join
from passagemill.sources.collection import Collection
from passagemill.sources.jsonl import write_encoder_name, write_jsonl
from passagemill.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)


def get_rejected_writes_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rejected writes for the collection at ``path``."""
    return KeyedTable(
        spark, f"{path}/rejected_writes", schemas.POINT_WRITE_SCHEMA, ["write_id"]
    )


def upsert_points(collection: Collection, writes: DataFrame) -> dict[str, int]:
    """Apply each point's latest valid write, unless a later one has already been applied.

    Only changed points are written. The result is the same regardless of how the writes are
    ordered, duplicated or batched across calls.
    """
    dim = collection.settings.dim
    num_rejected = get_rejected_writes_table(collection.spark, collection.path).merge(
        find_invalid_writes(writes, dim)
    )
    num_applied = collection.upsert(
        find_unapplied_writes(writes, collection.points(), dim)
    )
    counts = {"applied": num_applied, "rejected": num_rejected}
    log.info("Merged writes into %s: %s", collection.path, counts)
    return counts


def replace_papers(
    collection: Collection,
    records: DataFrame,
    encoder: Encoder,
    category: str = CATEGORY,
) -> int:
    """Replace each given paper's points and return the number of points added or deleted.

    ``records`` must have one row per id. Passages that are already stored are not re-embedded. If
    any of a paper's new points fails to embed, the paper keeps its old points and the failure is
    recorded in the collection.
    """
    records = materialize(records)
    paper_ids = broadcast_if_small(records.select("id"), records.count())
    stored = collection.points().select("point_id", "payload.id")
    existing = materialize(skew_join(stored, paper_ids, "id", how="left_semi"))
    expected = chunks_to_points(chunk_papers(filter_category(records, category)))
    new_points = materialize(
        embed_points(expected.join(existing, "point_id", "anti"), encoder)
    )
    failed = new_points.where(isnull("vector"))
    stale = existing.join(expected, "point_id", "anti")
    if not failed.isEmpty():
        log.warning(
            "%s failed on %d points", encoder.name, collection.note_failed(failed)
        )
        stale = skew_join(
            stale, failed.select("payload.id").distinct(), "id", how="left_anti"
        )
    return collection.upsert(new_points.where(isnotnull("vector")), deleted=stale)


def compact_collection(points: DataFrame, target: Collection) -> DataFrame:
    """Deduplicate ``points`` into ``target``, keeping the lowest id in each group of duplicates.

    ``points`` may come from ``target`` itself. Returns each removed ``point_id`` with its
    ``survivor``.
    """
    duplicates = materialize(
        find_duplicate_points(materialize(fingerprint_points(points)))
    )
    duplicate_ids = broadcast_if_small(
        duplicates.select("point_id"), duplicates.count()
    )
    num_retained = target.restore(points.join(duplicate_ids, "point_id", "anti"))
    log.info("Compacted %s to %d points", target.path, num_retained)
    return duplicates


def export_collection(
    points: DataFrame, output: str, replace: bool = False, encoder: str | None = None
) -> dict[str, int]:
    """Export points as embedded JSON Lines records.

    Points with non-finite vectors are skipped because JSON cannot represent them.
    """
    row_counts = RowCounts()
    finite_points = flatten_points(row_counts.watch(points, "points")).where(
        is_finite("vector")
    )
    records = finite_points.select(
        "point_id", *schemas.PAYLOAD_FIELDS, col("vector").alias("embedding")
    )
    num_written = write_jsonl(records, output, replace)
    write_encoder_name(points.sparkSession, output, encoder)
    counts = {
        "written": num_written,
        "left_out": row_counts.result()["points"] - num_written,
    }
    log.info("Exported points to %s: %s", output, counts)
    return counts
