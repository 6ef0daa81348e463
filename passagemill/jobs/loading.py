"""Jobs that load points into a collection. Each can be rerun after an interruption."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from passagemill.defaults import CATEGORY, DIMENSION
from passagemill.functions.text import has_text
from passagemill.models.encoders import Encoder
from passagemill.operators.corpus import chunk_papers, filter_category
from passagemill.operators.embedding import embed_points
from passagemill.operators.points import (
    infer_embedding_dimension,
    chunks_to_points,
    to_points,
    with_validation_errors,
)
from passagemill.operators.upkeep import plan_reload
from passagemill.plans.counting import RowCounts
from passagemill.plans.instalments import instalments
from passagemill.plans.scratch import materialize, working_table
from passagemill.plans.sizing import repartition_if_small
from passagemill.sources import jsonl
from passagemill.sources.collection import Collection, create_collection

log = logging.getLogger(__name__)

POINTS_PER_SAVE = 20_000_000


def load_collection(
    spark: SparkSession,
    source: str,
    path: str,
    rejects_path: str | None = None,
    encoder: str | None = None,
) -> dict[str, int]:
    """Append each embedded JSON Lines record as a new point, creating the collection if needed.

    A new collection infers its dimension from the first embedding. Invalid records are written to
    ``rejects_path``. Without that path the load is strict: any invalid record fails it before
    anything is written.

    A new collection uses the encoder name stored with the files, falling back to ``encoder``. An
    existing collection rejects a different encoder name.
    """
    encoder = jsonl.read_encoder_name(spark, source) or encoder
    counts = {"points": 0, "rejected": 0}
    with working_table(jsonl.read_embedded(spark, source)) as records:
        exists = Collection.exists(spark, path)
        dim = (
            Collection.open(spark, path).settings.dim
            if exists
            else infer_embedding_dimension(records)
        )
        validated = with_validation_errors(records, dim)
        invalid = validated.where(isnotnull("reason")).select(
            *records.columns, "reason"
        )
        if rejects_path is not None:
            counts["rejected"] = jsonl.write_jsonl(invalid, rejects_path, replace=True)
        elif first_error := invalid.select("id", "reason").first():
            raise ValueError(
                f"A record of paper {first_error.id} cannot be loaded: {first_error.reason}"
            )
        if dim is not None:
            points = to_points(validated.where(isnull("reason")), ids="random")
            counts["points"] = create_collection(spark, path, dim, encoder).add(points)
    log.info("Loaded %s into %s: %s", source, path, counts)
    return counts


def copy_points(
    points: DataFrame, path: str, dim: int = DIMENSION, encoder: str | None = None
) -> Collection:
    """Write the given points, unmodified, as the collection at ``path``."""
    collection = create_collection(points.sparkSession, path, dim, encoder)
    collection.restore(repartition_if_small(points))
    return collection


def reload_collection(collection: Collection, embedded: DataFrame) -> DataFrame:
    """Add the embedded passages missing from the collection and return each passage's outcome."""
    existing = collection.points()
    plan = materialize(plan_reload(embedded, existing, collection.settings.dim))
    new_records = embedded.join(plan.where(col("action") == "added"), "line_no", "semi")
    num_points = existing.count() + collection.add(to_points(new_records, ids="random"))
    return plan.withColumn("n_points_after", lit(num_points).cast("bigint"))


def index_corpus(
    spark: SparkSession,
    papers: DataFrame | str,
    path: str,
    encoder: Encoder,
    category: str = CATEGORY,
    points_per_save: int = POINTS_PER_SAVE,
) -> dict[str, int]:
    """Filter, chunk, embed and store ``papers``, a DataFrame or the path of a JSON Lines dump.

    Point ids are derived from content and only missing ids are embedded, so the job is idempotent
    and an interrupted run resumes where it left off.
    """
    collection = create_collection(spark, path, encoder.dim, encoder.name)
    if isinstance(papers, str):
        papers = jsonl.read_papers_lenient(spark, papers)
    row_counts = RowCounts()
    filtered = row_counts.watch(
        filter_category(row_counts.watch(papers, "papers"), category), "filtered"
    )
    chunks = materialize(row_counts.watch(chunk_papers(filtered), "chunks"))
    counts = row_counts.result()
    points = chunks_to_points(chunks.distinct())
    counts |= _embed_missing_points(
        collection, points, counts["chunks"], encoder, points_per_save
    )
    counts["points"] = collection.size()
    log.info("Indexed papers into %s: %s", path, counts)
    return counts


def reembed_collection(
    points: DataFrame,
    path: str,
    encoder: Encoder,
    points_per_save: int = POINTS_PER_SAVE,
) -> Collection:
    """Re-embed the points that have text into another collection, preserving their ids."""
    collection = create_collection(points.sparkSession, path, encoder.dim, encoder.name)
    texts = points.where(has_text("payload.chunk")).drop("vector")
    counts = _embed_missing_points(
        collection, texts, points.count(), encoder, points_per_save
    )
    log.info("Encoded points into %s with %s: %s", path, encoder.name, counts)
    return collection


def _embed_missing_points(
    collection: Collection,
    points: DataFrame,
    max_rows: int,
    encoder: Encoder,
    points_per_save: int,
) -> dict[str, int]:
    """Embed the points missing from the collection and add them in batches.

    Points that fail to embed are recorded in the collection's ``failed_points``.
    """
    counts = {"embedded": 0, "failed": 0}
    missing = points.join(collection.points(), "point_id", "anti")
    for batch in instalments(missing, "point_id", points_per_save, max_rows):
        row_counts = RowCounts()
        embedded = embed_points(repartition_if_small(batch, for_model=True), encoder)
        embedded = row_counts.watch(embedded, "failed", isnull("vector"))
        counts["embedded"] += collection.add(embedded.where(isnotnull("vector")))
        counts["failed"] += row_counts.result()["failed"]
    if counts["failed"]:
        collection.note_failed(points.join(collection.points(), "point_id", "anti"))
        log.warning(
            "%s failed on %d points of %s",
            encoder.name,
            counts["failed"],
            collection.path,
        )
    return counts
