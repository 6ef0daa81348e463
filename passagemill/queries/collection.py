"""Queries that build, inspect and maintain a collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit

from passagemill import schemas
from passagemill.jobs import loading, maintenance
from passagemill.jobs.configured import get_configured_encoder
from passagemill.operators import upkeep
from passagemill.operators.points import describe_points
from passagemill.operators.writes import with_action
from passagemill.plans.scratch import new_scratch_path
from passagemill.plans.sizing import repartition_if_small
from passagemill.sources import jsonl
from passagemill.sources.collection import Collection, create_collection
from passagemill.sources.tables import read_table, read_tables


def load_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load embedded records from files into a new collection, quarantining invalid records."""
    source = new_scratch_path(spark, "embedded")
    path = new_scratch_path(spark, "collection")
    jsonl.write_jsonl(
        repartition_if_small(read_table(spark, tables_dir, "embedded_chunks")), source
    )
    load_stats = loading.load_collection(
        spark, source, path, new_scratch_path(spark, "rejects")
    )
    collection = (
        Collection.open(spark, path)
        if load_stats["points"]
        else _create_empty_collection(spark)
    )
    dim = lit(collection.settings.dim).alias("dim")
    return collection.points().select("point_id", "payload.*", "vector", dim)


def index_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter, chunk, embed and load the papers into a collection, and return its points."""
    path = new_scratch_path(spark, "collection")
    papers = repartition_if_small(read_table(spark, tables_dir, "papers"))
    loading.index_corpus(spark, papers, path, get_configured_encoder(spark))
    points = Collection.open(spark, path).points()
    paper_cols = ("payload.id", "payload.title", "payload.authors", "payload.year")
    return points.select(
        "point_id", *paper_cols, "chunk_idx", "payload.chunk", "vector"
    )


def describe_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return point counts and data quality metrics, grouped by vector dimension."""
    return describe_points(
        repartition_if_small(read_table(spark, tables_dir, "points"))
    )


def reconcile_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the chunk, embedded record and point counts for each paper."""
    stages = read_tables(spark, tables_dir, "chunks", "embedded_chunks", "points")
    return upkeep.reconcile_stages(*stages)


def upsert_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert pending writes into a copy of the collection and return each point with its action."""
    collection = _copy_to_scratch_collection(spark, tables_dir)
    before = collection.points()
    maintenance.upsert_points(collection, read_table(spark, tables_dir, "point_writes"))
    after = with_action(collection.points(), before)
    return after.select("point_id", "vector", "payload.*", "write_id", "action")


def reload_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the embedded records into a copy of the collection without creating duplicates."""
    embedded = read_table(spark, tables_dir, "embedded_chunks")
    return loading.reload_collection(
        _copy_to_scratch_collection(spark, tables_dir), embedded
    )


def compact_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a deduplicated collection and list the duplicate ids removed per retained point."""
    points = repartition_if_small(read_table(spark, tables_dir, "points"))
    target = _create_empty_collection(spark)
    removed = maintenance.compact_collection(points, target)
    return upkeep.summarize_duplicate_groups(target.points(), removed)


def export_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the collection as JSON Lines and return each line with its parsed fields."""
    output = new_scratch_path(spark, "export")
    maintenance.export_collection(
        repartition_if_small(read_table(spark, tables_dir, "points")), output
    )
    parsed = from_json(
        "line",
        f"point_id string, {schemas.EMBEDDED_CHUNK_SCHEMA}",
        {"mode": "FAILFAST"},
    )
    lines = jsonl.read_lines(spark, output)
    records = lines.select(col("line").alias("record"), inline(array(parsed)))
    return records.select("point_id", "record", *schemas.PAYLOAD_FIELDS, "embedding")


def plan_reindex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the passages to add, keep or delete to sync the collection with the latest papers."""
    return upkeep.plan_reindex(*read_tables(spark, tables_dir, "papers", "points"))


def reembed_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-embed the collection with the configured encoder, preserving ids and payloads."""
    points = read_table(spark, tables_dir, "points")
    path = new_scratch_path(spark, "collection")
    reembedded = loading.reembed_collection(points, path, get_configured_encoder(spark))
    return reembedded.points().select("point_id", "payload.*", "vector")


def _copy_to_scratch_collection(spark: SparkSession, tables_dir: str) -> Collection:
    points = read_table(spark, tables_dir, "points")
    return loading.copy_points(points, new_scratch_path(spark, "collection"))


def _create_empty_collection(spark: SparkSession) -> Collection:
    return create_collection(spark, new_scratch_path(spark, "collection"))
