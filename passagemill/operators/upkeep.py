"""Reconcile a collection with its inputs and detect duplicates to plan inserts and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    sort_array,
    transform,
    when,
)

from passagemill.defaults import CATEGORY, DIMENSION
from passagemill.functions.json_values import digest
from passagemill.functions.text import or_empty
from passagemill.functions.vectors import is_finite, vector_hash
from passagemill.operators.corpus import (
    chunk_papers,
    get_latest_records,
    filter_category,
)
from passagemill.operators.points import flatten_points, with_validation_errors
from passagemill.plans.skew import skew_join
from passagemill.schemas import PAYLOAD_FIELDS


def reconcile_stages(
    chunks: DataFrame, embedded: DataFrame, points: DataFrame
) -> DataFrame:
    """Count rows per paper id at each stage and report the first mismatch in ``status``."""
    ids = (
        chunks.select("id", lit("n_chunks").alias("stage"))
        .union(embedded.select("id", lit("n_embedded")))
        .union(points.select("payload.id", lit("n_points")))
    )
    stages = ("n_chunks", "n_embedded", "n_points")
    n_chunks, n_embedded, n_points = map(col, stages)
    status = (
        when(n_chunks == 0, "orphan")
        .when(n_embedded < n_chunks, "not_embedded")
        .when(n_points < n_embedded, "not_loaded")
        .when(n_points > n_chunks, "surplus")
        .otherwise("complete")
    )
    counts = (count_if(col("stage") == stage).alias(stage) for stage in stages)
    return (
        ids.groupBy(or_empty("id").alias("id"))
        .agg(*counts)
        .withColumn("status", status)
    )


def plan_reindex(
    papers: DataFrame, points: DataFrame, category: str = CATEGORY
) -> DataFrame:
    """Mark each passage as add, keep or delete to sync the collection with ``papers``.

    Only each paper's latest record is used. Points whose paper is not in ``papers`` are ignored.
    """
    expected = chunk_papers(filter_category(get_latest_records(papers), category))
    stored = points.select("payload.id", or_empty("payload.chunk").alias("chunk"))
    paper_ids = papers.select("id").where(col("id") != "").distinct()
    existing = skew_join(stored, paper_ids, "id", how="left_semi").withColumn(
        "held", lit(True)
    )
    action = (
        when(bool_and("held"), "delete").when(bool_or("held"), "keep").otherwise("add")
    )
    return (
        existing.unionByName(expected.select("id", "chunk", lit(False).alias("held")))
        .groupBy("id", "chunk")
        .agg(action.alias("action"), count_if("held").alias("n_points"))
    )


def plan_reload(
    embedded: DataFrame, points: DataFrame, dim: int = DIMENSION
) -> DataFrame:
    """Return each distinct valid passage's last line number and whether it is already loaded.

    Only a digest of each passage is shuffled, never its text or vector.
    """
    key = digest(*PAYLOAD_FIELDS).alias("passage")
    incoming = (
        with_validation_errors(embedded, dim)
        .where(isnull("reason"))
        .select(key, "line_no")
    )
    existing = flatten_points(points).select(key, "point_id")
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy("passage")
        .agg(
            F.max("line_no").alias("line_no"),
            count("line_no").alias("n_records"),
            when(count("point_id") > 0, "present").otherwise("added").alias("action"),
            F.min("point_id").alias("existing_point_id"),
        )
        .where(col("n_records") > 0)
        .drop("passage")
    )


def fingerprint_points(points: DataFrame) -> DataFrame:
    """Compute a ``fingerprint`` for each ``point_id`` to use as a deduplication key.

    Duplicates have equal payload fields and equal vectors, where NaN equals NaN and -0 equals 0.
    """
    # The vector hash skips null elements, so include their positions separately.
    null_mask = when(~is_finite("vector"), transform("vector", isnull))
    fingerprint = digest(
        *PAYLOAD_FIELDS, vector_hash("vector").alias("vector"), null_mask.alias("gaps")
    )
    return flatten_points(points).select("point_id", fingerprint.alias("fingerprint"))


def find_duplicate_points(fingerprints: DataFrame) -> DataFrame:
    """Map each redundant point to its ``survivor``, the lowest id with the same fingerprint."""
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("point_id").alias("survivor"), count("*").alias("n_copies")
    )
    duplicates = skew_join(
        fingerprints, groups.where(col("n_copies") > 1), "fingerprint", how="inner"
    )
    return duplicates.where(col("point_id") != col("survivor")).select(
        "point_id", "survivor"
    )


def summarize_duplicate_groups(survivors: DataFrame, removed: DataFrame) -> DataFrame:
    """Return each survivor's group size and an array of its removed duplicate ids.

    Intended for reporting only. Compaction uses ``find_duplicate_points``, which returns one row
    per duplicate and therefore scales to groups of any size.
    """
    duplicates = removed.select(
        col("survivor").alias("point_id"), col("point_id").alias("copy")
    )
    removed_ids = sort_array(collect_list("copy"))
    return (
        survivors.select("point_id")
        .unionByName(duplicates, allowMissingColumns=True)
        .groupBy("point_id")
        .agg(count("*").alias("n_copies"), removed_ids.alias("removed_ids"))
    )
