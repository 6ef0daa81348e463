"""Rank search hits and build contexts and references from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
)

from passagemill.defaults import BATCH_CONTEXT_CHARS, INTERACTIVE_CONTEXT_CHARS, TOP_K
from passagemill.functions.prompts import (
    PASSAGE_SEPARATOR,
    format_citation,
    join_passages,
    to_reference,
    truncate_context,
)
from passagemill.functions.text import or_empty
from passagemill.plans.skew import skew_join
from passagemill.schemas import PAYLOAD_FIELDS


def rank_hits(
    scored: DataFrame,
    k: int = TOP_K,
    query_key: Sequence[str] = ("question_id",),
    point_key: Sequence[str] = ("point_id",),
) -> DataFrame:
    """Keep each query's top ``k`` hits by score and add ``rank``. The lowest point key wins ties.

    Spark limits each task to k rows per query before the shuffle, so no query becomes a hot key.
    """
    window = Window.partitionBy(*query_key).orderBy(desc("score"), *point_key)
    return scored.withColumn("rank", row_number().over(window)).where(col("rank") <= k)


def get_max_scores(candidates: DataFrame) -> DataFrame:
    """Return the maximum score across shards for each (``ask_id``, ``point_id``) pair."""
    return candidates.groupBy("ask_id", "point_id").agg(F.max("score").alias("score"))


def merge_shard_hits(candidates: DataFrame, k: int = TOP_K) -> DataFrame:
    """Merge candidates from all shards into the top ``k`` distinct points per ``ask_id``."""
    return rank_hits(get_max_scores(candidates), k, ["ask_id"])


def attach_payload(hits: DataFrame, points: DataFrame) -> DataFrame:
    """Join hits to their payload fields and add a ``found`` flag for whether the point exists."""
    payloads = points.select("point_id", lit(True).alias("found"), "payload.*")
    return skew_join(hits, payloads, "point_id").withColumn("found", isnotnull("found"))


def drop_empty_hits(hits: DataFrame) -> DataFrame:
    """Drop hits with null or empty text, without replacing them or re-ranking the rest."""
    return hits.where(col("chunk") != "")


def get_retrieved_passages(
    candidates: DataFrame, points: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Merge logged candidates into the top ``k`` hits and return their non-empty passages."""
    return drop_empty_hits(
        attach_payload(merge_shard_hits(candidates, k), points)
    ).drop("found")


def with_passages(questions: DataFrame, hits: DataFrame, key: str) -> DataFrame:
    """Add a ``passages`` array of at most k hits in rank order. Expects one question per key."""
    hit = struct("rank", *(name for name in hits.columns if name not in (key, "rank")))
    grouped_hits = hits.groupBy(key).agg(
        sort_array(collect_list(hit)).alias("passages")
    )
    joined = questions.join(grouped_hits, key, "left")
    return joined.withColumn("passages", coalesce("passages", array()))


def with_context(df: DataFrame, max_chars: int = BATCH_CONTEXT_CHARS) -> DataFrame:
    """Concatenate ``passages`` into a ``context`` column, truncated at ``max_chars``."""
    return df.withColumn(
        "context", truncate_context(join_passages("passages.chunk"), max_chars)
    )


def with_references(df: DataFrame) -> DataFrame:
    """Add ``refs`` and Markdown ``citations`` arrays, with one element per passage."""
    with_refs = df.withColumn("refs", transform("passages", to_reference))
    return with_refs.withColumn("citations", transform("refs", format_citation))


def build_context(
    questions: DataFrame,
    hits: DataFrame,
    key: str,
    max_chars: int = BATCH_CONTEXT_CHARS,
) -> DataFrame:
    """Add each question's ``context`` ('' if it has no hits) with size and truncation metadata."""
    texts = drop_empty_hits(hits).select(key, "rank", "chunk")
    return (
        with_context(with_passages(questions, texts, key), max_chars)
        .withColumn("n_chunks", size("passages"))
        .withColumn("full_chars", length(join_passages("passages.chunk")))
        .withColumn("truncated", col("full_chars") > max_chars)
        .drop("passages")
    )


def collect_references(questions: DataFrame, hits: DataFrame, key: str) -> DataFrame:
    """Add references for each question's hits in rank order. Papers are not deduplicated."""
    sources = drop_empty_hits(hits).select(key, "rank", *PAYLOAD_FIELDS).drop("chunk")
    return with_references(with_passages(questions, sources, key)).drop("passages")


def find_truncated_passages(
    hits: DataFrame,
    key: str,
    limits: Sequence[int] = (BATCH_CONTEXT_CHARS, INTERACTIVE_CONTEXT_CHARS),
) -> DataFrame:
    """Return the hits truncated or omitted at each context limit, with their retained length."""
    preceding = (
        Window.partitionBy(key)
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_offset = F.sum(col("chunk_chars") + len(PASSAGE_SEPARATOR)).over(preceding)
    shown_chars = greatest(col("max_chars") - col("start"), lit(0))
    return (
        drop_empty_hits(hits)
        .select(key, "rank", "point_id", length("chunk").alias("chunk_chars"))
        .withColumn("start", coalesce(start_offset, lit(0)))
        .withColumn("max_chars", explode(lit(list(limits))))
        .withColumn("shown_chars", shown_chars.cast("int"))
        .where(col("shown_chars") < col("chunk_chars"))
        .select("max_chars", key, "rank", "point_id", "chunk_chars", "shown_chars")
    )


def count_hits_by_paper(hits: DataFrame, points: DataFrame) -> DataFrame:
    """Aggregate hit counts, best rank and mean score per paper, including papers with no hits."""
    point_papers = points.select("point_id", or_empty("payload.id").alias("id"))
    hit_stats = (
        skew_join(hits, point_papers, "point_id", how="inner")
        .groupBy("id")
        .agg(
            count("*").alias("n_hits"),
            count_distinct("ask_id").alias("n_asks"),
            count_distinct("point_id").alias("n_points_hit"),
            F.min("rank").alias("best_rank"),
            avg("score").alias("mean_score"),
        )
    )
    papers = point_papers.groupBy("id").agg(count("*").alias("n_points"))
    return papers.join(hit_stats, "id", "left").fillna(
        0, ["n_hits", "n_asks", "n_points_hit"]
    )
