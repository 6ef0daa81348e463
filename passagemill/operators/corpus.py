"""Chunk papers into passages. Chunking is a narrow plan with no shuffle or Python stage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from passagemill.defaults import (
    CATEGORY,
    CHUNK_SENTENCES,
    EMBED_BATCH,
    MIN_SENTENCES,
    UPLOAD_BATCH,
)
from passagemill.functions.binding import materialize_column
from passagemill.functions.text import (
    clean_text,
    drop_short_sentences,
    extract_year,
    group_sentences,
    is_long_sentence,
    or_empty,
    split_sentences,
)

# Sort key for deduplication: of the records that share an id, the highest is the current one.
_REVISION_ORDER = ("update_date", "abstract", "title", "authors", "categories")


def in_category(category: str = CATEGORY) -> Column:
    """Check whether ``categories`` contains the category as a case-sensitive, literal substring."""
    return col("categories").contains(category)


def filter_category(papers: DataFrame, category: str = CATEGORY) -> DataFrame:
    """Filter papers by category. This is a substring match: 'cs.AI' also matches 'optics.AI'."""
    return papers.where(in_category(category))


def normalize_papers(papers: DataFrame) -> DataFrame:
    """Clean the text fields, fill null ids with '' and replace ``update_date`` with ``year``."""
    cleaned = {
        field: clean_text(field)
        for field in ("title", "abstract", "authors", "categories")
    }
    derived = {"id": or_empty("id"), "year": extract_year("update_date")}
    return papers.withColumns({**cleaned, **derived}).drop("update_date")


def get_latest_records(papers: DataFrame) -> DataFrame:
    """Return the latest record for each non-empty id, regardless of input order."""
    papers_with_id = papers.where(col("id") != "")
    latest = papers_with_id.groupBy("id").agg(
        F.max(struct(*_REVISION_ORDER)).alias("record")
    )
    return latest.select("id", "record.*")


def list_sentences(papers: DataFrame) -> DataFrame:
    """Explode abstracts into one row per sentence; ``kept`` flags those long enough to retain."""
    exploded = posexplode(split_sentences("abstract")).alias("sentence_idx", "sentence")
    sentences = papers.select(or_empty("id").alias("id"), exploded)
    return sentences.withColumn("kept", is_long_sentence("sentence"))


def with_sentences(df: DataFrame, text_col: Column | str = "abstract") -> DataFrame:
    """Split ``text_col`` into a new ``sentences`` column, dropping short sentences."""
    return df.withColumn(
        "sentences", materialize_column(drop_short_sentences(split_sentences(text_col)))
    )


def filter_min_sentences(
    df: DataFrame, min_sentences: int = MIN_SENTENCES
) -> DataFrame:
    """Drop the rows with too few ``sentences`` to be worth indexing."""
    return df.where(F.size("sentences") >= min_sentences)


def chunk_sentences(df: DataFrame, size: int = CHUNK_SENTENCES) -> DataFrame:
    """Replace ``sentences`` with one row per group of ``size``: ``chunk_idx`` and ``chunk``."""
    groups = posexplode(group_sentences("sentences", size)).alias("chunk_idx", "chunk")
    grouped = df.select("*", groups).drop("sentences")
    return grouped.withColumn("chunk", array_join("chunk", " "))


def chunk_papers(
    papers: DataFrame, size: int = CHUNK_SENTENCES, keep: Sequence[str] = ()
) -> DataFrame:
    """Chunk raw papers into passages with cleaned metadata and the columns in ``keep``."""
    normalized = normalize_papers(filter_min_sentences(with_sentences(papers)))
    return chunk_sentences(
        normalized.select(*keep, "id", "title", "authors", "year", "sentences"), size
    )


def chunk_texts(df: DataFrame, text_col: str, size: int = CHUNK_SENTENCES) -> DataFrame:
    """Replace ``text_col`` with its passages, using the same chunking rules as for abstracts."""
    return chunk_sentences(
        filter_min_sentences(with_sentences(df, text_col)).drop(text_col), size
    )


def count_chunks(n_sentences: Column) -> Column:
    """Return the number of passages for a paper with ``n_sentences`` retained sentences."""
    n_chunks = ceil(n_sentences / CHUNK_SENTENCES).cast("int")
    return when(n_sentences >= MIN_SENTENCES, n_chunks).otherwise(0)


def stage_counts(papers: DataFrame, category: str = CATEGORY) -> DataFrame:
    """Compute each indexing stage's expected output count (``stage``, ``n_rows``) in one pass."""
    sentences = with_sentences(papers, when(in_category(category), col("abstract")))
    n_chunks = count_chunks(F.size("sentences"))
    total_chunks = coalesce(F.sum(n_chunks), lit(0))
    totals = sentences.agg(
        count("*").alias("papers"),
        count_if(in_category(category)).alias("filtered"),
        count_if(n_chunks > 0).alias("chunked_papers"),
        total_chunks.alias("chunks"),
        ceil(total_chunks / EMBED_BATCH).alias("embed_batches"),
        ceil(total_chunks / UPLOAD_BATCH).alias("upload_batches"),
    )
    return totals.unpivot([], totals.columns, "stage", "n_rows")


def compare_chunk_sizes(
    papers: DataFrame, sizes: Sequence[int] = (1, 2, 3, 4)
) -> DataFrame:
    """Compute total and partial chunk counts and length statistics for each chunk size."""
    chunk_size = explode(lit(list(sizes))).alias("chunk_size")
    group = explode(group_sentences("sentences", col("chunk_size"))).alias("group")
    chunks = (
        filter_min_sentences(with_sentences(papers))
        .select("sentences", chunk_size)
        .select("chunk_size", group)
        .select(
            "chunk_size",
            length(array_join("group", " ")).alias("chars"),
            (F.size("group") < col("chunk_size")).alias("partial"),
        )
    )
    # Add a placeholder row per size so that sizes with no chunks still appear in the result.
    placeholders = papers.sparkSession.range(0, 1, 1, 1).select(chunk_size)
    return (
        chunks.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("chunk_size")
        .agg(
            count("chars").alias("n_chunks"),
            count_if("partial").alias("n_partial"),
            avg("chars").alias("mean_chars"),
            F.max("chars").alias("max_chars"),
        )
    )
