"""Queries on ``papers`` and ``chunks``: cleaning, chunking and capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from passagemill.jobs.ingest import split_by_category
from passagemill.operators import corpus
from passagemill.operators.sketches import profile_chunks
from passagemill.plans.scratch import new_scratch_path
from passagemill.plans.sizing import repartition_if_small
from passagemill.sources.tables import read_table


def normalize_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize each paper's text fields and extract its year."""
    return corpus.normalize_papers(_read_papers(spark, tables_dir))


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each abstract into sentences and flag those that pass the length filter."""
    return corpus.list_sentences(_read_papers(spark, tables_dir))


def chunk_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk the papers in the default category into two-sentence passages."""
    return corpus.chunk_papers(corpus.filter_category(_read_papers(spark, tables_dir)))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows or batches that each indexing stage would output."""
    return corpus.stage_counts(_read_papers(spark, tables_dir))


def chunk_size_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare passage counts and lengths for chunks of one to four sentences."""
    return corpus.compare_chunk_sizes(
        corpus.filter_category(_read_papers(spark, tables_dir))
    )


def split_corpus_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one corpus per category and compare exact and substring match counts."""
    papers = read_table(spark, tables_dir, "papers")
    return split_by_category(papers, new_scratch_path(spark, "corpora"))


def approx_chunk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate paper and text counts and passage lengths by year, to size embedding and storage."""
    return profile_chunks(read_table(spark, tables_dir, "chunks"))


def _read_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, tables_dir, "papers"))
