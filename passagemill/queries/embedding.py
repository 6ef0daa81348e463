"""Queries that embed passages and questions, or validate the embedded records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from passagemill import schemas
from passagemill.defaults import LARGE_EMBED_BATCH
from passagemill.jobs import indexes, ingest
from passagemill.jobs.configured import get_configured_encoder, get_pretrained_encoder
from passagemill.operators.embedding import (
    prepare_chunks,
    filter_valid_questions,
    with_embedding,
)
from passagemill.operators.points import (
    infer_embedding_dimension,
    with_validation_errors,
)
from passagemill.operators.topics import distinct_texts
from passagemill.plans.scratch import materialize, new_scratch_path
from passagemill.plans.sizing import repartition_if_small
from passagemill.sources import jsonl
from passagemill.sources.tables import read_table, read_tables, write_table


def embed_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed every passage from JSON Lines files and read back the output."""
    source = new_scratch_path(spark, "chunks")
    output = new_scratch_path(spark, "embedded")
    jsonl.write_jsonl(
        repartition_if_small(read_table(spark, tables_dir, "chunks")), source
    )
    ingest.embed_chunk_files(spark, source, output, get_configured_encoder(spark))
    return jsonl.read_jsonl(spark, output, schemas.EMBEDDED_CHUNK_SCHEMA)


def embed_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed every non-blank logged question."""
    requests = read_table(spark, tables_dir, "question_log").select(
        "ask_id", "question"
    )
    embedded, _ = ingest.embed_valid_questions(requests, get_configured_encoder(spark))
    return embedded.withColumnRenamed("query_vector", "embedding")


def embed_chunks_neural(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed each distinct passage and question with the pretrained model and save the result.

    The ``encoder`` column names the model used, which is the fallback if no model is available.
    """
    encoder = get_pretrained_encoder(spark)
    passages = prepare_chunks(read_table(spark, tables_dir, "chunks"))
    questions = filter_valid_questions(read_table(spark, tables_dir, "questions"))
    texts = (
        passages.select(lit("passage").alias("kind"), col("chunk").alias("text"))
        .union(questions.select(lit("question"), "question"))
        .groupBy("kind", "text")
        .agg(count("*").alias("n_rows"))
        .withColumn("encoder", lit(encoder.name))
    )
    embedded = with_embedding(
        repartition_if_small(texts, for_model=True), "text", encoder
    )
    return write_table(embedded, new_scratch_path(spark, "vectors"))


def pending_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the passages that an interrupted embedding run has not yet processed."""
    chunks, embedded = read_tables(spark, tables_dir, "chunks", "embedded_chunks")
    return ingest.write_pending_chunks(
        chunks, embedded, new_scratch_path(spark, "pending")
    )


def validate_embedded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the embedded records that would fail a strict load, with the failure reason."""
    embedded = read_table(spark, tables_dir, "embedded_chunks")
    invalid = with_validation_errors(
        embedded, infer_embedding_dimension(embedded)
    ).where(isnotnull("reason"))
    return invalid.select("line_no", "reason", "missing", "n_values")


def fit_text_encoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit an encoder on the distinct passages, save it, and use it to embed them."""
    texts = materialize(
        repartition_if_small(distinct_texts(read_table(spark, tables_dir, "chunks")))
    )
    encoder = indexes.fit_text_encoder(texts, new_scratch_path(spark, "encoder"))
    return with_embedding(texts, "chunk", encoder, batch_size=LARGE_EMBED_BATCH)
