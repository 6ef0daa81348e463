"""Ingestion stages from a raw dump to embedded passages, with intermediate results in files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    when,
)

from passagemill.defaults import CATEGORY, DIMENSION, EMBED_BATCH
from passagemill.functions.text import has_text
from passagemill.models.encoders import Encoder, ModelUnavailable
from passagemill.operators.categories import count_by_category, match_all_categories
from passagemill.operators.corpus import chunk_papers, filter_category
from passagemill.operators.dump import (
    audit_lines,
    parse_dump_records,
    prefilter_lines_by_category,
    with_record,
)
from passagemill.operators.embedding import (
    embed_chunks_as_lines,
    embed_questions,
    find_pending_chunks,
    prepare_chunks,
    filter_valid_questions,
)
from passagemill.plans.counting import RowCounts
from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import core_count
from passagemill.plans.skew import skew_join
from passagemill.schemas import PAYLOAD_FIELDS
from passagemill.sources import jsonl
from passagemill.sources.files import exists, replacing, require_disjoint_paths
from passagemill.sources.tables import write_table

log = logging.getLogger(__name__)


def filter_dump(
    spark: SparkSession,
    source: str,
    output: str,
    category: str = CATEGORY,
    schema: str | None = None,
) -> dict[str, int]:
    """Write one category's records from a JSON Lines dump, unmodified, overwriting ``output``.

    Without a ``schema``, one is inferred per line during parsing. With one, the category's records
    that do not match it are quarantined in ``OUTPUT.set_aside``. Written records keep all keys.
    """
    require_disjoint_paths(spark, source, output)
    lines = prefilter_lines_by_category(jsonl.read_lines(spark, source), category)
    filtered = filter_category(parse_dump_records(lines), category)
    counts = {}
    if schema is not None:
        parsed = with_record(
            filtered, jsonl.resolve_corpus_schema(spark, source, schema)
        )
        filtered = parsed.where(isnotnull("record"))
        counts = _quarantine_invalid_lines(parsed, output)
    counts = {"papers": jsonl.write_lines(filtered, output, replace=True), **counts}
    log.info("Filtered %s into %s: %s", source, output, counts)
    return counts


def convert_dump(
    spark: SparkSession,
    source: str,
    output: str,
    category: str | None = None,
    schema: str | None = None,
) -> dict[str, int]:
    """Convert a dump to Parquet with a given or inferred schema, optionally for one category.

    Types are never coerced. Lines that do not match the schema are quarantined, unmodified, in
    ``OUTPUT.set_aside``.
    """
    require_disjoint_paths(spark, source, output)
    resolved_schema = jsonl.resolve_corpus_schema(spark, source, schema)
    papers = jsonl.read_corpus(spark, source, resolved_schema, strict=True)
    filtered = papers if category is None else filter_category(papers, category)
    counts = {"papers": write_table(filtered, output).count()}
    counts |= _quarantine_invalid_lines(
        with_record(jsonl.read_lines(spark, source), resolved_schema), output
    )
    log.info("Converted %s into %s: %s", source, output, counts)
    return counts


def chunk_dump(spark: SparkSession, source: str, output: str) -> dict[str, int]:
    """Write a dump's passages as JSON Lines, skipping invalid lines. ``output`` must not exist."""
    chunks = chunk_papers(jsonl.read_papers_lenient(spark, source))
    counts = {"chunks": jsonl.write_jsonl(chunks, output)}
    log.info("Chunked %s into %s: %s", source, output, counts)
    return counts


def embed_chunk_files(
    spark: SparkSession,
    source: str,
    output: str,
    encoder: Encoder,
    batch_size: int = EMBED_BATCH,
) -> dict[str, int]:
    """Embed JSON Lines passages and write the embedded records, overwriting ``output``.

    Passages that fail to embed are written to ``OUTPUT.failed`` as input for a retry. If all of
    them fail, the previous output is preserved. The encoder name is recorded in the output
    directory for later loads.
    """
    require_disjoint_paths(spark, source, output)
    row_counts = RowCounts()
    batch_counter = spark.sparkContext.accumulator(0)
    chunks = jsonl.read_chunks(spark, source)
    observed = row_counts.watch(
        row_counts.watch(chunks, "chunks"), "wanted", has_text("chunk")
    )
    lines = embed_chunks_as_lines(observed, encoder, batch_size, batch_counter)
    with replacing(spark, output) as staging_dir:
        num_written = jsonl.write_lines(lines, staging_dir)
        counts = {
            **row_counts.result(),
            "batches": batch_counter.value,
            "embeddings": num_written,
        }
        counts["failed"] = counts.pop("wanted") - num_written
        if counts["failed"] and not num_written:
            raise ModelUnavailable(
                f"{encoder.name} failed on all {counts['failed']} passages"
            )
        jsonl.write_encoder_name(spark, staging_dir, encoder.name)
    _save_failed_chunks(chunks, output, counts["failed"])
    log.info("Embedded %s into %s: %s", source, output, counts)
    return counts


def embed_valid_questions(
    questions: DataFrame, encoder: Encoder
) -> tuple[DataFrame, int]:
    """Return the non-blank questions with their ``query_vector``, and the number rejected."""
    num_rejected = questions.where(~has_text("question")).count()
    log.info("Rejected %d blank questions", num_rejected)
    return embed_questions(filter_valid_questions(questions), encoder), num_rejected


def audit_dump(lines: DataFrame, dropped_path: str) -> DataFrame:
    """Return each line's outcome and write the lines dropped by chunking to ``dropped_path``."""
    is_dropped = col("outcome") != "chunked"
    audit = materialize(
        audit_lines(lines).withColumn("line", when(is_dropped, col("line")))
    )
    write_table(audit.where(is_dropped).select(*lines.columns, "outcome"), dropped_path)
    return audit.drop("line")


def split_by_category(papers: DataFrame, output: str) -> DataFrame:
    """Write papers partitioned by category and return the counts per category."""
    matched = match_all_categories(papers).withColumn(
        "corpus", _category_folder_name(col("category"))
    )
    # Rebalancing coalesces a small category into one file and splits a large one across tasks.
    return count_by_category(
        write_table(matched.hint("rebalance", "corpus"), output, "corpus")
    )


def read_category(spark: SparkSession, path: str, category: str) -> DataFrame:
    """Read one category's papers from ``split_by_category`` output, using partition pruning."""
    partition_filter = col("corpus") == _category_folder_name(lit(category))
    return (
        spark.read.parquet(path)
        .where(partition_filter)
        .drop("corpus", "category", "listed")
    )


def write_pending_chunks(
    chunks: DataFrame, embedded: DataFrame, output: str, dim: int = DIMENSION
) -> DataFrame:
    """Write the chunks that an interrupted run has not embedded yet, as input for the next run."""
    pending = materialize(find_pending_chunks(chunks, embedded, dim))
    jsonl.write_jsonl(
        _replicate_rows(pending, "n_pending").select(*PAYLOAD_FIELDS),
        output,
        replace=True,
    )
    return pending


def _save_failed_chunks(chunks: DataFrame, output: str, num_failed: int) -> None:
    """Overwrite the list of failed chunks. The output is scanned only if there were failures."""
    spark = chunks.sparkSession
    path = f"{output.rstrip('/')}.failed"
    if num_failed:
        embedded = jsonl.read_chunks(spark, output).select("chunk").distinct()
        failed = skew_join(prepare_chunks(chunks), embedded, "chunk", how="left_anti")
        jsonl.write_jsonl(failed, path, replace=True)
    elif exists(spark, path):
        jsonl.write_jsonl(chunks.limit(0), path, replace=True)


def _quarantine_invalid_lines(parsed: DataFrame, output: str) -> dict[str, int]:
    invalid_lines = parsed.where(isnull("record"))
    path = f"{output.rstrip('/')}.set_aside"
    return {"set_aside": jsonl.write_lines(invalid_lines, path, replace=True)}


def _replicate_rows(
    df: DataFrame, count_col: str, batch_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts across tasks to avoid skew."""
    count = col(count_col)
    full_batches = df.withColumn(
        "_run", explode(array_repeat(lit(batch_size), (count / batch_size).cast("int")))
    )
    remainder = df.withColumn("_run", (count % batch_size).cast("int"))
    batches = full_batches.repartition(core_count(df.sparkSession)).unionByName(
        remainder
    )
    return batches.withColumn("_run", explode(array_repeat(lit(0), "_run"))).drop(
        "_run"
    )


def _category_folder_name(category: Column) -> Column:
    """Return the category if it is path-safe and cannot be parsed as a number, else its hash."""
    is_safe = category.rlike(r"\A[A-Za-z]+[.-][A-Za-z0-9._-]*\z") & (
        length(category) <= 100
    )
    return when(is_safe, category).otherwise(
        concat(lit("sha256_"), sha2(category, 256))
    )
