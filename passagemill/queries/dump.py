"""Queries on ``dump_lines``, the raw JSON Lines dump."""

from pyspark.sql import DataFrame, SparkSession

from passagemill import schemas
from passagemill.jobs import ingest
from passagemill.operators.dump import parse_dump_records, profile_keys
from passagemill.plans.scratch import new_scratch_path
from passagemill.plans.sizing import repartition_if_small
from passagemill.sources import jsonl
from passagemill.sources.tables import read_table


def filter_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter the dump files to papers in the default category and read back the output."""
    output = new_scratch_path(spark, "filtered")
    ingest.filter_dump(spark, _write_dump_files(spark, tables_dir), output)
    return parse_dump_records(jsonl.read_lines(spark, output)).drop("line")


def convert_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the dump lines that match the record schema to Parquet and read back the output."""
    output = new_scratch_path(spark, "papers")
    ingest.convert_dump(
        spark,
        _write_dump_files(spark, tables_dir),
        output,
        schema=schemas.DUMP_RECORD_SCHEMA,
    )
    return spark.read.parquet(output).withColumnRenamed("journal-ref", "journal_ref")


def chunk_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk every well-formed paper in the dump files and read back the output."""
    output = new_scratch_path(spark, "chunks")
    ingest.chunk_dump(spark, _write_dump_files(spark, tables_dir), output)
    return jsonl.read_jsonl(spark, output, schemas.NUMBERED_CHUNK_SCHEMA)


def profile_dump_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the dump's keys by JSON type and frequency to detect schema drift."""
    return profile_keys(_read_dump_lines(spark, tables_dir))


def audit_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the chunking outcome of every line, including lines that would be silently dropped."""
    return ingest.audit_dump(
        _read_dump_lines(spark, tables_dir), new_scratch_path(spark, "dropped-lines")
    )


def _read_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, tables_dir, "dump_lines"))


def _write_dump_files(spark: SparkSession, tables_dir: str) -> str:
    """Write the dump as JSON Lines files for the file-based jobs and return the path."""
    path = new_scratch_path(spark, "dump")
    jsonl.write_lines(_read_dump_lines(spark, tables_dir), path)
    return path
