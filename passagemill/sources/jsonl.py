"""JSON Lines readers and writers for raw dumps, chunks and embedded records."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    isnotnull,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from passagemill import schemas
from passagemill.functions.json_values import (
    encode_record,
    encode_record_with_raw_json,
    encode_vector,
)
from passagemill.operators.dump import (
    parse_dump_records,
    infer_schema,
    filter_well_typed_papers,
    with_record,
)
from passagemill.plans.counting import RowCounts
from passagemill.sources import files


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a single ``line`` column."""
    return spark.read.text(path).select(col("value").alias("line"))


def resolve_corpus_schema(
    spark: SparkSession, path: str, schema: str | StructType | None
) -> StructType:
    """Return ``schema`` as a StructType. If None, infer it with an extra pass over the dump."""
    if schema is None:
        return infer_schema(read_lines(spark, path))
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_corpus(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read a dump's JSON objects using ``schema``, or an inferred schema covering every key.

    Values that do not match their column type become null. If ``strict``, the record is dropped.
    """
    schema = resolve_corpus_schema(spark, path, schema)
    lines_df = read_lines(spark, path)
    if strict:
        return (
            with_record(lines_df, schema).where(isnotnull("record")).select("record.*")
        )
    return parse_dump_records(lines_df).select(inline(array(from_json("line", schema))))


def read_papers_lenient(spark: SparkSession, path: str) -> DataFrame:
    """Read papers from a dump, skipping malformed lines and records with type mismatches."""
    return filter_well_typed_papers(read_lines(spark, path))


def read_jsonl(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read records with a known schema, skipping blank lines and failing on malformed JSON."""
    return spark.read.json(path, schema, mode="FAILFAST", allowSingleQuotes=False)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read the passages to be embedded."""
    return read_jsonl(spark, path, schemas.CHUNK_SCHEMA)


def read_embedded(spark: SparkSession, path: str) -> DataFrame:
    """Read embedded passages, filling a null ``line_no`` with a monotonically increasing id."""
    records_df = read_jsonl(spark, path, schemas.TABLE_SCHEMAS["embedded_chunks"])
    return records_df.withColumn(
        "line_no", coalesce("line_no", monotonically_increasing_id())
    )


def write_encoder_name(
    spark: SparkSession, output_dir: str, encoder: str | None
) -> None:
    """Write the encoder name, if known, to a sidecar file in a new directory of embeddings."""
    if encoder:
        files.write_small_text(spark, f"{output_dir}/_encoder", encoder)


def read_encoder_name(spark: SparkSession, path: str) -> str | None:
    """Return the encoder name recorded for a path or glob, if any. Raise on conflicting names."""
    sidecars = (
        f"{directory}/_encoder" for directory in files.resolve_directories(spark, path)
    )
    names = {
        files.read_small_text(spark, sidecar)
        for sidecar in sidecars
        if files.exists(spark, sidecar)
    }
    if len(names) > 1:
        raise ValueError(f"{path} mixes the vectors of {' and '.join(sorted(names))}")
    return min(names, default=None)


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to JSON in a ``line`` column, keeping null fields."""
    if df.dtypes[-1] == ("embedding", "array<float>"):
        line = encode_record_with_raw_json(
            df.columns[:-1], "embedding", encode_vector("embedding")
        )
    else:
        line = encode_record("*")
    return df.select(line.alias("line"))


def write_lines(lines_df: DataFrame, path: str, replace: bool = False) -> int:
    """Write the ``line`` column as text files and return the line count.

    If the directory exists, the write fails and changes nothing, unless ``replace`` is set and the
    directory is the output of an earlier write.
    """
    counts = RowCounts()
    with (
        files.replacing(lines_df.sparkSession, path) if replace else nullcontext(path)
    ) as output_dir:
        counts.watch(lines_df.select("line"), "lines").write.text(output_dir)
    return counts.result()["lines"]


def write_jsonl(df: DataFrame, path: str, replace: bool = False) -> int:
    """Write one JSON object per row using ``write_lines`` and return the row count."""
    return write_lines(to_json_lines(df), path, replace)
