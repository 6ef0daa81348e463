"""Load evaluation question sets, and read and write evaluation reports."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace

from passagemill import schemas
from passagemill.defaults import ARMS
from passagemill.plans.skew import skew_join, with_row_number
from passagemill.sources.files import list_input_files
from passagemill.sources.jsonl import read_jsonl, write_jsonl


def load_questions(
    spark: SparkSession, source: DataFrame | str | Sequence[str]
) -> DataFrame:
    """Return a DataFrame as is, or build one from texts with ids from 1, keeping duplicates."""
    if isinstance(source, DataFrame):
        return source
    texts = [source] if isinstance(source, str) else source
    question_ids = pa.array(range(1, len(texts) + 1), pa.int64())
    questions = {"question_id": question_ids, "question": pa.array(texts, pa.string())}
    return spark.createDataFrame(pa.table(questions))


def write_report(
    results_df: DataFrame, path: str, sort_key: str = "question_id"
) -> DataFrame:
    """Overwrite the report at ``path`` and read it back.

    A report is JSON Lines. Reading its files in name order gives the results in ``sort_key`` order.
    """
    write_jsonl(results_df.orderBy(sort_key), path, replace=True)
    return read_jsonl(results_df.sparkSession, path, results_df.schema)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the nested evaluation results saved by ``write_report``."""
    return read_jsonl(spark, path, schemas.RESULT_SCHEMA)


def read_report_folders(spark: SparkSession, *paths: str) -> DataFrame:
    """Read ``write_report`` directories, given as paths or globs, into one row per result.

    ``report_id`` is the directory path and ``saved_at`` its latest file modification time. Each
    arm's column holds its evaluation, and ``position`` is the question's 1-based index in its report.
    """
    results_df = spark.read.json(
        list(paths), schemas.RESULT_SCHEMA, mode="FAILFAST"
    ).select(
        regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("report_id"),
        col("_metadata.file_modification_time").alias("saved_at"),
        "question_id",
        "question",
        *(col(f"{arm}.evaluation").alias(arm) for arm in ARMS),
    )
    results_df = with_row_number(results_df, "report_id", ["question_id"], "position")
    saved_at_df = results_df.groupBy("report_id").agg(
        F.max("saved_at").alias("saved_at")
    )
    return skew_join(
        results_df.drop("saved_at", "question_id"), saved_at_df, "report_id"
    )


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read reports saved as one multi-line JSON array per file, with the path as ``report_id``."""
    raw_df = spark.read.text(path, wholetext=True)
    non_empty_df = raw_df.select(
        col("_metadata.file_path").alias("report_id"),
        col("_metadata.file_modification_time").alias("saved_at"),
        col("value").alias("body"),
    )
    # Zero-byte files produce no rows, so recover them from Spark's input file listing.
    missing_df = list_input_files(raw_df).join(
        non_empty_df, col("file_path") == col("report_id"), "anti"
    )
    empty_reports_df = missing_df.select(
        col("file_path").alias("report_id"), lit("").alias("body")
    )
    return non_empty_df.unionByName(empty_reports_df, allowMissingColumns=True)
