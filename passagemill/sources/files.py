"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not cover."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Matches the data files, markers, checksums and partition directories that Spark writes.
_WRITER_OUTPUT_PATTERN = re.compile(r"part-.*|_.*|\..*\.crc|\.spark-staging-.*|\w+=.*")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def resolve_directories(spark: SparkSession, pattern: str) -> list[str]:
    """Return the directories matching a path or glob, or the parent directories for files."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    if len(matches) and matches[0].isFile():
        matches = fs.globStatus(hadoop_path.getParent())
    return [match.getPath().toString() for match in matches]


def list_input_files(rows: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file, using Spark's existing file listing."""
    spark = rows.sparkSession
    # DataFrame.inputFiles would fetch the names from the JVM one by one.
    listing = spark._jvm.scala.Predef.genericWrapArray(rows._jdf.inputFiles()).mkString(
        "\n"
    )
    paths = pa.array(listing.replace(":///", ":/").splitlines(), pa.string())
    return spark.createDataFrame(pa.table({"file_path": paths}))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    _rename(spark, temp_path, path)


def read_small_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` on success, or ``folder`` itself if it is new.

    Existing output stays readable until the write completes. It is then moved to a sibling backup,
    ``_NAME.TIME.replaced``, and never deleted. Raises FileExistsError if the directory contains
    anything other than Spark output.
    """
    if not exists(spark, folder):
        yield folder
        return
    unexpected = [
        name
        for name in list_names(spark, folder)
        if not _WRITER_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"Will not replace {folder}: {unexpected[0]} is no job's output"
        )
    parent, _, name = _qualify_path(spark, folder).rpartition("/")
    sibling_prefix = f"{parent}/_{name}.{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    yield f"{sibling_prefix}.draft"
    _rename(spark, folder, f"{sibling_prefix}.replaced")
    _rename(spark, f"{sibling_prefix}.draft", folder)


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise ValueError if ``source`` is at or under ``output`` and would be replaced with it."""
    if f"{_qualify_path(spark, source)}/".startswith(
        f"{_qualify_path(spark, output)}/"
    ):
        raise ValueError(f"The output {output} must not contain the input {source}")


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
