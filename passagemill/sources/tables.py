"""Parquet readers and writers for plain tables and fitted model arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from passagemill.schemas import TABLE_SCHEMAS
from passagemill.sources.files import replacing

_BYTES_PER_TRIGGER = 64 << 30


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name.parquet``, a file or a directory, from ``tables_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``tables_dir`` in the given order."""
    return [read_table(spark, tables_dir, name) for name in names]


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream with a bounded micro-batch size."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", _BYTES_PER_TRIGGER
    )
    # The file stream source rejects a single file path but accepts a glob that matches one file.
    return reader.parquet(f"{tables_dir}/{{{name}.parquet}}")


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing any earlier output, and read it back."""
    with replacing(df.sparkSession, path) as output_dir:
        df.write.partitionBy(*partition_by).parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Save a fitted model's named arrays, one row per array."""
    rows = [
        {
            "name": name,
            "dtype": array.dtype.str,
            "shape": array.shape,
            "data": array.tobytes(),
        }
        for name, array in arrays.items()
    ]
    write_table(spark.createDataFrame(pa.Table.from_pylist(rows)), path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays saved by ``write_arrays``, keyed by name."""
    return {
        row["name"]: np.frombuffer(row["data"], row["dtype"]).reshape(row["shape"])
        for row in spark.read.parquet(path).toArrow().to_pylist()
    }
