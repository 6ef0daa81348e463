"""Serialize blocks of rows into binary values that are stored once and read by many tasks.

Pairing all blocks through a shuffle writes each block once per pair, so shuffle files grow
quadratically with the input. A Cartesian join of materialized blocks writes no shuffle files.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id

# monotonically_increasing_id() starts each partition at a multiple of this value.
_PARTITION_ROWS = 1 << 33


def serialize_rows(rows: pa.Table | pa.RecordBatch, compression: str) -> bytes:
    """Serialize rows to an Arrow IPC stream compressed with ``lz4`` or ``zstd``."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(pa.table(rows).combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack(block: pa.Scalar | bytes) -> pa.RecordBatch:
    """Deserialize a block produced by ``serialize_rows``. It must contain at least one row."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    data = block if isinstance(block, bytes) else block.as_buffer()
    return pa.ipc.open_stream(data, options=options).read_next_batch()


def is_first_in_partition() -> Column:
    """Return a boolean column that is true for the first row of each partition."""
    return monotonically_increasing_id() % _PARTITION_ROWS == 0


def cartesian_join(
    streamed_df: DataFrame, buffered_df: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Join without a shuffle or broadcast, using one task per pair of partitions."""
    pairs = streamed_df.crossJoin(buffered_df.hint("shuffle_replicate_nl"))
    return pairs if condition is None else pairs.where(condition)
