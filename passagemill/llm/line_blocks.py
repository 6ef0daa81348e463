"""Partitioning of lines into deduplicated blocks with a single shuffle.

A line's block is determined by its length and hash, so all of its duplicates land in the same
block. Each task first deduplicates its own lines, like a map-side combiner, so frequently repeated
lines do not become hot keys.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from passagemill.llm.arrays import run_starts
from passagemill.plans.packed import serialize_rows, unpack
from passagemill.plans.sizing import get_shuffle_partitions

POSITION_COLUMNS = ["doc_id", "line_no"]
_ROW_SPARK_SCHEMA = (
    "block bigint, band bigint, pieces array<binary>, doc_id bigint, line_no int"
)
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"block": pa.int64(), "band": pa.int64(), "pieces": pa.list_(pa.binary())}
)
_ROW_ARROW_SCHEMA = pa.schema(
    [*_BLOCK_ARROW_SCHEMA, ("doc_id", pa.int64()), ("line_no", pa.int32())]
)
_PIECE_BYTES = 128 << 10
_RUN_BYTES = 20 << 20
# Split the output because Spark retains the buffers of the largest batch it has received.
_BATCHES_PER_RUN = 8


def deal_lines(
    lines: DataFrame, shortest: Sequence[int], n_blocks: Sequence[int]
) -> DataFrame:
    """Partition lines into blocks, returning one row per block and one per exact duplicate.

    Block rows have ``block``, ``band`` and ``pieces``; duplicate rows have only a position. Band i
    has ``n_blocks[i]`` blocks and starts at length ``shortest[i]``. A block holds the earliest
    position, text and ``length`` of each of its distinct lines, sorted by position.
    """
    position = col("doc_id").cast("bigint"), "line_no"
    build_blocks = partial(
        _build_partial_blocks, shortest=shortest, n_blocks=np.array(n_blocks)
    )
    partial_blocks = lines.select(
        *position, "line", xxhash64("line").alias("hash")
    ).mapInArrow(build_blocks, _ROW_SPARK_SCHEMA)
    n_partitions = get_shuffle_partitions(lines.sparkSession)
    partition_id = pmod(
        coalesce("block", xxhash64(*POSITION_COLUMNS)), lit(n_partitions)
    ).cast("int")
    partitioned = partial_blocks.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("block")
    return partitioned.mapInArrow(_merge_partial_blocks, _ROW_SPARK_SCHEMA)


def _build_partial_blocks(
    batches: Iterable[pa.RecordBatch], shortest: Sequence[int], n_blocks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate rows and partial blocks of each coalesced batch of lines."""
    band_offsets = np.cumsum(n_blocks) - n_blocks
    for lines in _coalesce_batches(batches):
        distinct_rows, duplicates = _split_distinct_and_duplicates(lines)
        yield duplicates
        lines = lines.append_column("length", pc.utf8_length(lines["line"]))
        band_ids = np.searchsorted(shortest, lines["length"].to_numpy(), "right") - 1
        block_ids = (
            band_offsets[band_ids] + lines["hash"].to_numpy() % n_blocks[band_ids]
        )
        distinct_rows = distinct_rows[np.argsort(block_ids[distinct_rows], stable=True)]
        lines = lines.drop_columns("hash")
        partial_blocks = []
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(block_ids[distinct_rows])), len(distinct_rows)]
        ):
            row = distinct_rows[start]
            serialized = serialize_rows(lines.take(distinct_rows[start:end]), "lz4")
            partial_blocks.append(
                {"block": block_ids[row], "band": band_ids[row], "pieces": [serialized]}
            )
        yield from pa.Table.from_pylist(partial_blocks, _ROW_ARROW_SCHEMA).to_batches(
            1 + len(partial_blocks) // _BATCHES_PER_RUN
        )
    pa.default_memory_pool().release_unused()


def _merge_partial_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge partial blocks and pass duplicate rows through. Only distinct lines accumulate in memory."""
    for (block, band), group in groupby(
        _deserialize_partial_blocks(batches), itemgetter(0, 1)
    ):
        group_batches = map(itemgetter(2), group)
        distinct_lines = None
        if block is None:
            yield from group_batches
            continue
        for batch in _coalesce_batches(group_batches):
            lines = (
                batch
                if distinct_lines is None
                else pa.concat_batches([distinct_lines, batch])
            )
            distinct_rows, duplicates = _split_distinct_and_duplicates(lines)
            distinct_lines = lines.take(distinct_rows)
            yield duplicates
        merged = {
            "block": block,
            "band": band,
            "pieces": _split_into_pieces(serialize_rows(distinct_lines, "zstd")),
        }
        yield pa.RecordBatch.from_pylist([merged], _ROW_ARROW_SCHEMA)
    pa.default_memory_pool().release_unused()


def _deserialize_partial_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int | None, int | None, pa.RecordBatch]]:
    """Yield ``(block, band, lines)`` per partial block. Duplicate rows have null keys and sort first."""
    for batch in batches:
        if n_duplicates := batch["block"].null_count:
            yield None, None, _to_duplicate_rows(batch[:n_duplicates])
        for row in batch[n_duplicates:].to_pylist():
            yield row["block"], row["band"], unpack(*row["pieces"])


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= _RUN_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _split_distinct_and_duplicates(
    lines: pa.RecordBatch,
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the row indices of first occurrences, sorted by position, and the duplicate rows."""
    order = np.lexsort([lines[name].to_numpy() for name in reversed(POSITION_COLUMNS)])
    line_ids = lines["line"].dictionary_encode().indices.to_numpy()[order]
    is_first = np.zeros(len(order), bool)
    is_first[np.unique(line_ids, return_index=True)[1]] = True
    return order[is_first], _to_duplicate_rows(
        lines.select(POSITION_COLUMNS).take(order[~is_first])
    )


def _to_duplicate_rows(lines: pa.RecordBatch) -> pa.RecordBatch:
    null_columns = (pa.nulls(len(lines), field.type) for field in _BLOCK_ARROW_SCHEMA)
    return pa.record_batch(
        [*null_columns, *lines.select(POSITION_COLUMNS).columns],
        schema=_ROW_ARROW_SCHEMA,
    )


def _split_into_pieces(serialized: bytes) -> list[bytes | None]:
    """Split a serialized block into pieces, followed by a null end marker."""
    offsets = range(0, len(serialized), _PIECE_BYTES)
    return [*(serialized[offset : offset + _PIECE_BYTES] for offset in offsets), None]
