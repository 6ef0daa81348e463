"""Sum L2-normalized vectors by key."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from passagemill.defaults import DIMENSION
from passagemill.kernels.vectors import Vectors, add_rows_by_group, to_lists, to_matrix

_MOST_KEYS_HELD = 10_000


def sum_unit_vectors(rows: DataFrame, key: str, dim: int = DIMENSION) -> DataFrame:
    """Normalize valid vectors and return their ``total`` and ``n_points`` per non-null ``key``.

    Each task pre-aggregates before the shuffle, so a hot key is reduced to a few partial sums.
    """

    def normalize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = Vectors.usable(batch["vector"], dim)
            yield _sums(
                key,
                batch[key].take(vectors.rows),
                vectors.unit(),
                np.ones(len(vectors)),
            )

    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            sums = _sum_by_key(pa.concat_batches([*buffered, batch]), key, dim)
            # Keep the last key buffered: in sorted input, only it can continue in the next batch.
            n_to_flush = len(sums) - 1 if len(sums) > _MOST_KEYS_HELD else 0
            yield sums[:n_to_flush]
            buffered = [sums[n_to_flush:]]
        yield from buffered

    schema = StructType([rows.schema[key]]).toNullable()
    schema = schema.add("total", ArrayType(DoubleType())).add("n_points", "long")
    keyed = rows.select(key, "vector").dropna(subset=[key])
    partial_sums = keyed.mapInArrow(
        lambda batches: combine(normalize_batches(batches)), schema
    )
    return (
        partial_sums.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(combine, schema)
    )


def _sums(
    key: str, keys: pa.Array, totals: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    columns = {
        key: keys,
        "total": to_lists(totals),
        "n_points": counts.astype(np.int64),
    }
    return pa.record_batch(columns)


def _sum_by_key(batch: pa.RecordBatch, key: str, dim: int) -> pa.RecordBatch:
    """Aggregate the batch to one row per key, in order of first appearance."""
    encoded_keys = batch[key].dictionary_encode()
    groups = np.asarray(encoded_keys.indices)
    n_groups = len(encoded_keys.dictionary)
    totals = np.zeros((n_groups, dim))
    add_rows_by_group(totals, groups, to_matrix(batch["total"], dim))
    return _sums(
        key,
        encoded_keys.dictionary,
        totals,
        np.bincount(groups, batch["n_points"], n_groups),
    )
