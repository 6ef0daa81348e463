"""Find keys that occur in multiple documents, at very large scale (such as one key per word).

Each row is only a few numbers, so per-row overhead would far outweigh the data itself. Rows are
therefore shuffled in packed form, one record per bucket and batch, with each column encoded as a
binary value. A task then sorts each bucket. Hot keys could overflow their bucket, so they are
handled separately with an aggregation and a join.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_if, min_by, when, xxhash64

from passagemill.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    mix64,
    run_starts,
    to_utf8_bytes,
)
from passagemill.llm.stored import Stored
from passagemill.plans.scratch import small_arrow_batches, working_table
from passagemill.plans.sizing import core_count

type Columns = dict[str, np.ndarray]

_TARGET_BUCKET_ROWS = 750_000
_BATCH_ROWS = 1 << 18
# A key is hot in a batch if its row count exceeds both this and the batch's average bucket size.
_MIN_HOT_KEY_THRESHOLD = 16
_NUMPY_TYPES = {"bigint": np.int64, "int": np.int32, "boolean": np.bool_}
_INPUT_TYPES = {
    "doc_id": "bigint",
    "origin": "int",
    "key": "bigint",
    "fresh": "boolean",
}
_KEY_STATS_TYPES = {
    "source_id": "bigint",
    "source_origin": "int",
    "group": "bigint",
    "n": "bigint",
}
_HOT_BUCKET = -1
_BUCKETS_PER_HOT_TASK = 8


@dataclass(frozen=True)
class PackedRows:
    """Packed rows with the given column ``types``. All rows of a document part share a bucket."""

    packs: DataFrame
    types: dict[str, str]
    n_buckets: int

    def rows(self) -> DataFrame:
        """Unpack into a DataFrame of individual rows."""
        types = self.types

        def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (pa.record_batch(_unpack(batch, types)) for batch in batches)

        return self.packs.mapInArrow(unpack, ", ".join(map(" ".join, types.items())))

    def map(
        self, func: Callable[[Columns], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Repartition by bucket and call ``func`` once per bucket with all of its rows."""
        types = self.types

        def map_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _coalesce_batches(
                (_unpack(batch, types) for batch in batches), math.inf
            ):
                yield from func(rows)

        return self.packs.repartitionById(self.n_buckets, "bucket").mapInArrow(
            map_bucket, schema
        )


@contextmanager
def shared_keys(
    parts: DataFrame,
    keys: Callable[[Iterable[pa.RecordBatch]], Iterator[Columns]],
    about: float,
    columns: Sequence[str],
) -> Iterator[PackedRows]:
    """Yield the requested ``columns`` of the rows whose key occurs in multiple documents.

    ``keys`` converts batches of ``parts`` to key rows, and ``about`` is their estimated total count.
    Each row identifies its document part by ``doc_id`` and ``origin``, and has a ``key``, a
    ``fresh`` flag and any additional int columns.

    Rows are enriched with per-key statistics: ``source_id`` and ``source_origin`` identify the key's
    first part, ``n`` counts its fresh rows, and ``group`` is a fingerprint of those rows' parts.

    The result is only valid inside the ``with`` block.
    """
    n_cores = core_count(parts.sparkSession)
    n_buckets = max(n_cores, math.ceil(about / _TARGET_BUCKET_ROWS))
    input_types = {
        name: "int" for name in columns if name not in _KEY_STATS_TYPES
    } | _INPUT_TYPES
    flagged_types = input_types | {"hot": "boolean"}
    enriched_types = input_types | _KEY_STATS_TYPES
    output_types = {name: enriched_types[name] for name in columns}

    def pack_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _coalesce_batches(keys(batches), _BATCH_ROWS):
            buckets, rows["hot"] = _assign_key_buckets(rows, n_buckets)
            yield _pack(rows, buckets, flagged_types)

    def enrich_bucket(rows: Columns) -> Iterator[pa.RecordBatch]:
        shared_rows, hot_rows = _with_key_stats(rows)
        buckets = _hash_parts(shared_rows) % n_buckets
        yield _pack(
            {name: shared_rows[name] for name in columns}, buckets, enriched_types
        )
        for start in range(0, len(hot_rows["key"]), _BATCH_ROWS):
            chunk = _take_rows(hot_rows, slice(start, start + _BATCH_ROWS))
            yield _pack(chunk, np.full(len(chunk["key"]), _HOT_BUCKET), enriched_types)

    def pack_by_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            {name: np.asarray(batch[name]) for name in columns} for batch in batches
        )
        for rows in _coalesce_batches(chunks, _BATCH_ROWS):
            yield _pack(rows, _hash_parts(rows) % n_buckets, output_types)

    bucketed = PackedRows(
        parts.mapInArrow(pack_by_key, _packed_schema(flagged_types)),
        flagged_types,
        n_buckets,
    )
    enriched_df = bucketed.map(enrich_bucket, _packed_schema(enriched_types))
    with (
        small_arrow_batches(parts.sparkSession),
        working_table(enriched_df, compression="zstd") as staged_df,
    ):
        is_hot = col("bucket") == _HOT_BUCKET
        cold_df, hot_df = staged_df.where(~is_hot).select(
            "bucket", *columns
        ), staged_df.where(is_hot)
        if hot_df.isEmpty():
            yield PackedRows(cold_df, output_types, n_buckets)
            return
        hot_df = hot_df.select(*input_types).coalesce(
            max(n_cores, n_buckets // _BUCKETS_PER_HOT_TASK)
        )
        hot_df = _with_key_stats_by_join(
            PackedRows(hot_df, input_types, n_buckets).rows()
        )
        with working_table(
            hot_df[list(columns)].mapInArrow(pack_by_part, _packed_schema(output_types))
        ) as packed_hot_df:
            yield PackedRows(cold_df.union(packed_hot_df), output_types, n_buckets)


def _assign_key_buckets(rows: Columns, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's bucket and whether its key is hot.

    One row of each hot key stays in the key's hash bucket to flag the key as hot there. The
    remaining rows are salted across all buckets.
    """
    hashes = mix64(rows["key"].view(np.uint64))
    buckets = hashes % n_buckets
    slots = (hashes >> 32).astype(int) % _BATCH_ROWS
    is_hot = np.bincount(slots)[slots] > max(
        _MIN_HOT_KEY_THRESHOLD, len(slots) / n_buckets
    )
    salted_idx = np.delete(
        np.flatnonzero(is_hot), np.unique(hashes[is_hot], return_index=True)[1]
    )
    buckets[salted_idx] = (
        _hash_parts(_take_rows(rows, salted_idx)) + salted_idx.astype(np.uint64)
    ) % n_buckets
    return buckets, is_hot


def _with_key_stats(rows: Columns) -> tuple[Columns, Columns]:
    """Return a complete bucket's shared-key rows with key statistics, and its hot-key rows."""
    is_hot = np.isin(rows["key"], np.unique(rows["key"][rows.pop("hot")]))
    order = np.argsort(rows["key"])
    order = order[~is_hot[order]]
    is_start = np.append(run_starts(rows["key"][order]), True)
    repeated = _take_rows(rows, order := order[~(is_start[:-1] & is_start[1:])])
    is_start = run_starts(repeated["key"])
    doc_ids = repeated["doc_id"]
    is_fresh = repeated["fresh"]
    starts = np.flatnonzero(is_start)
    run_ids = np.cumsum(is_start) - 1
    min_doc_ids = np.minimum.reduceat(doc_ids, starts)
    key_stats = {
        "source_id": min_doc_ids,
        "source_origin": np.maximum.reduceat(
            repeated["origin"] * (doc_ids == min_doc_ids[run_ids]), starts
        ),
        "group": np.bitwise_xor.reduceat(_hash_parts(repeated) * is_fresh, starts).view(
            np.int64
        ),
        "n": np.add.reduceat(is_fresh, starts, dtype=np.int64),
    }
    # Preserve the input order: rows of the same part are contiguous, so they compress well.
    row_run_ids = np.full(len(is_hot), -1)
    row_run_ids[order] = np.where(
        (np.maximum.reduceat(doc_ids, starts) > min_doc_ids)[run_ids], run_ids, -1
    )
    shared_idx = np.flatnonzero(row_run_ids >= 0)
    return _take_rows(rows, shared_idx) | _take_rows(
        key_stats, row_run_ids[shared_idx]
    ), _take_rows(rows, is_hot)


def _with_key_stats_by_join(df: DataFrame) -> DataFrame:
    """Return shared-key rows like ``_with_key_stats``, using a join that scales to hot keys."""
    key_stats_df = df.groupBy("key").agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last_id"),
        min_by("origin", "doc_id").alias("source_origin"),
        bit_xor(when(col("fresh"), xxhash64("doc_id", "origin"))).alias("group"),
        count_if("fresh").alias("n"),
    )
    return Stored(key_stats_df.where("source_id < last_id").drop("last_id")).fetch(
        df, "key"
    )


def _hash_parts(rows: Columns) -> np.ndarray:
    return mix64(
        mix64(rows["doc_id"].view(np.uint64) + HASH_MULTIPLIER)
        + rows["origin"].astype(np.uint64)
    )


def _take_rows(rows: Columns, indexer: np.ndarray | slice) -> Columns:
    return {name: values[indexer] for name, values in rows.items()}


def _coalesce_batches(batches: Iterable[Columns], min_rows: float) -> Iterator[Columns]:
    """Merge consecutive batches to at least ``min_rows`` rows each. The last may be smaller."""
    buffers, n_rows = {}, 0
    for batch in batches:
        for name, values in batch.items():
            buffers.setdefault(name, []).append(values)
        if (n_rows := n_rows + len(batch["doc_id"])) >= min_rows:
            yield {name: np.concatenate(buffers.pop(name)) for name in list(buffers)}
            n_rows = 0
    if n_rows:
        yield {name: np.concatenate(buffers.pop(name)) for name in list(buffers)}


def _packed_schema(types: dict[str, str]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in types)])


def _pack(rows: Columns, buckets: np.ndarray, types: dict[str, str]) -> pa.RecordBatch:
    """Pack rows into one record per bucket. Columns in ``types`` missing from ``rows`` are null."""
    sort_keys = buckets - buckets.min(initial=0)
    order = np.argsort(
        sort_keys.astype(np.min_scalar_type(sort_keys.max(initial=0))), kind="stable"
    )
    offsets = np.append(np.flatnonzero(run_starts(buckets[order])), len(order))
    packed = {"bucket": buckets[order[offsets[:-1]]].astype(np.int32)}
    for name, sql_type in types.items():
        if name in rows:
            packed[name] = Ragged(
                rows[name][order].astype(_NUMPY_TYPES[sql_type]), offsets
            ).to_binary()
        else:
            packed[name] = pa.nulls(len(offsets) - 1, pa.binary())
    return pa.record_batch(packed)


def _unpack(batch: pa.RecordBatch, types: dict[str, str]) -> Columns:
    return {
        name: to_utf8_bytes(batch[name]).values.view(_NUMPY_TYPES[sql_type])
        for name, sql_type in types.items()
    }
