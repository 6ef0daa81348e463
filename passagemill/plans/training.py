"""Iterative training passes that each aggregate a table into one model-sized array."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from passagemill.plans.sizing import BROADCAST_BYTES, limit_partitions, get_size_limit

_MAX_COLLECT_BYTES = 32 << 20
_VALUES_PER_SEGMENT = 1 << 12
_SEGMENT_SCHEMA = "start bigint, data binary"


class TrainingSet:
    """Context manager that caches a table while a model is fitted to it.

    Caching preserves lineage, so blocks on a lost executor can be recomputed.
    """

    def __init__(self, rows: DataFrame):
        self.rows = limit_partitions(rows)

    def __enter__(self) -> "TrainingSet":
        self.rows.persist()
        return self

    def __exit__(self, *error: object) -> None:
        self.rows.unpersist()

    def add_up(
        self,
        accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
        shape: tuple[int, ...],
        dtype: type = np.float64,
    ) -> np.ndarray:
        """Call ``accumulate(acc, batch)`` on every batch and sum the per-task accumulators.

        Each task emits only its nonzero segments. If the accumulators together are too large to
        collect to the driver, they are first summed by segment in a shuffle.
        """

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            acc = np.zeros(shape, dtype)
            for batch in batches:
                accumulate(acc, batch)
            for start in range(0, acc.size, _VALUES_PER_SEGMENT):
                if (values := acc.ravel()[start : start + _VALUES_PER_SEGMENT]).any():
                    yield _make_segment_batch(start, values)

        def merge_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start, values in _sum_segments(batches, dtype).items():
                yield _make_segment_batch(start, values)

        result = np.zeros(shape, dtype)
        segments = self.rows.mapInArrow(aggregate_partition, _SEGMENT_SCHEMA)
        max_bytes = min(
            _MAX_COLLECT_BYTES, get_size_limit(self.rows.sparkSession, BROADCAST_BYTES)
        )
        if self.rows.rdd.getNumPartitions() * result.nbytes > max_bytes:
            segments = segments.repartition("start").mapInArrow(
                merge_segments, _SEGMENT_SCHEMA
            )
        for start, values in _sum_segments(
            segments.toArrow().to_batches(), dtype
        ).items():
            result.ravel()[start : start + len(values)] = values
        return result


def _make_segment_batch(start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "data": [values.tobytes()]})


def _sum_segments(
    batches: Iterable[pa.RecordBatch], dtype: type
) -> dict[int, np.ndarray]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, data in zip(batch["start"].to_pylist(), batch["data"], strict=True):
            sums[start] = sums.get(start, 0) + np.frombuffer(data.as_buffer(), dtype)
    return sums
