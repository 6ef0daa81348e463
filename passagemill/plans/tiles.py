"""Partition a vector search between two large tables into task-sized tiles.

A tile pairs a block of queries, buffered in memory, with a block of points, which is streamed.
Rows are assigned to blocks by unique key, so a skewed vector or cell cannot overload a tile. In a
large all-pairs search, each block is materialized once and read by its tiles instead of shuffled.
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from passagemill.kernels.scan import SearchSpec, scan_points
from passagemill.plans.packed import (
    is_first_in_partition,
    serialize_rows,
    cartesian_join,
    unpack,
)
from passagemill.plans.scratch import materialize, eager_shuffle_cleanup
from passagemill.plans.sizing import (
    TILE_ROWS,
    broadcast_if_small,
    core_count,
    get_size_limit,
)

_TILE_KEYS = ("_grid", "_query_block", "_point_block")
_TILE_SIDE_KEYS = (*_TILE_KEYS, "_is_point")
# In an all-pairs search, a point block has this many times more rows than a query block.
_POINT_BLOCK_FACTOR = 8
# Replicating a query costs more than a point, since each copy also sends hits to the final merge.
_QUERY_COPY_COST = 2
# Shuffling a vector costs more than re-reading it, since it is written, sorted and often spilled.
_SHUFFLED_COPY_COST = 16
_MAX_TASKS = 200_000


@dataclass(frozen=True)
class TileLayout:
    """Queries and points, each row tagged with its ``_grid`` and that grid's block counts."""

    queries: DataFrame
    points: DataFrame
    n_tiles: int
    n_read: int  # total vectors read across all tiles
    blocks: tuple[int, int] | None = (
        None  # (query, point) block counts, if materializing blocks
    )


def choose_layout(
    queries: DataFrame, n_queries: int, points: DataFrame, by_cell: bool
) -> TileLayout:
    """Choose the layout with the lowest vector replication cost."""
    if not by_cell:
        return one_grid(queries, n_queries, points, points.count())
    cell_sizes = materialize(
        points.groupBy("cell_id").agg(count("*").alias("n_points"))
    )
    n_points = cell_sizes.agg(F.sum("n_points")).first()[0] or 0
    single_grid = one_grid(queries, n_queries, points, n_points)
    per_cell = grid_per_cell(queries, points, cell_sizes)
    n_rows = n_queries + n_points
    is_cheaper = (
        _SHUFFLED_COPY_COST * (per_cell.n_read - n_rows) < single_grid.n_read - n_rows
    )
    return per_cell if is_cheaper else single_grid


def one_grid(
    queries: DataFrame, n_queries: int, points: DataFrame, n_points: int
) -> TileLayout:
    """Build a single grid that pairs every query block with every point block.

    Blocks are made smaller than memory requires so that tiles fill complete task waves, using the
    grid shape that minimizes replication. Blocks are materialized unless the whole search would
    fit in one tile, in which case the shuffle size is already bounded.
    """
    spark = points.sparkSession
    block_rows = get_size_limit(spark, TILE_ROWS)
    n_cores = core_count(spark)
    min_query_blocks = max(1, math.ceil(n_queries / block_rows))
    min_point_blocks = max(1, math.ceil(n_points / (_POINT_BLOCK_FACTOR * block_rows)))
    n_tasks = math.ceil(min_query_blocks * min_point_blocks / n_cores) * n_cores
    optimal_point_blocks = round(
        math.sqrt(n_tasks * n_points / max(1, _QUERY_COPY_COST * n_queries))
    )
    point_blocks = min(
        max(optimal_point_blocks, min_point_blocks), n_tasks // min_query_blocks
    )
    query_blocks = n_tasks // point_blocks
    point_blocks = n_tasks // query_blocks
    fits_one_tile = min_query_blocks == min_point_blocks == 1
    grid = {"_grid": 0, "_query_blocks": query_blocks, "_point_blocks": point_blocks}
    columns = {name: lit(value).cast("bigint") for name, value in grid.items()}
    return TileLayout(
        queries.withColumns(columns),
        points.withColumns(columns),
        n_tiles=query_blocks * point_blocks,
        n_read=n_queries * point_blocks + n_points * query_blocks,
        blocks=None if fits_one_tile else (query_blocks, point_blocks),
    )


def grid_per_cell(
    queries: DataFrame, points: DataFrame, cell_sizes: DataFrame
) -> TileLayout:
    """Build one grid per cell, replicating each query to all of its ``cells``.

    ``cell_sizes`` provides ``n_points`` for each cell.
    """
    block_rows = get_size_limit(points.sparkSession, TILE_ROWS)
    probes = queries.withColumn("_grid", explode("cells")).withColumn(
        "cells", array("_grid")
    )
    n_queries = col("count")
    n_points = col("n_points")
    query_blocks = ceil(n_queries / block_rows)
    point_blocks = ceil(n_points / block_rows)
    counts = probes.groupBy("_grid").count()
    counts = materialize(
        counts.join(cell_sizes.withColumnRenamed("cell_id", "_grid"), "_grid")
    )
    n_grids, n_tiles, n_shuffled = counts.agg(
        count("*"),
        F.sum(query_blocks * point_blocks),
        F.sum(n_queries * point_blocks + n_points * query_blocks),
    ).first()
    blocks = (query_blocks.alias("_query_blocks"), point_blocks.alias("_point_blocks"))
    grids = broadcast_if_small(counts.select("_grid", *blocks), n_grids)
    return TileLayout(
        probes.join(grids, "_grid"),
        points.withColumn("_grid", col("cell_id")).join(grids, "_grid"),
        n_tiles or 1,
        n_shuffled or 0,
    )


def score_tiles(layout: TileLayout, spec: SearchSpec, schema: StructType) -> DataFrame:
    """Run ``scan_points`` on every tile in the layout."""
    query_columns = [
        *spec.query_key,
        "query_vector",
        *(["cells"] if spec.by_cell else []),
    ]
    point_columns = [*schema.names[len(spec.query_key) + 1 :], "vector"]
    if layout.blocks:
        sides = layout.queries.select(query_columns), layout.points.select(
            point_columns
        )
        return _score_materialized_blocks(*sides, *layout.blocks, spec, schema)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, tile_queries = None, None
        for (*tile, is_point), runs in itertools.groupby(
            _split_by_side(batches), _get_side_key
        ):
            if not is_point:
                current_tile = tile
                tile_queries = pa.Table.from_batches(runs).select(query_columns)
            elif tile == current_tile:
                point_batches = (run.select(point_columns) for run in runs)
                yield from scan_points(tile_queries, point_batches, spec)

    queries = (
        layout.queries.withColumn(
            "_query_block", _hash_to_block(spec.query_key, "_query_blocks")
        )
        .withColumn("_point_block", _explode_blocks("_point_blocks"))
        .withColumn("_is_point", lit(0))
    )
    points = (
        layout.points.withColumn(
            "_point_block", _hash_to_block(spec.point_key, "_point_blocks")
        )
        .withColumn("_query_block", _explode_blocks("_query_blocks"))
        .withColumn("_is_point", lit(1))
    )
    tiles = _partition_tiles_round_robin(
        queries.unionByName(points, allowMissingColumns=True), layout
    )
    # Sorting points by cell yields a few large matrix multiplications instead of many small ones.
    sort_columns = [*_TILE_SIDE_KEYS, "cell_id"] if spec.by_cell else _TILE_SIDE_KEYS
    return tiles.sortWithinPartitions(*sort_columns).mapInArrow(score_partition, schema)


def _score_materialized_blocks(
    queries: DataFrame,
    points: DataFrame,
    query_blocks: int,
    point_blocks: int,
    spec: SearchSpec,
    schema: StructType,
) -> DataFrame:
    """Materialize both sides once and score each pair of blocks in its own task."""

    def serialize_queries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield pa.record_batch(
                {"queries": [serialize_rows(pa.Table.from_batches(buffered), "lz4")]}
            )

    def serialize_points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"points": [serialize_rows(batch, "lz4")]})
            for batch in batches
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            blobs = (
                blob
                for batch in itertools.chain([first], batches)
                for blob in batch["points"]
            )
            yield from scan_points(
                pa.table(unpack(first["queries"][0])), map(unpack, blobs), spec
            )

    n_partitions = point_blocks * _POINT_BLOCK_FACTOR
    if spec.by_cell:
        partitioned_points = points.repartitionByRange(
            n_partitions, "cell_id", *spec.point_key
        )
        partitioned_points = partitioned_points.sortWithinPartitions("cell_id")
    else:
        partitioned_points = points.repartition(n_partitions, *spec.point_key)
    block_id = pmod(xxhash64(*spec.query_key), lit(query_blocks)).cast("int")
    partitioned_queries = queries.repartitionById(query_blocks, block_id)
    with eager_shuffle_cleanup(points.sparkSession):
        query_blobs = materialize(
            partitioned_queries.mapInArrow(serialize_queries, "queries binary")
        )
        point_blobs = materialize(
            partitioned_points.mapInArrow(serialize_points, "points binary")
        )
    tiles = cartesian_join(point_blobs.coalesce(point_blocks), query_blobs)
    tiles = tiles.withColumn("queries", when(is_first_in_partition(), col("queries")))
    return tiles.mapInArrow(score_partition, schema)


def _hash_to_block(key: Sequence[str], blocks: str) -> Column:
    return pmod(xxhash64(*key), col(blocks))


def _explode_blocks(blocks: str) -> Column:
    return explode(sequence(lit(0), col(blocks) - 1))


def _partition_tiles_round_robin(rows: DataFrame, layout: TileLayout) -> DataFrame:
    """Assign each grid's tiles to partitions round-robin. Hashing would load tasks unevenly."""
    spark = rows.sparkSession
    target_tasks = max(
        core_count(spark), layout.n_read // get_size_limit(spark, TILE_ROWS)
    )
    n_tasks = min(target_tasks, layout.n_tiles, _MAX_TASKS)
    tile_index = (
        F.hash("_grid")
        + col("_query_block") * col("_point_blocks")
        + col("_point_block")
    )
    return rows.repartitionById(n_tasks, pmod(tile_index, lit(n_tasks)).cast("int"))


def _split_by_side(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted batches so that each slice holds only queries or only points from one tile."""
    for batch in batches:
        side_keys = np.column_stack([batch[name] for name in _TILE_SIDE_KEYS])
        boundaries = np.flatnonzero((side_keys[1:] != side_keys[:-1]).any(axis=1)) + 1
        for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
            yield batch[start:end]


def _get_side_key(run: pa.RecordBatch) -> list[int]:
    return [run[name][0].as_py() for name in _TILE_SIDE_KEYS]
