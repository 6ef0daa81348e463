"""Exact nearest-neighbour search by cosine similarity.

Query-point pairs are scored by matrix multiplication within tasks, without materializing the cross
join. Each task emits at most k hits per query, and a window function merges the results.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, size
from pyspark.sql.types import DoubleType, StructField, StructType

from passagemill.defaults import DIMENSION, TOP_K
from passagemill.functions.vectors import vector_hash
from passagemill.kernels.scan import SearchSpec, scan_points
from passagemill.operators.hits import rank_hits
from passagemill.plans.scratch import materialize, small_arrow_batches
from passagemill.plans.sizing import (
    TILE_ROWS,
    limit_partitions,
    has_at_most_rows,
    share,
    get_size_limit,
    max_broadcast_vector_rows,
)
from passagemill.plans.skew import fetch, skew_join
from passagemill.plans.tiles import choose_layout, score_tiles

# Searches with at most this many hits run as a single scan. Above it, scoring is expensive enough
# to justify deduplicating queries and dropping payload columns first, then joining them back.
_MOST_HITS_IN_ONE_STEP = 20_000


def nearest(
    queries: DataFrame,
    points: DataFrame,
    k: int = TOP_K,
    *,
    query_key: Sequence[str] = ("question_id",),
    point_key: Sequence[str] = ("point_id",),
    one_per: str | None = None,
    by_cell: bool = False,
    dim: int = DIMENSION,
    decode: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest points as query key, ``score``, point columns and ``rank``.

    ``queries`` has a unique ``query_key`` and a ``query_vector``; ``points`` has a unique
    ``point_key`` and a ``vector``. The score is the rounded cosine similarity, and ties go to the
    lowest point key. Vectors are ignored unless they have ``dim`` finite values and are non-zero.

    With ``one_per``, only the best point for each value of that non-null column is kept. With
    ``by_cell``, a query is compared only to points whose ``cell_id`` is in its ``cells`` array.
    With ``decode``, ``vector`` holds codes, which that function decodes inside the scoring task.

    If the queries are small enough, they are broadcast and the points are scanned without a
    shuffle. Otherwise both sides are split into blocks, and each block pair is scored as one tile.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    search = SearchSpec(
        k, dim, tuple(query_key), tuple(point_key), one_per, by_cell, decode
    )
    queries = queries.select(
        *query_key, "query_vector", *(["cells"] if by_cell else [])
    )
    if by_cell:
        points = points.where(isnotnull("cell_id"))
    valid_queries = queries.where(size("query_vector") == dim)
    max_rows = min(
        _MOST_HITS_IN_ONE_STEP // k,
        max_broadcast_vector_rows(queries, "query_vector", dim),
    )
    if has_at_most_rows(queries, max_rows):
        hits = _rank(_score_by_broadcast(valid_queries, points, search), search)
    else:
        hits = _search_distinct_vectors(valid_queries, points, search)
    return hits.select(*query_key, "score", *points.drop("vector").columns, "rank")


def _search_distinct_vectors(
    queries: DataFrame, points: DataFrame, search: SearchSpec
) -> DataFrame:
    """Deduplicate queries by content hash, search, and join the hits back to the original keys."""
    content_cols = queries.drop(*search.query_key).columns
    hashed_queries = materialize(
        queries.withColumn("_query", vector_hash(*content_cols))
    )
    distinct_queries = hashed_queries.select("_query", *content_cols).dropDuplicates(
        ["_query"]
    )

    scan_cols = {
        *search.point_key,
        "vector",
        search.one_per,
        "cell_id" if search.by_cell else None,
    }
    payload_cols = [name for name in points.columns if name not in scan_cols]
    search_by_hash = replace(search, query_key=("_query",))
    hits = search_distinct(distinct_queries, points.drop(*payload_cols), search_by_hash)
    if payload_cols:
        hits = fetch(
            hits, points.select(*search.point_key, *payload_cols), *search.point_key
        )
    return skew_join(hashed_queries.drop(*content_cols), hits, "_query", how="inner")


def search_distinct(
    queries: DataFrame, points: DataFrame, search: SearchSpec
) -> DataFrame:
    """Find nearest points for deduplicated queries, choosing broadcast or tiling by their size."""
    n_cells = size("cells") if search.by_cell else lit(0)
    n_queries, max_cells = queries.agg(count("*"), F.max(n_cells)).first()
    max_rows = max_broadcast_vector_rows(
        queries, "query_vector", search.dim, max_cells or 0
    )
    # Every task holds all broadcast queries and their hits, so the tile row limit also applies.
    if n_queries <= min(max_rows, get_size_limit(points.sparkSession, TILE_ROWS)):
        return _rank(_score_by_broadcast(queries, points, search), search)
    layout = choose_layout(queries, n_queries, points, search.by_cell)
    hits = _rank(
        score_tiles(layout, search, _candidate_schema(queries, points, search)), search
    )
    if not layout.blocks:
        return hits
    # Each stored row packs thousands of points, so a normal Arrow batch would load much of a tile.
    with small_arrow_batches(hits.sparkSession):
        return materialize(hits)


def filter_by_cells(
    points: DataFrame, cell_ids: pa.Array | pa.ChunkedArray
) -> DataFrame:
    """Filter points to the given cells. On a stored index, this enables partition pruning."""
    in_list = ", ".join(map(str, cell_ids.to_pylist()))
    return points.where(f"cell_id in ({in_list})" if in_list else "false")


def _score_by_broadcast(
    queries: DataFrame, points: DataFrame, search: SearchSpec
) -> DataFrame:
    """Broadcast queries that have passed a size check, and scan the points without a shuffle."""
    query_table = queries.toArrow()
    shared_queries = share(points.sparkSession, query_table.combine_chunks())

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scan_points(shared_queries(), batches, search)

    if search.by_cell:
        points = filter_by_cells(points, pc.list_flatten(query_table["cells"]).unique())
    return limit_partitions(points).mapInArrow(
        score, _candidate_schema(queries, points, search)
    )


def _candidate_schema(
    queries: DataFrame, points: DataFrame, search: SearchSpec
) -> StructType:
    key_fields = [queries.schema[name] for name in search.query_key]
    fields = [
        *key_fields,
        StructField("score", DoubleType()),
        *points.drop("vector").schema,
    ]
    return StructType(fields).toNullable()


def _rank(candidates: DataFrame, search: SearchSpec) -> DataFrame:
    if search.one_per is not None:
        by_query = candidates.repartition(*search.query_key)
        group_key = [*search.query_key, search.one_per]
        candidates = rank_hits(by_query, 1, group_key, search.point_key).drop("rank")
    return rank_hits(candidates, search.k, search.query_key, search.point_key)
