"""Cell assignment and approximate nearest neighbour search over each query's nearest cells.

Implements the inverted file (IVF) index of Jégou, Douze and Schmid, "Product Quantization for
Nearest Neighbor Search" (2011), with exact scoring inside the probed cells.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from passagemill.defaults import DIMENSION, TOP_K
from passagemill.functions.vectors import is_usable, vector_hash
from passagemill.kernels.routing import CentroidRouter
from passagemill.kernels.scan import SearchSpec
from passagemill.kernels.top_k import find_top_k_matches
from passagemill.kernels.vectors import Vectors, paired_cosines, round_scores, scatter
from passagemill.operators.neighbours import nearest, search_distinct
from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import collect_vectors_if_small, share
from passagemill.plans.skew import skew_join

DEFAULT_PROBES = 4
DEFAULT_RECALL = 0.95
# A query finishes in the first round if all its hits are within this many nearest cells.
_INITIAL_PROBE_DEPTH = 4
# Each round scans the index, so unfinished queries grow their probe depth by at least this factor.
_MIN_DEPTH_GROWTH = 3


class Cells:
    """IVF cells defined by a table of ``cell_id`` and ``centre``. Invalid centroids are ignored.

    Cells are ranked by rounded cosine similarity, with ties broken by lowest id. Small centroid
    tables are broadcast, making assignment a narrow transformation; larger ones use a k-NN join.

    If ``exact`` is false, vectors are routed through two levels of centroids. This is much cheaper
    with many cells and good enough for ``ann_join``, but a few vectors miss their nearest centroid.
    """

    def __init__(self, centroids: DataFrame, dim: int = DIMENSION, exact: bool = True):
        self.centres = centroids.select("cell_id", "centre")
        self.dim = dim
        collected = collect_vectors_if_small(self.centres, "centre", dim)
        self._shared = None
        if collected is not None:
            collected = collected.sort_by("cell_id")
            valid = Vectors.usable(collected["centre"], dim)
            cell_ids = np.asarray(collected["cell_id"], dtype=np.int64)[valid.rows]
            self._shared = share(
                centroids.sparkSession, (cell_ids, CentroidRouter(valid, exact))
            )

    def assign(
        self, rows: DataFrame, key: str = "point_id", vector: str = "vector"
    ) -> DataFrame:
        """Add each row's ``cell_id`` and ``similarity`` to the centroid, or nulls if unassigned."""
        ranked = self._with_closest(rows, key, vector, 1)
        closest = ranked.withColumn("_closest", get("_closest", 0))
        return closest.select(*rows.columns, "_closest.cell_id", "_closest.similarity")

    def probe(self, queries: DataFrame, key: str, n_probe: int) -> DataFrame:
        """Add ``cells``, the ids of the ``n_probe`` cells nearest to ``query_vector``, in order."""
        closest = self._with_closest(queries, key, "query_vector", n_probe)
        return closest.select(*queries.columns, col("_closest.cell_id").alias("cells"))

    def _with_closest(
        self, rows: DataFrame, key: str, vector: str, count: int
    ) -> DataFrame:
        if count < 1:
            raise ValueError(f"At least one cell must be probed, not {count}")
        if self._shared is not None:
            return rows.withColumn("_closest", self._closest_shared(vector, count))
        queries = rows.select(key, col(vector).alias("query_vector"))
        centroids = self.centres.withColumnRenamed("centre", "vector")
        hits = nearest(
            queries,
            centroids,
            count,
            query_key=[key],
            point_key=["cell_id"],
            dim=self.dim,
        )
        cell = struct("rank", "cell_id", col("score").alias("similarity"))
        closest = hits.groupBy(key).agg(
            sort_array(collect_list(cell)).alias("_closest")
        )
        return rows.join(closest, key, "left")

    def _closest_shared(self, vector: str, count: int) -> Column:
        get_broadcast, dim = self._shared, self.dim

        @arrow_udf("array<struct<cell_id bigint, similarity double>>")
        def find_closest_cells(column: pa.Array) -> pa.Array:
            vectors, (cell_ids, router) = Vectors.usable(column, dim), get_broadcast()
            if router.exact or count > 1:
                row_idx, cell_idx, scores = find_top_k_matches(
                    vectors, router.centres, count
                )
            else:
                row_idx = np.arange(len(vectors))
                cell_idx = router.nearest(vectors)
                scores = round_scores(
                    paired_cosines(vectors, row_idx, router.centres, cell_idx)
                )
            cells = pa.StructArray.from_arrays(
                [cell_ids[cell_idx], scores], ["cell_id", "similarity"]
            )
            offsets = np.searchsorted(row_idx, np.arange(len(vectors) + 1)).astype(
                np.int32
            )
            return scatter(
                pa.ListArray.from_arrays(offsets, cells), vectors.rows, len(column)
            )

        # Catalyst would duplicate a deterministic UDF into each downstream filter on its result.
        return find_closest_cells.asNondeterministic()(vector)


def cell_sizes(entries: DataFrame) -> DataFrame:
    """Count the points in each non-empty cell as ``cell_size``."""
    return entries.groupBy("cell_id").agg(F.count("*").alias("cell_size")).dropna()


def probe_search(
    queries: DataFrame,
    entries: DataFrame,
    cells: Cells,
    key: str,
    k: int = TOP_K,
    n_probe: int = DEFAULT_PROBES,
) -> DataFrame:
    """Return each query's ``k`` nearest ``entries`` within its ``n_probe`` nearest cells.

    ``entries`` needs ``point_id``, ``vector`` and ``cell_id`` columns. Empty cells count as probed.
    """
    probes = cells.probe(queries.select(key, "query_vector"), key, n_probe)
    points = entries.select("point_id", "vector", "cell_id")
    hits = nearest(probes, points, k, query_key=[key], by_cell=True, dim=cells.dim)
    return hits.select(key, "rank", "point_id", "cell_id", "score")


def ann_join(
    queries: DataFrame,
    entries: DataFrame,
    cells: Cells,
    key: str,
    k: int = TOP_K,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest entries, with exact scores.

    Each query probes cells in rounds, nearest first, until its hits stop improving: the probe depth
    must reach a multiple of the depth of its deepest hit. Queries in well-separated clusters stop
    early, while those with fewer than k hits continue to the last cell.

    ``recall`` is the target fraction of true neighbours and determines that multiple. The
    probability that a neighbour lies beyond the d-th cell is assumed to decay as 1 / d.
    """
    if not 0 < recall < 1:
        raise ValueError(f"The recall must lie between 0 and 1, not {recall}")
    depth_factor = 1 + 0.5 / (k * (1 - recall))
    valid_queries = queries.select(key, "query_vector").where(
        is_usable("query_vector", cells.dim)
    )
    hashed_queries = materialize(
        valid_queries.withColumn("_probe", vector_hash("query_vector"))
    )
    max_depth = math.ceil(depth_factor * _INITIAL_PROBE_DEPTH)
    initial_state = {"probed": lit(0), "reach": lit(max_depth), "hits": array()}
    active = (
        hashed_queries.drop(key).dropDuplicates(["_probe"]).withColumns(initial_state)
    )
    finished = []
    while max_depth:
        probes = materialize(cells.probe(active, "_probe", max_depth + 1))
        state = materialize(
            _probe_next_cells(probes, entries, k, depth_factor, cells.dim)
        )
        active = state.where(isnotnull("reach"))
        finished.append(state.where(isnull("reach")))
        max_depth = active.agg(F.max("reach")).first()[0]
    hits = reduce(DataFrame.union, finished).select("_probe", posexplode("hits"))
    return skew_join(
        hashed_queries.drop("query_vector"), hits, "_probe", how="inner"
    ).select(key, (col("pos") + 1).alias("rank"), "col.point_id", "col.score")


def _probe_next_cells(
    probes: DataFrame, entries: DataFrame, k: int, depth_factor: float, dim: int
) -> DataFrame:
    """Search ``cells`` from ``probed`` to ``reach`` per query; update ``reach`` (null if done)."""
    start_depth = col("probed")
    end_depth = col("reach")
    next_cells = F.slice("cells", start_depth + 1, end_depth - start_depth).alias(
        "cells"
    )
    spec = SearchSpec(k, dim, ("_probe",), ("point_id",), by_cell=True)
    points = entries.select("point_id", "vector", "cell_id").where(isnotnull("cell_id"))
    new_hits = search_distinct(
        probes.select("_probe", "query_vector", next_cells), points, spec
    )
    hit = struct((-col("score")).alias("order"), "point_id", "score", "cell_id")
    new_hits = new_hits.groupBy("_probe").agg(collect_list(hit).alias("found"))

    top_hits = F.slice(sort_array(concat("hits", coalesce("found", array()))), 1, k)
    depths = transform("hits", lambda hit: array_position("cells", hit["cell_id"]))
    target_depth = ceil(
        depth_factor * when(size("hits") == k, array_max(depths)).otherwise(end_depth)
    )
    is_active = (target_depth > end_depth) & (size("cells") > end_depth)
    return (
        probes.join(new_hits, "_probe", "left")
        .withColumn("hits", top_hits)
        .select(
            "_probe",
            when(is_active, col("query_vector")).alias("query_vector"),
            end_depth.alias("probed"),
            when(
                is_active,
                greatest(target_depth, _MIN_DEPTH_GROWTH * end_depth).cast("int"),
            ).alias("reach"),
            "hits",
        )
    )


def recall_by_probes(
    queries: DataFrame,
    entries: DataFrame,
    cells: Cells,
    key: str,
    probe_counts: Sequence[int] = (1, 2, 4, 8, 16, 32, 64),
    k: int = TOP_K,
) -> DataFrame:
    """Compute recall and the fraction of query-point pairs scored for each ``n_probe``."""
    probes = cells.probe(queries.select(key, "query_vector"), key, max(probe_counts))
    probes = materialize(probes.where(size("cells") > 0))
    sizes = materialize(cell_sizes(entries))
    cell_positions = probes.select(posexplode("cells").alias("place", "cell_id"))
    depth = (col("place") + 1).alias("depth")
    probed_cells = skew_join(cell_positions, sizes, "cell_id").select(
        depth, "cell_size"
    )
    neighbours = _true_neighbour_depths(probes, entries, key, k, cells.dim).select(
        "depth", "rank"
    )

    is_probed = col("depth") <= col("n_probe")
    metrics = (
        neighbours.unionByName(probed_cells, allowMissingColumns=True)
        .withColumn("n_probe", explode(lit(list(probe_counts))))
        .groupBy("n_probe")
        .agg(
            try_divide(F.count(when(is_probed, col("rank"))), F.count("rank")).alias(
                "recall"
            ),
            try_divide(
                coalesce(F.sum(when(is_probed, col("cell_size"))), lit(0)),
                count_if(col("rank") == 1),
            ).alias("scanned"),
        )
    )
    scanned_fraction = col("scanned") / sizes.agg(F.sum("cell_size")).scalar()
    return metrics.dropna().select(
        "n_probe", "recall", scanned_fraction.alias("scanned_share")
    )


def _true_neighbour_depths(
    probes: DataFrame, entries: DataFrame, key: str, k: int, dim: int
) -> DataFrame:
    """Return the ``depth`` of each true neighbour's cell in the query's ``cells``, or null."""
    points = entries.select("point_id", "vector", "cell_id")
    hits = nearest(probes, points, k, query_key=[key], dim=dim)
    depth = nullifzero(array_position("cells", col("cell_id")))
    return hits.join(probes.select(key, "cells"), key).select(
        key, "rank", depth.alias("depth")
    )
