"""Spherical k-means for training the centroids of a cell index on its points."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    transform,
    try_divide,
    when,
    zip_with,
)

from passagemill.defaults import DIMENSION
from passagemill.functions.binding import let
from passagemill.functions.vectors import is_usable, norm
from passagemill.kernels.routing import GROUPS_SEARCHED, CentroidRouter
from passagemill.kernels.vectors import (
    Vectors,
    add_rows_by_group,
    to_lists,
    normalize_rows,
)
from passagemill.operators.cells import Cells
from passagemill.operators.seeding import sample_distinct_directions
from passagemill.operators.vector_sums import sum_unit_vectors
from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import collect_vectors_if_small, share
from passagemill.plans.training import TrainingSet

# Training converges once another round would reassign at most this fraction of the points.
CONVERGENCE_TOLERANCE = 0.08
# Converges in less than half the rounds, at the cost of searches scanning about 20% more points.
_COARSE_CONVERGENCE_TOLERANCE = 0.2


class _StopCriteria(NamedTuple):
    """Stop after ``rounds``, or before a round that reassigns at most the ``settled`` fraction."""

    rounds: int
    settled: float | None = None

    def out_of_rounds(self) -> None:
        if self.settled is not None:
            raise RuntimeError(
                f"The cells have not settled within {self.rounds} rounds"
            )


class _ClusterStats(NamedTuple):
    """Per-cell unit vector sums and point counts, plus the total number of reassigned points."""

    totals: np.ndarray
    counts: np.ndarray
    moved: int


def refine_cells(
    points: DataFrame, centroids: DataFrame, rounds: int, dim: int = DIMENSION
) -> DataFrame:
    """Run exactly ``rounds`` k-means iterations, starting from the valid centroids.

    Centroids of empty cells do not move. The result has one row per cell: ``cell_id``, the
    normalized ``centre``, ``n_points``, ``mean_similarity`` and ``total``, the sum of the unit
    vectors of its points.
    """
    with TrainingSet(points.select("point_id", "vector")) as data:
        return _fit(data, centroids, _StopCriteria(rounds), dim, [True])


def train_cells(
    points: DataFrame,
    n_cells: int | None = None,
    seed: int = 0,
    dim: int = DIMENSION,
    settled: float = CONVERGENCE_TOLERANCE,
    max_rounds: int = 100,
    exact: bool = True,
) -> DataFrame:
    """Train non-empty cells. ``n_cells`` defaults to the square root of the valid point count.

    Each round assigns all points through two levels of centroids, until at most the ``settled``
    fraction is reassigned. With ``exact``, training must then also converge under exhaustive
    assignment. Raises ``RuntimeError`` if it does not converge within ``max_rounds``.

    The result has the same schema as ``refine_cells``.
    """
    with TrainingSet(points.select("point_id", "vector")) as data:
        seeds = sample_distinct_directions(data.rows, n_cells, seed, dim).select(
            col("number").cast("bigint").alias("cell_id"), col("vector").alias("centre")
        )
        phases = [False, True] if exact else [False]
        cells = _fit(data, seeds, _StopCriteria(max_rounds, settled), dim, phases)
    return cells.where(col("n_points") > 0)


def train_search_cells(points: DataFrame, seed: int = 0, dim: int = DIMENSION) -> Cells:
    """Train cells with a coarse tolerance and approximate assignment, which suffices for search."""
    centroids = train_cells(
        points, seed=seed, dim=dim, settled=_COARSE_CONVERGENCE_TOLERANCE, exact=False
    )
    return Cells(centroids, dim, exact=False)


def _fit(
    data: TrainingSet,
    centroids: DataFrame,
    criteria: _StopCriteria,
    dim: int,
    phases: list[bool],
) -> DataFrame:
    """Fit the centroids. ``phases`` has one flag per training phase, true for exact assignment."""
    collected = collect_vectors_if_small(
        centroids.select("cell_id", "centre"), "centre", dim
    )
    if collected is None:
        cells = _fit_by_joins(data.rows, centroids, criteria, dim)
    else:
        cells = _fit_by_broadcast(
            data, collected.sort_by("cell_id"), criteria, dim, phases
        )
    products = zip_with("centre", "total", lambda x, y: x * y)
    dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    similarity = try_divide(dot_product, "n_points").alias("mean_similarity")
    return cells.select("cell_id", "centre", "n_points", similarity, "total")


def _fit_by_broadcast(
    data: TrainingSet,
    seeds: pa.Table,
    criteria: _StopCriteria,
    dim: int,
    phases: list[bool],
) -> DataFrame:
    """Fit broadcast centroids, assigning and summing in one pass per round. No points shuffle."""
    valid_seeds = Vectors.usable(seeds["centre"], dim)
    centroids = valid_seeds.unit()
    for exact in phases if len(centroids) > GROUPS_SEARCHED**2 else [True]:
        centroids, stats = _iterate_until_converged(data, centroids, criteria, exact)
    cells = {
        "cell_id": seeds["cell_id"].take(valid_seeds.rows),
        "centre": to_lists(centroids),
        "total": to_lists(stats.totals),
        "n_points": stats.counts,
    }
    return data.rows.sparkSession.createDataFrame(pa.table(cells))


def _iterate_until_converged(
    data: TrainingSet, centroids: np.ndarray, criteria: _StopCriteria, exact: bool
) -> tuple[np.ndarray, _ClusterStats]:
    def build_router(vectors: np.ndarray) -> CentroidRouter:
        return CentroidRouter(
            Vectors.usable(to_lists(vectors), vectors.shape[1]), exact
        )

    router = build_router(centroids)
    check_convergence = criteria.settled is not None
    stats = _compute_cluster_stats(data, router, None)
    for _ in range(criteria.rounds):
        has_nonzero_sum = stats.totals.any(axis=1, keepdims=True)
        new_centroids = np.where(
            has_nonzero_sum, normalize_rows(stats.totals), centroids
        )
        new_router = build_router(new_centroids)
        new_stats = _compute_cluster_stats(
            data, new_router, router if check_convergence else None
        )
        if (
            check_convergence
            and new_stats.moved <= criteria.settled * stats.counts.sum()
        ):
            return centroids, stats
        centroids = new_centroids
        router = new_router
        stats = new_stats
    criteria.out_of_rounds()
    return centroids, stats


def _compute_cluster_stats(
    data: TrainingSet, router: CentroidRouter, prev_router: CentroidRouter | None
) -> _ClusterStats:
    """Compute cluster stats in one pass, counting reassignments from ``prev_router`` if given."""
    n_cells, dim = router.centres.values.shape
    get_routers = share(data.rows.sparkSession, (router, prev_router))

    def unpack_stats(acc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return acc[:, :dim], acc[:, dim], acc[:, dim + 1]

    def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        sums, counts, reassigned = unpack_stats(acc)
        current, previous = get_routers()
        points = Vectors.usable(batch["vector"], dim)
        cell_idx = current.nearest(points)
        add_rows_by_group(sums, cell_idx, points.unit())
        np.add.at(counts, cell_idx, 1)
        if previous is not None:
            np.add.at(reassigned, cell_idx[cell_idx != previous.nearest(points)], 1)

    shape = (n_cells, dim + 2)
    sums, counts, reassigned = unpack_stats(
        data.add_up(accumulate_batch, shape) if n_cells else np.zeros(shape)
    )
    return _ClusterStats(sums, counts.astype(np.int64), int(reassigned.sum()))


def _fit_by_joins(
    points: DataFrame, seeds: DataFrame, criteria: _StopCriteria, dim: int
) -> DataFrame:
    """Fit with joins when there are too many centroids to broadcast, checkpointing each round."""

    def assign_and_aggregate(centroids: DataFrame) -> tuple[DataFrame, DataFrame]:
        assigned = Cells(centroids, dim).assign(points)
        assignments = materialize(assigned.select("point_id", "cell_id").dropna())
        sums = sum_unit_vectors(points.join(assignments, "point_id"), "cell_id", dim)
        return (
            materialize(
                centroids.join(sums, "cell_id", "left").fillna(0, ["n_points"])
            ),
            assignments,
        )

    valid_seeds = seeds.where(is_usable("centre", dim))
    cells, assignments = assign_and_aggregate(
        materialize(
            valid_seeds.select("cell_id", _normalize_vector("centre").alias("centre"))
        )
    )
    new_centroid = coalesce(_normalize_vector("total"), "centre").alias("centre")
    for _ in range(criteria.rounds):
        new_cells, new_assignments = assign_and_aggregate(
            cells.select("cell_id", new_centroid)
        )
        reassigned = new_assignments.exceptAll(assignments)
        if (
            criteria.settled is not None
            and reassigned.count() <= criteria.settled * assignments.count()
        ):
            return cells
        cells, assignments = new_cells, new_assignments
    criteria.out_of_rounds()
    return cells


def _normalize_vector(vector: str) -> Column:
    """Return the L2-normalized vector, or null for a zero vector."""

    def divide_by_norm(l2_norm: Column) -> Column:
        return when(l2_norm > 0, transform(vector, lambda value: value / l2_norm))

    return let(norm(vector), divide_by_norm)
