"""Per-task nearest-neighbour search: score a block of queries against a stream of point batches."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagemill.kernels.top_k import Matches, CandidateFilter, take_first_k_per_key
from passagemill.kernels.vectors import Vectors, positions_by_value


@dataclass(frozen=True)
class SearchSpec:
    """Nearest-neighbour search parameters. See ``operators.neighbours.nearest`` for the fields."""

    k: int
    dim: int
    query_key: tuple[str, ...]
    point_key: tuple[str, ...]
    one_per: str | None = None
    by_cell: bool = False
    decode: Callable[[pa.Array], pa.Array] | None = None


def scan_points(
    query_rows: pa.Table, batches: Iterable[pa.RecordBatch], spec: SearchSpec
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k points across all batches: query key, score and non-vector columns.

    Only k rows per query are retained between batches, so memory use is bounded regardless of the
    number of batches.
    """
    queries = Vectors.usable(query_rows["query_vector"], spec.dim)
    queries_by_cell = (
        _group_queries_by_cell(query_rows["cells"].take(queries.rows))
        if spec.by_cell
        else None
    )
    candidate_filter = CandidateFilter(queries, spec.k)
    top_k = Matches()
    retained_rows = None
    for batch in batches:
        new_rows = pa.table(batch).drop_columns("vector")
        rows = (
            new_rows
            if retained_rows is None
            else pa.concat_tables([retained_rows, new_rows])
        )
        candidates = _find_candidates(candidate_filter, queries_by_cell, batch, spec)
        candidates = candidates._replace(
            point=candidates.point + len(rows) - len(new_rows)
        )
        top_k = Matches.joined([top_k, candidates]).best(
            spec.k, *_encode_tiebreaks_and_groups(rows, spec)
        )
        candidate_filter.raise_floors(top_k)
        used_indices, new_indices = np.unique(top_k.point, return_inverse=True)
        top_k = top_k._replace(point=new_indices)
        retained_rows = rows.take(used_indices)
    if len(top_k.query):
        hits = query_rows.select(spec.query_key).take(queries.rows[top_k.query])
        hits = hits.append_column("score", pa.array(top_k.score))
        for field in retained_rows.schema:
            hits = hits.append_column(
                field, retained_rows[field.name].take(top_k.point)
            )
        yield from hits.to_batches()


def _find_candidates(
    candidate_filter: CandidateFilter,
    queries_by_cell: dict[int, np.ndarray] | None,
    batch: pa.RecordBatch,
    spec: SearchSpec,
) -> Matches:
    """Return the pairs that pass the candidate filter, with points indexed by batch row."""
    tiebreaks, groups = _encode_tiebreaks_and_groups(batch, spec)
    raw_vectors = batch["vector"]
    points = Vectors.usable(
        spec.decode(raw_vectors) if spec.decode else raw_vectors, spec.dim
    )
    if groups is not None:
        points = points[np.argsort(groups[points.rows], kind="stable")]
    if queries_by_cell is None:
        probes = [(np.arange(len(candidate_filter.queries)), points)]
    else:
        points_by_cell = positions_by_value(np.asarray(batch["cell_id"])[points.rows])
        probes = [
            (queries_by_cell[cell], points[indices])
            for cell, indices in points_by_cell.items()
            if cell in queries_by_cell
        ]

    candidates = []
    for query_indices, probed_points in probes:
        deduped = _drop_excess_duplicates(probed_points, spec.k, tiebreaks, groups)
        pairs = candidate_filter.contenders(
            query_indices, deduped, None if groups is None else groups[deduped.rows]
        )
        candidates.append(pairs._replace(point=deduped.rows[pairs.point]))
    return Matches.joined(candidates)


def _drop_excess_duplicates(
    points: Vectors, k: int, tiebreaks: np.ndarray, groups: np.ndarray | None
) -> Vectors:
    """Keep at most k copies of each vector.

    Identical vectors tie for every query, so only the first k can appear in a result.
    """
    if len(points) <= k:
        return points
    vector_ids = points.copy_numbers()
    order = np.lexsort((tiebreaks[points.rows], vector_ids))
    selected = take_first_k_per_key(
        k, order, vector_ids, None if groups is None else groups[points.rows]
    )
    return points if len(selected) == len(points) else points[np.sort(selected)]


def _encode_tiebreaks_and_groups(
    rows: pa.Table | pa.RecordBatch, spec: SearchSpec
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each row's rank by point key and, if ``one_per`` is set, its integer group id."""
    tiebreaks = np.argsort(
        pc.sort_indices(rows, [(name, "ascending") for name in spec.point_key])
    )
    if spec.one_per is None:
        return tiebreaks, None
    return tiebreaks, np.asarray(
        pc.rank(rows[spec.one_per], tiebreaker="dense"), dtype=int
    )


def _group_queries_by_cell(cells: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """Map each cell id to the indices of the queries that probe it."""
    query_indices = np.asarray(pc.list_parent_indices(cells))
    positions_by_cell = positions_by_value(np.asarray(pc.list_flatten(cells)))
    return {
        cell: query_indices[positions] for cell, positions in positions_by_cell.items()
    }
