"""Conversion between Arrow vector columns and matrices, and exact cosine similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagemill.defaults import SCORE_DECIMALS

_PAIR_BATCH_SIZE = 512


@dataclass(frozen=True)
class Vectors:
    """The valid vectors of a column: those with ``dim`` finite values that are not all zero."""

    rows: np.ndarray  # row index of each vector in the source column
    values: np.ndarray  # unnormalized values, one vector per matrix row
    squares: np.ndarray  # squared L2 norms, in double precision

    @staticmethod
    def usable(column: pa.Array | pa.ChunkedArray, dim: int) -> Vectors:
        """Extract the valid vectors from a list column."""
        rows = np.flatnonzero(
            np.asarray(pc.list_value_length(column).fill_null(0)) == dim
        )
        filtered = column if len(rows) == len(column) else column.take(rows)
        values = to_matrix(filtered, dim)
        squared_norms = _squared_norms(values)
        vectors = Vectors(rows, values, squared_norms)
        is_valid = np.isfinite(squared_norms) & (squared_norms > 0)
        return vectors if is_valid.all() else vectors[is_valid]

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, index: np.ndarray | slice) -> Vectors:
        return Vectors(self.rows[index], self.values[index], self.squares[index])

    def unit(self, dtype: type = np.float64) -> np.ndarray:
        """Return the vectors normalized to unit length."""
        scale = 1 / np.sqrt(self.squares)[:, None]
        limits = np.finfo(dtype)
        if ((scale > limits.tiny) & (scale < limits.max)).all():
            scale = scale.astype(dtype)
        return np.multiply(self.values, scale, out=np.empty(self.values.shape, dtype))

    def copy_numbers(self) -> np.ndarray:
        """Return an integer id per vector, shared only by exact duplicates."""
        binary_type = pa.binary(self.values.shape[1] * self.values.itemsize)
        buffers = [None, pa.py_buffer(np.ascontiguousarray(self.values))]
        encoded = pa.Array.from_buffers(
            binary_type, len(self), buffers
        ).dictionary_encode()
        return np.asarray(encoded.indices, dtype=int)


def to_matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert a column of lists of ``dim`` values to a matrix. Null values become NaN."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, dim)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def lengths(column: pa.Array) -> np.ndarray:
    """Return the L2 norm of each list. The lists may differ in size."""
    sizes = np.asarray(pc.list_value_length(column).fill_null(0))
    squared_norms = np.zeros(len(column))
    for size, rows in positions_by_value(sizes).items():
        if size:
            squared_norms[rows] = _squared_norms(to_matrix(column.take(rows), size))
    return np.sqrt(squared_norms)


def scatter(values: pa.Array, rows: np.ndarray, length: int) -> pa.Array:
    """Build a column of ``length`` rows with ``values`` at the sorted ``rows``, null elsewhere."""
    if len(rows) == length:
        return values
    source_indices = np.full(length, -1)
    source_indices[rows] = np.arange(len(rows))
    return values.take(pa.array(source_indices, mask=source_indices < 0))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices at which it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts)[1:], strict=True))


def add_rows_by_group(totals: np.ndarray, groups: np.ndarray, rows: np.ndarray) -> None:
    """Add each ``rows[i]`` to ``totals[groups[i]]`` in place."""
    for group, indices in positions_by_value(groups).items():
        totals[group] += rows[indices].sum(axis=0)


def paired_cosines(
    a: Vectors, a_indices: np.ndarray, b: Vectors, b_indices: np.ndarray
) -> np.ndarray:
    """Return the double-precision cosine of each ``a[a_indices[i]]`` and ``b[b_indices[i]]``."""
    dots = np.empty(len(a_indices))
    for start in range(0, len(a_indices), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        left = a.values[a_indices[batch]]
        right = b.values[b_indices[batch]]
        dots[batch] = np.einsum("ij,ij->i", left, right, dtype=np.float64)
    return dots / np.sqrt(a.squares[a_indices] * b.squares[b_indices])


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores half away from zero to match SQL rounding."""
    scale = 10.0**SCORE_DECIMALS
    return np.trunc(scores * scale + np.copysign(0.5, scores)) / scale + 0.0


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)
