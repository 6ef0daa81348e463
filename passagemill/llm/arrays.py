"""Flat NumPy representations of text and list batches, with word splitting and shingle hashing."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Tasks process this many bytes of text at a time to keep temporary arrays small.
BLOCK_BYTES = 1 << 20
NUM_CODE_POINTS = 0x110000
# The increment and the multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_ROW_BYTES = 64


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from Arrow lists without null elements. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(), lengths)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.lengths[rows]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        prefix_sums = np.cumsum(self.values)
        return np.diff(
            np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[self.offsets]
        )

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for index in np.flatnonzero(self.lengths > 1):
            sorted_rows.row(index).sort()
        is_first = run_starts(sorted_rows.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            None,
            *map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values)),
        ]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return rows.cast(pa.binary())


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - (ends - lengths), lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def blocks(column: pa.Array, block_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slice a text or list column into blocks of about ``block_size`` bytes, keeping rows whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    row_sizes = length_fn(column).fill_null(0).to_numpy() + _ROW_BYTES
    starts = np.flatnonzero(run_starts(np.cumsum(row_sizes) // block_size)).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def blockwise_udf(
    function: Callable[..., pa.Array], data_type: str, fusable: bool = False
) -> Callable[..., Column]:
    """Wrap ``function`` in an Arrow UDF that runs block by block, sized by the first argument.

    If ``fusable``, Spark may chain it with a downstream UDF in a single step. Otherwise it is
    marked nondeterministic, so that a downstream filter on its result does not evaluate it twice.
    """

    def apply_multi_column(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for block in blocks(columns[0]):
                yield function(*(column[block] for column in columns))

    def apply_single_column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return apply_multi_column(zip(batches))

    def apply_udf(*columns: Column | str) -> Column:
        udf = arrow_udf(
            apply_single_column if len(columns) == 1 else apply_multi_column, data_type
        )
        return (udf if fusable else udf.asNondeterministic())(*columns)

    return apply_udf


def to_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Nulls become empty, and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the bytes of each text. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def to_code_points(texts: Sequence[str]) -> Ragged:
    """Return the Unicode code points of each text."""
    values = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return Ragged.of_lengths(values, [len(text) for text in texts])


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            mix64(uint64_view[positions] << (8 - np.minimum(remaining, 8) << 3))
            + remaining * HASH_MULTIPLIER
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    spans = np.repeat(long_spans, tail_counts)
    chunk_offsets = concat_ranges(1, tail_counts) << 3
    tail_hashes = hash_chunks(
        starts[spans] + chunk_offsets, lengths[spans] - chunk_offsets
    )
    hashes[long_spans] += Ragged.of_lengths(tail_hashes, tail_counts).sums()
    return hashes


def word_bounds(text: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return word start and end offsets in bytes or code points, splitting on ASCII whitespace."""
    in_word = (text.values != 0x20) & (text.values - 0x09 > 0x0D - 0x09)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, text.offsets)), ends


def word_hashes(texts: pa.Array) -> Ragged:
    """Compute a 64-bit hash of each word in each text, after lowercasing ASCII letters."""
    text = to_utf8_bytes(texts)
    starts, ends = word_bounds(text)
    lowercased = text.values | ((text.values - ord("A") < 26).view(np.uint8) << 5)
    return Ragged(
        hash_bytes(lowercased, starts.values, ends - starts.values), starts.offsets
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = mix64(values[:-step] * HASH_MULTIPLIER + values[step:])
        current_width += step
    return values


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each row's shingles of ``width`` words. A shorter, non-empty row gives one shingle."""
    padded_lengths = words.lengths + (width - 1)
    starts = np.cumsum(padded_lengths) - padded_lengths
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    counts = np.maximum(words.lengths - (width - 1), np.minimum(words.lengths, 1))
    return Ragged.of_lengths(
        rolling_hashes(padded, width)[concat_ranges(starts, counts)], counts
    )
