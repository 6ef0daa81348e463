"""Pigeonhole filter for approximate string matching.

If a pattern is split into k + 1 seeds, any occurrence with at most k edits contains one seed
unchanged. An exact search for the seeds therefore finds every candidate position.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import ahocorasick
import numpy as np

from passagemill.llm.arrays import Ragged, to_code_points, concat_ranges, run_starts

SPACE = ord(" ")
_HIT_BATCH_SIZE = 4096


class NormalizedTexts:
    """Normalized, concatenated texts, with every word followed by a single space.

    ``char_map`` maps each code point to its normalized form, or to a space if it separates words.
    """

    def __init__(self, texts: Sequence[str], char_map: np.ndarray):
        raw = to_code_points([f"{text} " for text in texts])
        normalized = char_map.take(raw.values)
        in_word = normalized != SPACE
        self._origins = np.flatnonzero(in_word | np.roll(in_word, 1))
        self._raw_offsets = raw.offsets
        self.codes = normalized.take(self._origins)
        self.offsets = np.searchsorted(self._origins, raw.offsets)
        self.text = self.codes.tobytes().decode("utf-32-le")

    def row(self, row: int) -> str:
        """Return a row's normalized text without the trailing space."""
        return self.text[self.offsets[row] : self.offsets[row + 1]][:-1]

    def original_span(self, row: int, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the concatenated text to offsets in the row's original text."""
        first, last = self._origins[[start, end - 1]] - self._raw_offsets[row]
        raw_length = self._raw_offsets[row + 1] - self._raw_offsets[row] - 1
        return int(first), int(min(last + 1, raw_length))


class CandidateRegion(NamedTuple):
    """A span of the concatenated text, within one row, that may contain a pattern match."""

    row: int
    pattern: int
    start: int
    end: int


class SeedMatcher:
    """Aho-Corasick matcher for pattern seeds. Each pattern must be longer than its edit budget."""

    def __init__(self, patterns: Sequence[str], budgets: Sequence[int]):
        self.lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self.budgets = np.array(budgets, np.int64)
        if (self.lengths <= self.budgets).any():
            raise ValueError("A pattern must be longer than its budget of edits")
        self.owners = np.repeat(np.arange(len(patterns)), self.budgets + 1)
        self.numbers = concat_ranges(0, self.budgets + 1)
        self.starts, self.ends = self.boundary(self.numbers), self.boundary(
            self.numbers + 1
        )
        ids_by_seed: dict[str, list[int]] = {}
        for seed_id, (pattern_id, start, end) in enumerate(
            zip(self.owners, self.starts, self.ends)
        ):
            ids_by_seed.setdefault(patterns[pattern_id][start:end], []).append(seed_id)
        seed_ids = np.fromiter(chain.from_iterable(ids_by_seed.values()), np.int64)
        self._pieces = Ragged.of_lengths(
            seed_ids, [len(ids) for ids in ids_by_seed.values()]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, seed in enumerate(ids_by_seed):
            self._automaton.add_word(seed, i)
        self._automaton.make_automaton()

    def boundary(self, ordinals: np.ndarray) -> np.ndarray:
        """For each seed, return the start offset of seed number ``ordinals`` in its pattern."""
        return ordinals * self.lengths[self.owners] // (self.budgets[self.owners] + 1)

    def hits(self, texts: NormalizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the seed ids and start positions of all matches, in batches of a few thousand."""
        matches = chain.from_iterable(
            self._automaton.iter(texts.text) if len(self.owners) else ()
        )
        while len(batch := np.fromiter(islice(matches, 2 * _HIT_BATCH_SIZE), np.int64)):
            seed_ids = self._pieces.take(batch[1::2])
            seed_lengths = self.ends[seed_ids.values] - self.starts[seed_ids.values]
            positions = np.repeat(batch[::2] + 1, seed_ids.lengths) - seed_lengths
            splits = range(
                _HIT_BATCH_SIZE, len(positions) - _HIT_BATCH_SIZE // 2, _HIT_BATCH_SIZE
            )
            yield from zip(
                np.split(seed_ids.values, splits),
                np.split(positions, splits),
                strict=True,
            )

    def regions(
        self, texts: NormalizedTexts, seed_ids: np.ndarray, positions: np.ndarray
    ) -> Iterator[CandidateRegion]:
        """Expand seed hits into candidate regions, merging overlaps per pattern and row."""
        patterns = self.owners[seed_ids]
        rows = np.searchsorted(texts.offsets, positions, side="right") - 1
        aligned_starts = positions - self.starts[seed_ids]
        budgets = self.budgets[patterns]
        starts = np.maximum(aligned_starts - budgets, texts.offsets[rows])
        ends = np.minimum(
            aligned_starts + self.lengths[patterns] + budgets, texts.offsets[rows + 1]
        )
        order = np.lexsort([aligned_starts, rows, patterns])
        rows = rows[order]
        patterns = patterns[order]
        starts = starts[order]
        ends = ends[order]
        is_first = run_starts(patterns) | run_starts(rows) | (starts > np.roll(ends, 1))
        merged = (
            rows[is_first],
            patterns[is_first],
            starts[is_first],
            ends[np.roll(is_first, -1)],
        )
        return map(CandidateRegion, *(column.tolist() for column in merged))
