"""Task-local edit-distance join for lines whose edit budgets grow with their lengths.

A line with an edit budget of k is split into more than k short segments. Each edit changes at most
one segment, so a near duplicate preserves m of any k + m segments. The rarest segments of the
pending lines are indexed, and the index is probed at every position of the other lines. Keys for
all those positions would be far larger than the text, so they are never shuffled.

Scanning along the line, the number of segments seen minus the number of edits seen reaches 1, 2
and so on up to m. Each such increase occurs at an unchanged segment that has no more edits than
segments on either side (Li et al., 2011). Positions are therefore measured from the nearer end of
a line, and a segment's shift is bounded by the number of segments between it and that end.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from passagemill.llm.arrays import Ragged, blocks, concat_ranges, run_starts
from passagemill.llm.line_pairs import (
    MAX_SEGMENT_WIDTH,
    LineBatch,
    sliding_byte_windows,
    to_char_bytes,
    segment_hashes,
    mark_near_duplicates,
)

# A zone's fingerprint filter takes one byte per cell and should fit in the CPU cache.
_MAX_CELL_BITS = 19
_MIN_ZONE_WIDTH = 12
_LARGE_SLOT_THRESHOLD = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_INDEX_BATCH_CHARS = 1 << 18
_LOOKUP_BATCH_CHARS = 1 << 22
_HIT_BATCH_SIZE = 1 << 16
_CELL_BATCH_SIZE = 1 << 17
_PAIR_BATCH_SIZE = 1 << 16
# Sampling interval for estimating the number of wasted hits.
_HITS_PER_SAMPLE = 61


def near_earlier(
    lines: pa.Array,
    is_pending: np.ndarray,
    chars_per_edit: int,
    sources: Iterable[tuple[pa.Array, np.ndarray]] | None = None,
) -> np.ndarray:
    """Return the indices of the pending rows that are near duplicates of an earlier line.

    One edit is allowed per ``chars_per_edit`` characters of the shorter line. Each of ``sources``
    pairs ordered lines with the index of the first row after each line. By default the rows are
    self-joined.
    """
    scan = SegmentScan(lines, is_pending, chars_per_edit)
    for probe_texts, next_rows in sources or [(lines, np.arange(len(lines)) + 1)]:
        scan.meet(probe_texts, next_rows, mutual=False)
    return scan.rows.found()


class SegmentScan:
    """Matches indexed ``rows`` against successive batches of probe lines."""

    def __init__(
        self, lines: pa.Array, is_pending: np.ndarray | bool, chars_per_edit: int
    ):
        self.rows = LineBatch(lines, is_pending, chars_per_edit)
        self._chars_per_edit = chars_per_edit
        self._index = (
            _SegmentIndex(self.rows, chars_per_edit)
            if self.rows.waiting.any()
            else None
        )

    def meet(self, texts: pa.Array, next_rows: np.ndarray, mutual: bool) -> np.ndarray:
        """Mark the rows that are near duplicates of an earlier text.

        ``next_rows`` holds the index of the first row after each text. If ``mutual``, the same
        lookups find the texts that are near duplicates of an earlier pending row, and their indices
        are returned.

        With many near duplicates, most hits are wasted. The index is then pruned to the rows that
        are still pending, and the remaining texts are indexed separately.
        """
        probes = LineBatch(texts, mutual, self._chars_per_edit)
        if self._index is None:
            return probes.found()
        rows, index, pruned_at, n_wasted = self.rows, self._index, len(texts), 0
        index.restore()

        def split_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Split the pairs whose later line is pending by whether it is the row or the text."""
            row_is_later = pairs[0] >= next_rows[pairs[1]]
            text_is_pending = (
                probes.waiting[pairs[1]] & (pairs[1] < pruned_at) & ~row_is_later
            )
            return (
                pairs[:, rows.waiting[pairs[0]] & row_is_later],
                pairs[::-1, text_is_pending],
            )

        for n_done, candidates, sample in index.candidates(probes):
            row_pairs, text_pairs = split_pairs(candidates)
            mark_near_duplicates(rows, probes, row_pairs)
            mark_near_duplicates(probes, rows, text_pairs)
            n_useful = sum(pairs.shape[1] for pairs in split_pairs(sample))
            n_wasted += _HITS_PER_SAMPLE * (sample.shape[1] - n_useful)
            if n_wasted > index.n_cells and n_done < len(texts):
                index.keep(
                    rows.waiting & (np.arange(len(rows.waiting)) >= next_rows[n_done])
                )
                pruned_at, n_wasted = min(pruned_at, n_done), 0
        if probes.waiting[rest := slice(pruned_at, None)].any():
            next_texts = np.searchsorted(
                next_rows[rest], np.arange(len(rows.waiting)), "right"
            )
            sources = [(rows.texts, next_texts)]
            matched = near_earlier(
                texts[rest], probes.waiting[rest], self._chars_per_edit, sources
            )
            probes.waiting[pruned_at + matched] = False
        return probes.found()


class _IndexEntries(NamedTuple):
    """Segment entries sorted by cell, each with its row and one-byte fingerprint (``marks``)."""

    cells: np.ndarray
    rows: np.ndarray
    marks: np.ndarray


class _SlotMatches(NamedTuple):
    """Probe lines that matched a slot, in ascending order, with each slot's offset and size."""

    lines: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    def part(self, low: int, high: int) -> list[np.ndarray]:
        return [values[low:high] for values in self]


class _SegmentIndex:
    """Hash index of the pending rows' rarest segments, keyed by content and zone (position bucket).

    A hash has a cell number in its high bits and a fingerprint in its low byte. Each cell stores
    the bits that are unset in all of its fingerprints, which rejects most lookups early. Batches of
    lines probe one zone at a time so that its cells stay in cache. Two cells share a slot, which
    stores the offset of their first entry.
    """

    def __init__(self, rows: LineBatch, chars_per_edit: int):
        self._lengths = rows.lengths
        self._budgets = rows.budgets
        max_width = (rows.lengths // (rows.budgets + 1))[rows.waiting].min()
        self._width = int(min(max_width, 4 * chars_per_edit // 5, MAX_SEGMENT_WIDTH))
        self._counts = np.where(rows.waiting, rows.lengths // self._width, 0)
        min_intact = self._counts - rows.budgets
        self._needed = np.clip(1 + 2 * min_intact // 5, 2, min_intact)
        self._fewest_needed = int(self._needed[rows.waiting].min())
        self._row_type = np.min_scalar_type(len(rows.lengths))
        self._row_bits = len(rows.lengths).bit_length()
        self._n_chosen = np.where(rows.waiting, rows.budgets + self._needed, 0)
        # Upper bounds on a segment's shifted offset from the nearer line end, and on its shift.
        max_offset = (
            int((rows.lengths - self._width + self._n_chosen)[rows.waiting].max()) // 2
        )
        max_shift = max_offset // (self._width + 1)
        # Even zones are measured from the start of a line and odd zones from its end. They are wide
        # enough that a segment has entries in at most three.
        self._n_zones = 2 * max(1, max_offset // max(max_shift, _MIN_ZONE_WIDTH))
        self._zone_chars = 2 * max_offset // self._n_zones + 1
        entries_per_zone = 2 * int(self._counts.sum()) // self._n_zones
        self._bits = min(entries_per_zone.bit_length() + 2, _MAX_CELL_BITS)
        self.n_cells = self._n_zones << self._bits
        max_entries = 3 * int(self._n_chosen.sum())
        self._whole = self._sorted_entries(rows.texts, max_entries)
        self._absent = np.empty(self.n_cells, np.uint8)
        self._slots = np.empty(self.n_cells // 2 + 1, np.min_scalar_type(max_entries))
        self._set(self._whole)

    def keep(self, rows: np.ndarray) -> None:
        """Prune the index to the rows selected by the boolean mask ``rows``."""
        entry_mask = rows[self._entries.rows]
        self._set(_IndexEntries(*(values[entry_mask] for values in self._entries)))

    def restore(self) -> None:
        """Restore the full index after pruning."""
        if self._entries is not self._whole:
            self._set(self._whole)

    def candidates(
        self, probes: LineBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of (row, probe line) pairs with enough segments matching in position.

        Each batch holds the number of lines processed so far, the pairs as a 2 x n array, and a
        sample of all hits.
        """
        ends = np.cumsum(probes.lengths)
        n_done = 0
        pair_batches = []
        samples = []
        n_pairs = 0
        n_hits = 0
        while n_done < len(ends):
            low, entries = n_done, self._entries
            high = int(np.searchsorted(ends, ends[low] + _LOOKUP_BATCH_CHARS))
            for n_lines, hits in self._hits(to_char_bytes(probes.texts[low:high])):
                rows, lines = pairs = self._pairs(self._frequent(hits), low)
                length_diffs = np.abs(probes.lengths[lines] - self._lengths[rows])
                pair_batches.append(
                    pairs.compress(length_diffs <= self._budgets[rows], axis=1)
                )
                samples.append(self._pairs(hits[::_HITS_PER_SAMPLE], low))
                n_done = low + n_lines
                n_pairs = n_pairs + len(rows)
                n_hits = n_hits + len(hits)
                if (
                    n_done == len(ends)
                    or n_pairs > _PAIR_BATCH_SIZE
                    or n_hits > self.n_cells
                ):
                    yield n_done, np.hstack(pair_batches), np.hstack(samples)
                    pair_batches = []
                    samples = []
                    n_pairs = 0
                    n_hits = 0
                    # If the caller pruned the index, redo the lookups for the remaining lines.
                    if self._entries is not entries:
                        break

    def _pairs(self, hits: np.ndarray, first_line: int) -> np.ndarray:
        """Unpack hits into a 2 x n array of row indices and probe line indices."""
        hits = hits.astype(int)
        return np.array(
            [hits & (1 << self._row_bits) - 1, first_line + (hits >> self._row_bits)]
        )

    def _hits(self, chars: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the processed line count and the new hits, packed as ``line << row_bits | row``."""
        matches = list(self._look_up(chars))
        line_ids = np.arange(len(chars.offsets), dtype=np.int32)
        bounds = [np.searchsorted(zone.lines, line_ids) for zone in matches]
        cumulative_hits = np.zeros(len(line_ids), int)
        for zone, offsets in zip(matches, bounds):
            cumulative_hits += np.cumulative_sum(
                zone.sizes, dtype=int, include_initial=True
            )[offsets]
        dtype = np.result_type(
            np.uint32, np.min_scalar_type(len(line_ids) << self._row_bits)
        )
        batch_starts = np.flatnonzero(
            run_starts(cumulative_hits[:-1] // _HIT_BATCH_SIZE)
        ).tolist()
        for low, high in pairwise([*batch_starts, len(line_ids) - 1]):
            parts = (
                zone.part(offsets[low], offsets[high])
                for zone, offsets in zip(matches, bounds)
            )
            lines, starts, sizes = map(np.concatenate, zip(*parts))
            entries = concat_ranges(lines.astype(int) << 32 | starts, sizes.astype(int))
            hits = (entries >> 32).astype(dtype) << self._row_bits
            entries &= 0xFFFFFFFF
            hits |= self._entries.rows.take(entries, mode="wrap")
            yield high, hits

    def _look_up(self, chars: Ragged) -> Iterator[_SlotMatches]:
        """Yield each zone's slot matches. A few are spurious where a zone overruns a line's end."""
        lengths, size = chars.lengths, self._zone_chars
        padded = np.pad(chars.values, (size, size + MAX_SEGMENT_WIDTH))
        span = size + MAX_SEGMENT_WIDTH - 1
        zone_windows = np.ndarray(len(padded) - span, f"V{span}", padded, strides=(1,))
        max_offsets, head_starts = lengths - self._width, chars.offsets[:-1] + size
        tail_starts, lines = head_starts + max_offsets - size + 1, np.arange(
            len(lengths), dtype=np.int32
        )
        for zone in range(self._n_zones):
            offset = zone // 2 * size
            if not (in_zone := max_offsets >= offset).all():
                max_offsets, head_starts, tail_starts, lines = (
                    x[in_zone] for x in (max_offsets, head_starts, tail_starts, lines)
                )
            zone_bytes = zone_windows[
                tail_starts - offset if zone % 2 else head_starts + offset
            ]
            windows = np.ndarray(
                (len(lines), size), "<u8", zone_bytes, strides=(span, 1)
            )
            yield self._visits(zone, lines, windows)

    def _visits(
        self, zone: int, lines: np.ndarray, windows: np.ndarray
    ) -> _SlotMatches:
        """Probe a zone with one row of 8-byte ``windows`` per line."""
        cells = segment_hashes(windows, self._width, self._bits + 8)
        fingerprints = cells.astype(np.uint8)
        cells >>= 8
        fingerprints &= self._absent[zone << self._bits :].take(cells, mode="wrap")
        passed = np.flatnonzero(fingerprints == 0)
        slot_offsets = self._slots[zone << self._bits - 1 :]
        slots = cells.take(passed, mode="wrap") >> 1
        lines = lines.take(passed // windows.shape[1], mode="wrap")
        starts = slot_offsets.take(slots, mode="wrap")
        sizes = slot_offsets[1:].take(slots, mode="wrap") - starts
        # A repetitive line probes the same slot many times, but one probe counts all its segments.
        if sizes.sum() > 2 * len(cells):
            large_matches = np.flatnonzero(sizes >= _LARGE_SLOT_THRESHOLD)
            dedup_keys = lines[large_matches].astype(int) << 32 | slots[large_matches]
            sizes[
                np.delete(large_matches, np.unique(dedup_keys, return_index=True)[1])
            ] = 0
        return _SlotMatches(lines, starts, sizes)

    def _frequent(self, hits: np.ndarray) -> np.ndarray:
        """Return the distinct hits whose count meets their row's match threshold."""
        hits = np.sort(_drop_rare_hits(hits, self._fewest_needed))
        shifted = hits[self._fewest_needed - 1 :]
        repeated = shifted.compress(shifted == hits[: len(shifted)])
        starts = np.flatnonzero(run_starts(repeated))
        counts = np.diff(starts, append=len(repeated)) + self._fewest_needed - 1
        hits = repeated[starts]
        return hits.compress(counts >= self._needed[hits & (1 << self._row_bits) - 1])

    def _sorted_entries(self, texts: pa.Array, max_entries: int) -> _IndexEntries:
        """Build the index entries for all rows, sorted by cell."""
        hashed_blocks = []
        frequencies = np.zeros(8 << self._bits, np.uint32)
        for block in blocks(texts, _INDEX_BATCH_CHARS):
            chars, (rows, offsets) = to_char_bytes(texts[block]), self._segments(block)
            windows = sliding_byte_windows(chars.values)[chars.offsets[rows] + offsets]
            hashes = segment_hashes(windows, self._width, self._bits + 8)
            np.add.at(frequencies, hashes >> 5, np.uint32(1))
            hashed_blocks.append((block, hashes.astype(np.int32)))
        entries = np.empty(max_entries, np.uint64)
        count = 0
        while hashed_blocks:
            block_entries = self._rarest(*hashed_blocks.pop(), frequencies)
            entries[count : count + len(block_entries)] = block_entries
            count += len(block_entries)
        del frequencies
        entries = entries[:count]
        entries.sort()
        rows = entries.astype(self._row_type) & (1 << self._row_bits) - 1
        entries >>= self._row_bits
        fingerprints = entries.astype(np.uint8)
        entries >>= 8
        return _IndexEntries(entries.astype(np.int32), rows, fingerprints)

    def _segments(self, block: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's row index within the block and its offset within that row."""
        counts = self._counts[block]
        return (
            np.repeat(np.arange(len(counts)), counts),
            concat_ranges(0, counts) * self._width,
        )

    def _rarest(
        self, block: slice, hashes: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Select each row's rarest segments and return an entry for every zone they may shift to.

        An entry packs the zone, hash and row, from high bits to low.
        """
        rows, offsets = self._segments(block)
        ranks = (
            rows << 48
            | np.minimum(frequencies.take(hashes >> 5).astype(int), 0xFFFF) << 32
        )
        order = np.sort(ranks | np.arange(len(rows))) & 0xFFFFFFFF
        n_chosen = self._n_chosen[block]
        is_chosen = np.empty(len(rows), bool)
        is_chosen[order] = offsets < self._width * n_chosen.take(rows)
        rows, offsets, hashes = (
            values.compress(is_chosen) for values in (rows, offsets, hashes)
        )
        n_before = concat_ranges(0, n_chosen)
        n_after = n_chosen.take(rows) - 1 - n_before
        to_end = self._lengths[block].take(rows) - self._width - offsets
        from_end = to_end + n_after < offsets + n_before
        offsets, shifts = np.where(from_end, to_end, offsets), np.where(
            from_end, n_after, n_before
        )
        low = (offsets - shifts) // self._zone_chars
        high = (offsets + shifts) // self._zone_chars
        zone_bit = self._bits + 8 + self._row_bits
        extra_zones = high - low
        base_entries = (2 * low + from_end) << zone_bit | hashes.astype(
            int
        ) << self._row_bits
        base_entries |= rows + block.start
        return np.concatenate(
            [
                base_entries.compress(extra_zones >= n) + (2 * n << zone_bit)
                for n in range(3)
            ]
        )

    def _set(self, entries: _IndexEntries) -> None:
        self._entries, self._absent[:], self._slots[-1] = (
            entries,
            0xFF,
            len(entries.cells),
        )
        starts = np.arange(0, self.n_cells, _CELL_BATCH_SIZE, np.int32)
        bounds = pairwise([*np.searchsorted(entries.cells, starts), len(entries.cells)])
        for start, (low, high) in zip(starts, bounds):
            cells = entries.cells[low:high]
            fingerprints = entries.marks[low:high]
            cell_starts = np.flatnonzero(run_starts(cells))
            self._absent[cells[cell_starts]] = ~np.bitwise_or.reduceat(
                fingerprints, cell_starts
            )
            slots = self._slots[:-1][start // 2 : (start + _CELL_BATCH_SIZE) // 2]
            sizes = np.bincount(cells - start >> 1, minlength=len(slots))
            slots[:] = low + np.cumsum(sizes) - sizes


def _drop_rare_hits(hits: np.ndarray, count: int) -> np.ndarray:
    """Drop most hits seen fewer than ``count`` times. Hashed counting is cheaper than sorting."""
    bits = _HIT_BATCH_SIZE.bit_length()
    buckets = (
        hits.astype(np.uint32, copy=False) * _HASH_MULTIPLIER >> 32 - bits
    ).astype(int)
    bucket_counts = np.zeros(1 << bits, np.uint32)
    np.add.at(bucket_counts, buckets, np.uint32(1))
    return hits.compress((bucket_counts >= count).take(buckets, mode="wrap"))
