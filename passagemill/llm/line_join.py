"""Segment-based edit-distance self-join that matches each corpus line against earlier lines."""

import string
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from statistics import median_low

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    ltrim,
    md5,
    min_by,
    octet_length,
    posexplode,
    shiftright,
    split,
    struct,
    unhex,
    xxhash64,
)

from passagemill.functions.binding import materialize_column
from passagemill.llm.arrays import blockwise_udf, to_code_points, run_starts, to_strings
from passagemill.llm.edit_distance import common_affix_lengths, is_within_edit_distance
from passagemill.llm.groups import map_groups, open_tiles, pivot_tiles
from passagemill.llm.length_blocks import compute_length_bands, find_duplicate_lines
from passagemill.llm.segments import edit_budgets, segment_keys
from passagemill.llm.stored import Stored
from passagemill.plans.scratch import working_table
from passagemill.plans.sizing import repartition_if_small
from passagemill.plans.skew import skew_join

_POSITION_COLUMNS = ["doc_id", "line_no"]
_POSITION_SCHEMA = "doc_id bigint, line_no int"
_BLOCK_BYTES = 2 << 20
_SCAN_BYTES = 16 << 20
_LETTER_BINS = 32
# Splitting a group replicates each line about ten times, as does tiling this many blocks.
_MIN_BLOCKS_TO_PARTITION = 12
_AFFIX_SAMPLE_LINES = 6


def split_lines(text: Column | str) -> Column:
    """Split the text on line feeds."""
    return split(text, "\n")


def has_content(text: str) -> Column:
    """Return whether the column contains anything other than ASCII whitespace."""
    return ltrim(text, lit(string.whitespace)) != ""


@dataclass(frozen=True)
class LineJoin:
    """Finds every line within a small edit distance of an earlier line.

    Lines are ordered by document ID and zero-based line number. A pair's edit budget is one edit
    per ``chars_per_edit`` characters of the shorter line, with no upper limit by default. The
    earlier line may itself be a duplicate. Blank lines are ignored.

    The result is exact. Identical lines are deduplicated first. Distinct lines are stored once, in
    blocks of ``block_size`` squared, and tasks join blocks of similar line length on segments.

    To match typos only, set ``max_edits``, which is far cheaper. Each line then has few segment
    keys, and only lines that share a key are compared, ``block_size`` at a time.
    """

    max_edits: int | None = None
    chars_per_edit: int = 10
    block_size: int = 256

    def __post_init__(self) -> None:
        if self.max_edits is None and self.chars_per_edit < 2:
            raise ValueError("Without max_edits, chars_per_edit must be at least 2")

    def repeats(self, texts: DataFrame) -> DataFrame:
        """Return ``(doc_id, line_no, exact)`` per duplicate line, given ``(doc_id, text)`` with unique IDs."""
        numbered_lines = posexplode(split_lines("text")).alias("line_no", "line")
        exploded = (
            repartition_if_small(texts)
            .select("doc_id", numbered_lines)
            .where(has_content("line"))
        )
        has_max_edits = self.max_edits is not None
        block_rows = self.block_size if has_max_edits else self.block_size**2
        block_bytes = _BLOCK_BYTES if has_max_edits else _SCAN_BYTES
        weight = greatest(lit(1 / block_rows), octet_length("line") / block_bytes)
        if not has_max_edits:
            with_sizes = exploded.withColumns(
                {"weight": weight, "length": materialize_column(length("line"))}
            )
            return find_duplicate_lines(
                exploded, compute_length_bands(with_sizes), self.chars_per_edit
            )
        derived_columns = {
            "digest": unhex(md5("line")),
            "weight": weight,
            "keys": self._keys(),
        }
        with working_table(exploded.withColumns(derived_columns).drop("line")) as lines:
            position = struct(*_POSITION_COLUMNS)
            first_occurrences = lines.groupBy("digest").agg(
                F.min(position).alias("first"), _row_count()
            )
            first_occurrences = Stored(
                first_occurrences.where("n > 1").select("digest", "first.*")
            )
            lines = first_occurrences.add_to(lines, "digest", "first")
            is_duplicate = coalesce(col("first") != position, lit(False))
            exact_duplicates = Stored(
                lines.where(is_duplicate).select(*_POSITION_COLUMNS)
            ).rows
            members = Stored(
                _find_lines_sharing_segments(lines.where(~is_duplicate))
            ).rows
        near_duplicates = self._near_repeats(members, texts).withColumn(
            "exact", lit(False)
        )
        return exact_duplicates.withColumn("exact", lit(True)).unionByName(
            near_duplicates
        )

    def _keys(self, *trim_columns: str) -> Column:
        def compute_keys(lines: pa.Array, *trim_lengths: pa.Array) -> pa.Array:
            code_points = to_code_points(to_strings(lines))
            trim_lengths = map(np.asarray, trim_lengths)
            return segment_keys(
                code_points, self.max_edits, self.chars_per_edit, *trim_lengths
            ).to_lists()

        return blockwise_udf(compute_keys, "array<bigint>")("line", *trim_columns)

    def _near_repeats(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the positions of members within the edit budget of an earlier one in their group."""

        def compare_tiles(tiles: DataFrame) -> Stored:
            tiles = tiles.select("tile", *_POSITION_COLUMNS, "open", "line")
            matches = map_groups(
                tiles,
                ["tile", *_POSITION_COLUMNS],
                "line",
                self._verify,
                _POSITION_SCHEMA,
            )
            return Stored(matches.distinct())

        tiles = pivot_tiles(members, struct(*_POSITION_COLUMNS))
        first_pass = _with_line_text(tiles.select("tile", *_POSITION_COLUMNS), texts)
        matches = compare_tiles(first_pass.withColumn("open", lit(True)))
        multi_block = tiles.where("crowded").select(*members.columns)
        if multi_block.isEmpty():
            return matches.rows
        multi_block = skew_join(
            multi_block.distinct(),
            matches.side.withColumn("open", lit(False)),
            *_POSITION_COLUMNS,
        )
        multi_block = self._partition_again(
            _with_line_text(multi_block.fillna({"open": True}), texts)
        )
        return matches.rows.union(
            compare_tiles(open_tiles(multi_block, struct(*_POSITION_COLUMNS))).rows
        )

    def _partition_again(self, members: DataFrame) -> DataFrame:
        """Split very large groups on the text between their lines' typical common prefix and suffix.

        Lines generated from one template share a segment without being near duplicates. A split is
        kept, and retried on its subgroups, only if it substantially reduces the candidate pairs.
        """
        finished, n_open = [], count_if("open")
        n_pairs = (n_open * count("*").cast("double")).alias("n_pairs")
        sample_hashes = (
            xxhash64("group", *_POSITION_COLUMNS, lit(n))
            for n in range(_AFFIX_SAMPLE_LINES)
        )
        sample_lines = array(
            *(min_by("line", sample_hash) for sample_hash in sample_hashes)
        ).alias("some")
        affix_lengths = blockwise_udf(
            _estimate_affix_lengths, "struct<head:int,tail:int>"
        )("some").alias("ends")
        while True:
            members = Stored(members).rows
            group_stats = members.groupBy("group").agg(
                n_open.alias("n_open"), n_pairs, sample_lines
            )
            large_groups = group_stats.where(
                col("n_open") > _MIN_BLOCKS_TO_PARTITION * self.block_size
            )
            large_groups = Stored(
                large_groups.select(
                    "group", col("n_pairs").alias("before"), affix_lengths
                )
            )
            if not large_groups.count:
                return reduce(DataFrame.unionByName, finished, members)
            keyed = skew_join(members, large_groups.side, "group", how="inner")
            keyed = keyed.withColumn(
                "key", explode(self._keys("ends.head", "ends.tail"))
            )
            keyed = Stored(
                keyed.withColumn("part", xxhash64("group", _segment_key()))
            ).rows
            subgroups = Stored(_filter_parts_with_pairs(keyed, n_pairs)).rows
            pair_counts = subgroups.groupBy("group", "before").agg(
                F.sum("n_pairs").alias("after")
            )
            rejected_groups = pair_counts.where("after > 0.75 * before").select("group")
            split_groups = Stored(
                large_groups.rows.select("group").join(
                    rejected_groups, "group", "left_anti"
                )
            ).side
            finished.append(skew_join(members, split_groups, "group", how="left_anti"))
            subgroups = skew_join(
                subgroups, split_groups, "group", how="left_semi"
            ).select("part")
            keyed = skew_join(keyed, subgroups, "part", how="left_semi")
            members = keyed.withColumn("group", col("part")).select(members.columns)

    def _verify(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compare each ``open`` line with the earlier lines in its tile, stopping at the first match.

        An edit adds at most one character and removes at most one, so character histograms prune
        most pairs.
        """
        lines = to_strings(batch["line"])
        code_points = to_code_points(lines)
        rows = np.arange(len(lines))
        bins = code_points.owners * _LETTER_BINS + code_points.values % _LETTER_BINS
        histograms = np.bincount(bins, minlength=len(lines) * _LETTER_BINS).astype(
            np.int32
        )
        histograms = histograms.reshape(len(lines), _LETTER_BINS)
        lengths = code_points.lengths
        budgets = edit_budgets(lengths, self.max_edits, self.chars_per_edit)
        candidates = np.maximum.accumulate(
            np.where(run_starts(batch["tile"].to_numpy()), rows, 0)
        )
        is_open = batch["open"].to_numpy(zero_copy_only=False).copy()
        duplicate_rows = []
        while (is_active := is_open[rows] & (candidates < rows)).any():
            rows = rows[is_active]
            candidates = candidates[is_active]
            edit_limits = np.minimum(budgets[rows], budgets[candidates])
            length_diffs = np.abs(lengths[rows] - lengths[candidates])
            eligible = np.flatnonzero(length_diffs <= edit_limits)
            histogram_diffs = np.abs(
                histograms[rows[eligible]] - histograms[candidates[eligible]]
            ).sum(axis=1)
            for pair in eligible[
                histogram_diffs + length_diffs[eligible] <= 2 * edit_limits[eligible]
            ]:
                if is_within_edit_distance(
                    lines[rows[pair]], lines[candidates[pair]], int(edit_limits[pair])
                ):
                    duplicate_rows.append(rows[pair])
                    is_open[rows[pair]] = False
            candidates = candidates + 1
        return batch.select(_POSITION_COLUMNS).take(np.array(duplicate_rows, np.int64))


def _row_count() -> Column:
    return count("*").alias("n")


def _segment_key() -> Column:
    return shiftright("key", 1)


def _is_shared_segment() -> Column:
    """Return whether multiple lines index or probe a segment, and at least one indexes it."""
    return ((count("*") > 1) & (F.min(col("key").bitwiseAND(1)) == 0)).alias("shared")


def _find_lines_sharing_segments(lines: DataFrame) -> DataFrame:
    postings = lines.select(*_POSITION_COLUMNS, "weight", explode("keys").alias("key"))
    postings = postings.withColumn("group", _segment_key())
    shared_segments = Stored(
        postings.groupBy("group")
        .agg(_is_shared_segment())
        .where("shared")
        .select("group")
    )
    return shared_segments.fetch(postings.drop("key"), "group")


def _with_line_text(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each row's ``line`` text, splitting each document only once."""
    requested_rows = collect_list(struct(*rows.drop("doc_id").columns)).alias("wanted")
    joined = Stored(rows.groupBy("doc_id").agg(requested_rows), "wanted").fetch(
        texts, "doc_id"
    )
    joined = joined.select(
        "doc_id", "wanted", materialize_column(split_lines("text")).alias("lines")
    )
    joined = joined.select("doc_id", "lines", inline("wanted"))
    return joined.withColumn("line", col("lines")[col("line_no")]).drop("lines")


def _estimate_affix_lengths(samples: pa.Array) -> pa.Array:
    """Return the median common prefix and suffix lengths of adjacent lines in each sample."""
    affix_lengths = (
        [common_affix_lengths(*pair) for pair in pairwise(to_strings(sample.values))]
        for sample in samples
    )
    medians = [
        tuple(map(median_low, zip(*lengths, strict=True))) for lengths in affix_lengths
    ]
    return pa.array(medians, pa.struct({"head": pa.int32(), "tail": pa.int32()}))


def _filter_parts_with_pairs(keyed: DataFrame, n_pairs: Column) -> DataFrame:
    """Return each ``part`` that has candidate pairs, deduplicating parts with the same lines."""
    fingerprint = bit_xor(xxhash64(*_POSITION_COLUMNS)).alias("content")
    subgroups = keyed.groupBy("group", "before", "part").agg(
        n_pairs, fingerprint, _is_shared_segment()
    )
    subgroups = subgroups.where("shared AND n_pairs > 0").groupBy(
        "group", "before", "n_pairs", "content"
    )
    return subgroups.agg(F.min("part").alias("part"))
