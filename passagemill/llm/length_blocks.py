"""Block self-join of lines of similar length that stores each line on disk only once.

Lines are partitioned into blocks ordered by length. A task indexes one block and reads the later
blocks within its length range from the same stored table, so each pair of blocks is compared once.
Blocks pass through the join in small pieces because Spark copies a row at every step and retains
buffers sized for the widest row.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    floor,
    isnull,
    least,
    lit,
    log,
    when,
    xxhash64,
)

from passagemill.functions.binding import materialize_column
from passagemill.llm.line_blocks import POSITION_COLUMNS, deal_lines
from passagemill.llm.segment_scan import SegmentScan
from passagemill.llm.stored import Stored
from passagemill.plans.packed import is_first_in_partition, cartesian_join, unpack
from passagemill.plans.scratch import (
    codegen_reuse,
    small_arrow_batches,
    whole_file_partitions,
    working_table,
)

# Growth ratio of the logarithmic length buckets, which gives at most about 2,000 buckets.
_STEP_RATIO = 1.01
# Maximum ratio of the longest to the shortest line in a block.
_BAND_RATIO = 1.25
# Each task rebuilds its block's index, which costs about as much as one block comparison.
_BLOCKS_PER_TASK = 8
# Bands share a join as long as the blocks read per band grow by no more than this fraction.
_MAX_READ_OVERHEAD = 0.25


class LengthBand(NamedTuple):
    """A range of consecutive length buckets. ``weight`` is the number of blocks its lines fill."""

    shortest: int
    longest: int
    weight: float


def compute_length_bands(lines: DataFrame) -> list[LengthBand]:
    """Return bands in ascending ``length`` order. Only a single-bucket band can exceed one block.

    Duplicates of a ``line`` add no ``weight``. The distinct count is approximate, which only
    affects block sizing.
    """
    lines = lines.select(
        "length", "weight", materialize_column(xxhash64("line")).alias("hash")
    )
    weight = avg("weight") * least(approx_count_distinct("hash"), count("*"))
    bucket_stats = lines.groupBy(_length_bucket()).agg(
        F.min("length"), F.max("length"), weight
    )
    bands: list[LengthBand] = []
    for _, shortest, longest, weight in sorted(bucket_stats.collect()):
        previous = bands[-1] if bands else None
        if (
            previous
            and previous.weight + weight <= 1
            and longest <= _BAND_RATIO * previous.shortest
        ):
            bands[-1] = LengthBand(previous.shortest, longest, previous.weight + weight)
        else:
            bands.append(LengthBand(shortest, longest, weight))
    return bands


def find_duplicate_lines(
    lines: DataFrame, bands: list[LengthBand], chars_per_edit: int
) -> DataFrame:
    """Return the position and ``exact`` flag of each line within the edit budget of an earlier one."""
    if not bands:
        return lines.select(*POSITION_COLUMNS, lit(True).alias("exact")).limit(0)
    n_blocks = [math.ceil(band.weight) for band in bands]
    spark = lines.sparkSession
    blocks_df = deal_lines(lines, [band.shortest for band in bands], n_blocks)
    table = working_table(blocks_df, "band", compression="uncompressed")
    with small_arrow_batches(spark), table as stored, whole_file_partitions(
        spark
    ), codegen_reuse(spark):
        exact_duplicates = stored.where(isnull("band")).select(
            *POSITION_COLUMNS, lit(True).alias("exact")
        )
        tiles = reduce(DataFrame.union, _generate_tiles(stored, bands, chars_per_edit))
        scan = partial(_scan_tiles, chars_per_edit=chars_per_edit)
        near_duplicates = tiles.mapInArrow(
            scan, "doc_id bigint, line_no int"
        ).distinct()
        return Stored(
            exact_duplicates.union(near_duplicates.withColumn("exact", lit(False)))
        ).rows


def _length_bucket() -> Column:
    return floor(log(_STEP_RATIO, col("length")))


def _max_match_length(longest: int, chars_per_edit: int) -> int:
    """Return the maximum length of a line that can match one of at most ``longest`` characters."""
    return longest + longest // chars_per_edit


def _generate_tiles(
    stored: DataFrame, bands: list[LengthBand], chars_per_edit: int
) -> Iterator[DataFrame]:
    """Yield a DataFrame per run of bands, with each ``block`` followed by the later blocks in range.

    Each row holds one ``piece``. A block's own pieces are sent once per task with a null
    ``other_block``. When a block is paired with itself, only its end marker follows.
    """
    min_lengths = [band.shortest for band in bands]
    last_in_range = [
        bisect_right(min_lengths, _max_match_length(band.longest, chars_per_edit)) - 1
        for band in bands
    ]
    cumulative_weights = np.cumsum([0, *(band.weight for band in bands)])

    def estimate_blocks_read(low: int, high: int) -> float:
        return cumulative_weights[last_in_range[high] + 1] - cumulative_weights[low]

    band, block, other_block, low = col("band"), col("block"), col("other_block"), 0
    is_end_marker = isnull("piece")
    is_other_end_marker = isnull("other_piece")
    should_compare = (other_block > block) | (
        other_block == block
    ) & is_other_end_marker
    while low < len(bands):
        read_limit, high = (
            max(1, (1 + _MAX_READ_OVERHEAD) * estimate_blocks_read(low, low)),
            low,
        )
        while (
            high + 1 < len(bands) and estimate_blocks_read(low, high + 1) <= read_limit
        ):
            high += 1
        build_df = _pieces(stored, low, high)
        probe_df = _pieces(stored, low, last_in_range[high]).toDF(
            "other_block", "other_band", "other_piece"
        )
        probe_df = probe_df.coalesce(
            math.ceil(estimate_blocks_read(low, high) / _BLOCKS_PER_TASK)
        )
        probe_df = probe_df.withColumn("is_first", is_first_in_partition())
        in_range = col("other_band") <= lit(last_in_range[low : high + 1])[band - low]
        join_condition = when(is_end_marker, in_range & should_compare).otherwise(
            col("is_first")
        )
        tiles = cartesian_join(build_df, probe_df, join_condition)
        piece = coalesce("piece", "other_piece").alias("piece")
        yield tiles.select(
            block, when(is_end_marker, other_block).alias("other_block"), piece
        )
        low = high + 1


def _pieces(stored: DataFrame, first_band: int, last_band: int) -> DataFrame:
    selected = stored.where(col("band").between(first_band, last_band))
    return selected.select("block", "band", explode_outer("pieces").alias("piece"))


def _scan_tiles(
    batches: Iterable[pa.RecordBatch], chars_per_edit: int
) -> Iterator[pa.RecordBatch]:
    """Scan tiles for near duplicates, indexing a block once for all consecutive tiles that share it."""
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    for _, block_pieces in groupby(pieces, itemgetter("block")):
        yield from _scan_block(block_pieces, chars_per_edit)
        pa.default_memory_pool().release_unused()


def _scan_block(
    pieces: Iterable[dict], chars_per_edit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position of the later line of each match in one block's tiles, from either side."""
    scan = None
    piece_groups = groupby(pieces, itemgetter("block", "other_block"))
    rows = _deserialize_block(next(piece_groups)[1])
    max_length = _max_match_length(int(rows["length"].to_numpy().max()), chars_per_edit)
    for (block, other_block), other_pieces in piece_groups:
        scan = scan or SegmentScan(rows["line"], True, chars_per_edit)
        if other_block == block:
            scan.meet(rows["line"], np.arange(len(rows)) + 1, mutual=False)
        else:
            yield _find_near_duplicate_positions(
                scan,
                rows,
                _filter_by_max_length(_deserialize_block(other_pieces), max_length),
            )
    if scan:
        yield rows.select(POSITION_COLUMNS).take(scan.rows.found())


def _deserialize_block(pieces: Iterable[dict]) -> pa.RecordBatch:
    return unpack(b"".join(row["piece"] or b"" for row in pieces))


def _filter_by_max_length(lines: pa.RecordBatch, length: int) -> pa.RecordBatch:
    mask = lines["length"].to_numpy() <= length
    return lines if mask.all() else lines.filter(mask)


def _find_near_duplicate_positions(
    scan: SegmentScan, rows: pa.RecordBatch, probes: pa.RecordBatch
) -> pa.RecordBatch:
    """Compare ``rows`` with ``probes`` and return the positions of probes that match an earlier row."""
    pa.default_memory_pool().release_unused()
    order = np.lexsort(
        [
            np.concatenate([rows[name], probes[name]])
            for name in reversed(POSITION_COLUMNS)
        ]
    )
    first_later_rows = np.flatnonzero(order >= len(rows)) - np.arange(len(probes))
    return probes.select(POSITION_COLUMNS).take(
        scan.meet(probes["line"], first_later_rows, mutual=True)
    )
