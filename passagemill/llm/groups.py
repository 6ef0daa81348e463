"""Comparing the members of groups inside tasks, however large a group is.

Members have a ``group`` and a ``weight``, their share of what one block may hold. A group is dealt
into blocks, and a task sees a *tile* of one or two blocks. The first pass compares within each
block and with the group's pivot, which settles most members of a group of near copies in linear
time. Only members still open after that meet the other blocks.

A group's tiles have consecutive numbers and go to the tasks in turn. A hash would leave some tasks
idle and give others several.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from passagemill.llm.arrays import blocks
from passagemill.llm.stored import Stored
from passagemill.plans.sizing import get_shuffle_partitions
from passagemill.plans.skew import skew_join


def pivot_tiles(members: DataFrame, order: Column) -> DataFrame:
    """Add each member's ``tile``, ``is_pivot``, and whether its group is ``crowded``.

    A crowded group has several blocks. Its pivot is first in ``order`` and joins all of them.
    """
    sizes = members.groupBy("group").agg(
        ceil(F.sum("weight")).alias("n_blocks"), F.min(order).alias("pivot")
    )
    dealt = skew_join(members, Stored(sizes.where("n_blocks > 1")).side, "group")
    is_pivot = order.eqNullSafe(col("pivot"))
    n_blocks = coalesce("n_blocks", lit(1))
    own_block = array(pmod(xxhash64(order), n_blocks))
    dealt = dealt.select(
        *members.columns,
        is_pivot.alias("is_pivot"),
        (n_blocks > 1).alias("crowded"),
        explode(when(is_pivot, sequence(lit(0), n_blocks - 1)).otherwise(own_block)),
    )
    return dealt.withColumn("tile", _tile_key(col("col"))).drop("col")


def open_tiles(members: DataFrame, identity: Column) -> DataFrame:
    """Add ``tile``, copying members so that each ``open`` one meets every other of its group."""
    sizes = members.groupBy("group").agg(
        ceil(F.sum(when(col("open"), col("weight")).otherwise(0))).alias("n_open"),
        ceil(F.sum(when(col("open"), 0).otherwise(col("weight")))).alias("n_settled"),
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    draw = xxhash64(identity)
    own = when(col("open"), pmod(draw, n_open)).otherwise(
        n_open + pmod(draw, n_settled)
    )
    n_partners = when(col("open"), n_open + n_settled).otherwise(n_open)
    paired = skew_join(
        members, sizes.where(n_open > 0), "group", how="inner"
    ).withColumns({"own": own, "partner": explode(sequence(lit(0), n_partners - 1))})
    paired = paired.where((col("own") != col("partner")) | (n_open + n_settled == 1))
    low = least("own", "partner")
    high = greatest("own", "partner")
    earlier_pairs = low * (n_open + n_settled) - shiftright(low * (low + 1), 1)
    return paired.select(
        *members.columns, _tile_key(earlier_pairs + high - low).alias("tile")
    )


def replicate_across_tiles(members: DataFrame, identity: Column) -> DataFrame:
    """Add ``tile``, copying members so that each ``open`` one meets those that are not."""
    sizes = members.groupBy("group").agg(
        ceil(F.sum(when(col("open"), col("weight")))).alias("n_open"),
        ceil(F.sum(when(~col("open"), col("weight")))).alias("n_settled"),
    )

    def blocks_of(is_own: Column, count: str) -> Column:
        own = array(pmod(xxhash64(identity), col(count)))
        return explode(when(is_own, own).otherwise(sequence(lit(0), col(count) - 1)))

    paired = skew_join(members, sizes.dropna(), "group", how="inner")
    paired = paired.withColumn("row", blocks_of(col("open"), "n_open"))
    paired = paired.withColumn("column", blocks_of(~col("open"), "n_settled"))
    number = col("row") * col("n_settled") + col("column")
    return paired.select(*members.columns, _tile_key(number).alias("tile"))


def _tile_key(number: Column) -> Column:
    return shiftright(xxhash64("group"), 1) + number


def map_groups(
    rows: DataFrame,
    order: Sequence[str],
    payload: str,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to sorted batches of whole groups, which must be bounded in size.

    The first column of ``order`` is the group's integer key, and ``payload`` sizes the batches.
    Unlike ``applyInArrow``, this makes one call for thousands of small groups.
    """
    key = order[0]

    def whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_key = [], None
        for piece in (
            batch[block] for batch in batches for block in blocks(batch[payload])
        ):
            keys = piece[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held and held_key != keys[-1]):
                yield function(pa.concat_batches([*held, piece[:cut]]))
                held = []
            held, held_key = [*held, piece[cut:]], keys[-1]
        if held:
            yield function(pa.concat_batches(held))

    n_tasks = get_shuffle_partitions(rows.sparkSession)
    dealt = rows.repartitionById(n_tasks, pmod(key, lit(n_tasks)).cast("int"))
    return dealt.sortWithinPartitions(*order).mapInArrow(whole_groups, schema)
