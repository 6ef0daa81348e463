"""Finding benchmark items in documents, also where they were retyped with a few errors."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    md5,
    pmod,
    size,
    sort_array,
)

from passagemill.llm.arrays import CODE_POINTS, by_blocks, code_points, ranges, strings
from passagemill.llm.corpus import unused_name
from passagemill.llm.edit_distance import best_match, least_edits
from passagemill.llm.seeds import SPACE, FoldedTexts, Region, Seeds
from passagemill.llm.stored import Stored
from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import share, spread

_LEAK = pa.struct(
    {"item_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "edits": pa.int32()}
)
_LEAKS = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"
_WORD_BITS = 64
_LETTER_BINS = 32


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    output: str = "leaks",
    error_rate: float = 0.1,
    min_chars: int = 20,
    shard_chars: int = 4_000_000,
) -> DataFrame:
    """Add the items of ``benchmark`` (``item_id``, ``text``) that each whole text contains.

    Both sides are compared in lower case, with anything but letters and digits as one space. An
    item of n such characters leaks if a span lies within floor(``error_rate`` * n) edits of it. No
    such span is missed. Each leak gives the ``item_id`` and the ``start``, ``end`` and ``edits`` of
    the first closest span, in characters of the text as given.

    Rows are independent, and null or empty texts have no leaks. Items that are null or shorter
    than ``min_chars`` prove nothing and are ignored. Items that share an id count as one.

    Items are broadcast in shards of about ``shard_chars`` characters. One shard means one scan and
    no shuffle; each further shard costs another scan.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be in [0, 1)")
    items = benchmark.select(col("item_id").cast("bigint"), "text").where(
        "text IS NOT NULL"
    )
    n_shards = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / shard_chars
    )
    docs, text, folding = spread(docs), col(text_column), _letters_and_digits()

    def leaks_of(shard: int) -> Column:
        some = (
            items.where(pmod(F.hash("item_id"), lit(n_shards)) == shard)
            .distinct()
            .toArrow()
        )
        matcher = share(
            docs.sparkSession, _Matcher(some, folding, error_rate, min_chars)
        )
        return by_blocks(lambda texts: matcher().leaks(texts), _LEAKS)(text)

    if n_shards == 1:
        return docs.withColumn(output, leaks_of(0))
    digest, leaks = unused_name(), unused_name()
    docs, found = docs.withColumn(digest, md5(text)), None
    for shard in range(n_shards):
        part = docs.select(digest, leaks_of(shard).alias(leaks))
        part = materialize(part.select(digest, explode(leaks).alias(leaks)))
        found = part if found is None else found.unionByName(part)
    found = found.groupBy(digest).agg(sort_array(collect_set(leaks)).alias(leaks))
    marked = Stored(found, leaks).add_to(docs, digest, leaks)
    marked = marked.withColumn(output, coalesce(col(leaks)[leaks], array()))
    return marked.drop(digest, leaks)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **settings: float
) -> DataFrame:
    """The rows in which ``mark_leaks`` finds nothing, unchanged."""
    leaks = unused_name()
    marked = mark_leaks(docs, benchmark, text_column, leaks, **settings)
    return marked.where(size(leaks) == 0).drop(leaks)


class _Matcher:
    """Exact piece hits, checked first with their neighbours and then with the whole item.

    Pieces form teams of two, or three at the end. By the pigeonhole argument again, some team has
    fewer errors than pieces. A team fits one machine word, so all hits are checked side by side.
    """

    def __init__(
        self, items: pa.Table, folding: np.ndarray, error_rate: float, min_chars: int
    ):
        folded = FoldedTexts(strings(items["text"]), folding)
        rows = [
            row
            for row in range(len(items))
            if len(folded.row(row)) >= max(min_chars, 1)
        ]
        self._folding = folding
        self._items = [folded.row(row) for row in rows]
        self._item_ids = [items["item_id"][row].as_py() for row in rows]
        self._seeds = seeds = Seeds(
            self._items, [int(error_rate * len(i)) for i in self._items]
        )

        n_pieces = seeds.budgets[seeds.owners] + 1
        first = np.minimum(seeds.numbers, np.maximum(n_pieces - 2, 0)) // 2 * 2
        after = np.where(first + 3 >= n_pieces, n_pieces, first + 2)
        starts = seeds.boundary(first)
        self._team_errors = after - first - 1
        self._team_sizes = np.minimum(seeds.boundary(after) - starts, _WORD_BITS)
        self._team_leads = seeds.starts - starts + self._team_errors
        letters = code_points(self._items)
        letters = letters.values[
            ranges(letters.offsets[seeds.owners] + starts, self._team_sizes)
        ]
        cells = np.repeat(np.arange(len(starts)), self._team_sizes) * _LETTER_BINS
        bits = 1 << ranges(0, self._team_sizes).astype(np.uint64)
        self._team_masks = np.zeros(len(starts) * _LETTER_BINS, np.uint64)
        np.bitwise_or.at(self._team_masks, cells + letters % _LETTER_BINS, bits)

    def leaks(self, texts: pa.Array) -> pa.Array:
        folded = FoldedTexts(strings(texts), self._folding)
        best: list[dict] = [{} for _ in range(len(texts))]
        for row, item, low, high in self._candidates(folded):
            budget = int(self._seeds.budgets[item])
            item_id = self._item_ids[item]
            region = folded.text[low : min(high, folded.offsets[row + 1] - 1)]
            if match := best_match(self._items[item], region, budget):
                leak = match[2], *folded.original_span(
                    row, low + match[0], low + match[1]
                )
                best[row][item_id] = min(leak, best[row].get(item_id, leak))
        return pa.array(list(map(_in_item_order, best)), pa.list_(_LEAK))

    def _candidates(self, texts: FoldedTexts) -> Iterator[Region]:
        """The regions of hits whose team is near. Letters share bins, which only lets more pass."""
        bins = (texts.codes % _LETTER_BINS).astype(np.uint8)
        for pieces, places in self._seeds.hits(texts):
            sizes = self._team_sizes[pieces]
            errors = self._team_errors[pieces]
            columns = np.arange((sizes + 2 * errors).max())[:, None]
            window = bins.take(places - self._team_leads[pieces] + columns, mode="clip")
            equal = self._team_masks.take(pieces * _LETTER_BINS + window)
            near = least_edits(equal, sizes) <= errors
            yield from self._seeds.regions(texts, pieces[near], places[near])


def _in_item_order(best: dict) -> list[tuple]:
    item_ids = sorted(best, key=lambda item_id: (item_id is not None, item_id))
    return [(item_id, *best[item_id][1:], best[item_id][0]) for item_id in item_ids]


def _letters_and_digits() -> np.ndarray:
    characters = map(chr, range(CODE_POINTS))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalnum() else SPACE for c in characters), np.uint32
    )
