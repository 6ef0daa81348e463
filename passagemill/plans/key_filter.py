"""Bloom filter pruning for joins whose key set is too large to broadcast."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, call_function, lit, pmod, xxhash64

# Minimum and maximum filter size in 64-bit words, regardless of the number of keys.
_FEWEST_WORDS, _MOST_WORDS = 1 << 12, 1 << 21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


class KeyBloomFilter:
    """A broadcast Bloom filter over the ``key`` columns of approximately ``count`` rows.

    Splits a table without a shuffle. The table's key columns must have the same names and types.
    Nulls are treated as values. Underestimating ``count`` only raises the false positive rate.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], count: int):
        word_index = pmod(xxhash64(*key), lit(_n_words(count)))
        hashes = (F.hash(*key, lit(salt)) for salt in range(_BITS_PER_KEY))
        bit_masks = (
            call_function("shiftleft", lit(1).cast("bigint"), h) for h in hashes
        )
        mask = reduce(Column.bitwiseOR, bit_masks)
        words = rows.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        self._words = broadcast(words)
        self._passes = (words["_word"] == word_index) & (
            words["_bits"].bitwiseAND(mask) == mask
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return df.join(self._words, self._passes, "semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match any key."""
        return df.join(self._words, self._passes, "anti")


def estimate_false_positive_rate(count: int) -> float:
    """Estimate the fraction of non-matching rows that pass a filter built from ``count`` keys."""
    return (
        1 - math.exp(-_BITS_PER_KEY * count / (64 * _n_words(count)))
    ) ** _BITS_PER_KEY


def _n_words(count: int) -> int:
    return min(_MOST_WORDS, max(_FEWEST_WORDS, count // _KEYS_PER_WORD))
