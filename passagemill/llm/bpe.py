"""Byte-level BPE encoding and decoding with a given table of merge ranks."""

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from passagemill.llm.arrays import (
    Ragged,
    blockwise_udf,
    hash_bytes,
    to_strings,
    to_utf8_bytes,
)
from passagemill.llm.perfect_hash import PerfectHash
from passagemill.llm.pre_tokens import SPLIT_PATTERN, PatternSplitter, StandardSplitter
from passagemill.plans.sizing import share, repartition_if_small

_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_PIECE_BYTES = 64


class Vocabulary:
    """A BPE vocabulary in which each token's merge rank is also its id.

    Pre-tokens are encoded in two stages. A vectorized minimal perfect hash lookup resolves those
    that are already tokens. The rest are encoded by applying BPE merges to their bytes.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._split = (
            StandardSplitter() if pattern == SPLIT_PATTERN else PatternSplitter(pattern)
        )
        self._memo: dict[bytes, bytes] = {}
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        keys = _keys(pa.array(ranks, pa.binary()))
        self._slot = PerfectHash(keys)
        self._slot_ids = np.array(list(ranks.values()), np.int32)[
            np.argsort(self._slot(keys))
        ]

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a local file with a base64 token and its rank on each line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces, piece_offsets = self._split(to_strings(texts))
        pieces = pieces.dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices.to_numpy())
        return Ragged(ids.values, ids.offsets[piece_offsets]).to_lists()

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = Ragged.of_lists(token_ids)
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise ValueError("A token id is not in the vocabulary")
        data = to_utf8_bytes(tokens)
        return Ragged(data.values, data.offsets[ids.offsets]).to_binary()

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        candidate_ids = self._slot_ids[self._slot(_keys(pieces))]
        is_miss = pc.not_equal(self._tokens.take(candidate_ids), pieces)
        # Frequent pre-tokens tend to be cached early, so evict the newest entries first.
        if len(self._memo) > _MAX_CACHE_ENTRIES:
            while len(self._memo) > _MAX_CACHE_ENTRIES // 2:
                self._memo.popitem()
        get_cached = self._memo.get
        misses = pieces.filter(is_miss).to_pylist()
        merged = [get_cached(piece) or self._merge(piece) for piece in misses]
        packed_candidates = Ragged(
            candidate_ids, np.arange(len(candidate_ids) + 1)
        ).to_binary()
        packed = to_utf8_bytes(
            pc.replace_with_mask(
                packed_candidates, is_miss, pa.array(merged, pa.binary())
            )
        )
        return Ragged(packed.values.view(np.int32), packed.offsets // 4)

    def _merge(self, piece: bytes) -> bytes:
        """Merge adjacent parts, lowest rank and then leftmost first, and return packed int32 ids.

        Parts form a doubly linked list indexed by start offset. A heap entry is stale once either
        of its parts has been merged with another.
        """
        size, get_rank = len(piece), self._ranks.get
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        pairs = (
            (get_rank(piece[left : left + 2]), left, left + 2)
            for left in range(size - 1)
        )
        heap = [pair for pair in pairs if pair[0] is not None]
        heapq.heapify(heap)
        while heap:
            _, left, end = heapq.heappop(heap)
            right = next_start[left]
            if not right or next_start[right] != end:
                continue
            next_start[left], next_start[right], prev_start[end] = end, 0, left
            for start, stop in ((prev_start[left], end), (left, next_start[end])):
                if (
                    start >= 0
                    and stop <= size
                    and (rank := get_rank(piece[start:stop])) is not None
                ):
                    heapq.heappush(heap, (rank, start, stop))
        ids = [
            get_rank(piece[start:end])
            for start, end in enumerate(next_start[:size])
            if end
        ]
        packed = np.array(ids, np.int32).tobytes()
        if size <= _MAX_CACHED_PIECE_BYTES:
            self._memo[piece] = packed
        return packed


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each full text. Null and empty texts get an empty list.

    Special tokens are not recognized and are encoded as ordinary text. Rows are processed
    independently, and a pre-token of n bytes takes O(n log n) time.
    """
    get_vocabulary = share(docs.sparkSession, vocabulary)
    encode_udf = blockwise_udf(
        lambda texts: get_vocabulary().encode(texts), "array<int>", fusable=True
    )
    return repartition_if_small(docs).withColumn(
        output_column, encode_udf(col(text_column))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add a binary column with the decoded bytes of each list of token ids.

    A null or empty list decodes to empty bytes. A null or unknown id raises an error.
    """
    get_vocabulary = share(df.sparkSession, vocabulary)
    decode_udf = blockwise_udf(
        lambda token_ids: get_vocabulary().decode(token_ids), "binary", fusable=True
    )
    return df.withColumn(output_column, decode_udf(col(ids_column)))


def _keys(pieces: pa.Array) -> np.ndarray:
    data = to_utf8_bytes(pieces)
    return hash_bytes(data.values, data.offsets[:-1], data.lengths)
