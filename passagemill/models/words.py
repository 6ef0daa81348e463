"""Word tokenization and hashing for bag-of-words models."""

import hashlib
import re
from collections.abc import Sequence

import numpy as np

_WORD = re.compile(r"[^\W_]+")
_HASH_BYTES = 4
_TOKEN_CACHE_SIZE = 1 << 19
_MAX_CACHED_TOKEN_LENGTH = 48


def words(text: str) -> list[str]:
    """Lowercase the text and split it into maximal runs of Unicode letters and numbers."""
    return _WORD.findall(text.lower())


class WordHasher(dict):
    """Hashes each word to the first eight hex digits of its MD5.

    Texts are split on whitespace and the packed hashes of recent tokens are cached, so most words
    cost one dictionary lookup.
    """

    def of_texts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every word as parallel arrays, in input order."""
        packed = [b"".join(map(self.__getitem__, text.split())) for text in texts]
        text_idx = np.repeat(
            np.arange(len(texts)), [len(buf) // _HASH_BYTES for buf in packed]
        )
        return text_idx, np.frombuffer(b"".join(packed), ">u4").astype(np.int64)

    def __missing__(self, token: str) -> bytes:
        digests = (
            hashlib.md5(word.encode(), usedforsecurity=False) for word in words(token)
        )
        packed = b"".join(digest.digest()[:_HASH_BYTES] for digest in digests)
        if len(self) >= _TOKEN_CACHE_SIZE:
            self.clear()
        if len(token) <= _MAX_CACHED_TOKEN_LENGTH:
            self[token] = packed
        return packed
