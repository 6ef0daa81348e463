"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from passagemill.llm.arrays import NUM_CODE_POINTS, Ragged, to_code_points, run_starts

# The pre-tokenization regex used to train the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)

# Letters and numbers assigned after Unicode 16. The regex library recognises them but tiktoken
# does not, so they are treated as symbols to produce the same token ids as tiktoken.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4 1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE 1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


class PatternSplitter:
    """Split texts into the non-empty matches of an arbitrary regex."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)

    def __call__(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as a flat binary array, and each text's offset into that array."""
        matches = [
            [match[0] for match in self._pattern.finditer(text) if match[0]]
            for text in texts
        ]
        pre_tokens = pa.array(list(chain.from_iterable(matches)), pa.binary())
        return pre_tokens, np.cumsum([0, *map(len, matches)])


class StandardSplitter:
    """A vectorised equivalent of ``PatternSplitter(SPLIT_PATTERN)``.

    A pre-token is a run of characters of one class, with two exceptions. The last whitespace
    character before a word is split from its run, and prefixed to the word if it is a space.
    Contraction suffixes are kept as single pre-tokens.
    """

    def __init__(self) -> None:
        all_chars = "".join(map(chr, range(NUM_CODE_POINTS)))
        self._classes = np.full(NUM_CODE_POINTS, _OTHER, np.uint8)
        for char_class, pattern in {
            _LETTER: r"\p{L}+",
            _NUMBER: r"\p{N}+",
            _WHITE: r"\s+",
        }.items():
            for match in regex.finditer(pattern, all_chars):
                self._classes[match.start() : match.end()] = char_class
        for bounds in (
            hex_range.split("-") for hex_range in _NEWER_UNICODE_RANGES.split()
        ):
            self._classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = _OTHER

    def __call__(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        code_points, offsets = to_code_points(texts)
        classes = self._classes.take(code_points)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[offsets] = True
        is_start = is_text_boundary | np.append(run_starts(classes), True)
        is_whitespace = classes == _WHITE
        before_words = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        is_start[before_words] = True
        is_start[before_words[code_points[before_words] == ord(" ")] + 1] = False
        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + distance]]
                matches = matches[code_points[matches + distance] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        utf8 = np.frombuffer("".join(texts).encode(), np.uint8)
        split_points = np.flatnonzero(is_start)
        byte_offsets = np.flatnonzero(np.append(utf8 & 0xC0 != 0x80, True))
        return Ragged(utf8, byte_offsets[split_points]).to_binary(), np.searchsorted(
            split_points, offsets
        )
