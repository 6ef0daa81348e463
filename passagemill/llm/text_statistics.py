"""Surface-level text statistics that are independent of language and topic."""

import string

import numpy as np
import pyarrow as pa

from passagemill.llm.arrays import (
    Ragged,
    run_starts,
    shingle_hashes,
    to_utf8_bytes,
    word_bounds,
    word_hashes,
)

# Characters are classified by their leading UTF-8 byte. Continuation bytes are not counted.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "stops_and_commas": b".,",
    "symbols": string.punctuation.encode().translate(None, b".,"),
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3

STATISTICS = (
    "word_count",
    "word_length",
    *_BYTE_KINDS,
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` over each full text, with zeros for null or empty texts.

    Counts and lengths are log-transformed and ratios are square-root-transformed, which spreads
    out the common small values.
    """
    text_bytes = to_utf8_bytes(texts)
    words = word_hashes(texts)
    byte_counts = np.stack(
        [np.bincount(text_bytes.row(row), minlength=256) for row in range(len(texts))]
    )
    n_chars = np.maximum(text_bytes.lengths - byte_counts[:, 0x80:0xC0].sum(axis=1), 1)
    starts, ends = word_bounds(text_bytes)
    word_lengths = ends - starts.values
    n_words = np.maximum(words.lengths, 1)
    is_doubled = ~(run_starts(words.values) | run_starts(words.owners))

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return Ragged(values, words.offsets).sums() / n_words

    def duplicate_ratio(hashes: Ragged) -> np.ndarray:
        return (hashes.lengths - hashes.distinct().lengths) / n_words

    ratios = [
        *(
            byte_counts[:, list(byte_class)].sum(axis=1) / n_chars
            for byte_class in _BYTE_KINDS.values()
        ),
        mean_per_word(word_lengths <= _SHORT_WORD_BYTES),
        mean_per_word(is_doubled),
        duplicate_ratio(words),
        duplicate_ratio(shingle_hashes(words, _PHRASE_WORDS)),
    ]
    return np.column_stack(
        [
            np.log1p(words.lengths),
            np.log1p(mean_per_word(word_lengths)),
            *np.sqrt(ratios),
        ]
    )
