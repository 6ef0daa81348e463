"""Cleaning, sentence splitting and chunking of text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from passagemill.defaults import CHUNK_SENTENCES, MIN_SENTENCE_CHARS

# Regex character class contents. Whitespace is Unicode White_Space plus U+001C to U+001F (29 code
# points). Java tests class members one at a time, so a named property is much faster than ranges.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
LINE_BREAKS = r"\v\x1c-\x1e"

# Fast path: the first class cheaply rejects printable ASCII, which makes up most text.
_SPACE = f"[[^!-~]&&[{WHITE_SPACE}]]"
# Matches any whitespace run except a single plain space, which needs no replacement.
_IRREGULAR_SPACE = f"{_SPACE}(?:{_SPACE}++|(?<! ))"
_SENTENCE_BOUNDARY = " (?<=[.!?] )"
_WORD = r"[\p{L}\p{N}]+"
_WHITE_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def has_text(text: Column | str) -> Column:
    """Check that the text is not null, empty or whitespace-only."""
    return or_empty(text).rlike(f"[^{WHITE_SPACE}]")


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(_WHITE_SPACE_CHARACTERS))


def clean_text(text: Column | str) -> Column:
    """Strip the text and collapse each whitespace run to a single space; '' for null."""
    return trim(regexp_replace(or_empty(text), _IRREGULAR_SPACE, " "))


def normalize_question(text: Column | str) -> Column:
    """Lowercase a question and normalize its whitespace."""
    return lower(clean_text(text))


def extract_year(update_date: Column | str) -> Column:
    """Return the unvalidated text before the first '-', or 'unknown' for a null or empty date."""
    year = substring_index(update_date, "-", 1)
    return when(octet_length(update_date) > 0, year).otherwise("unknown")


def split_sentences(text: Column | str) -> Column:
    """Split cleaned text at each space after '.', '!' or '?'. Blank text gives an empty array."""
    return array_remove(split(clean_text(text), _SENTENCE_BOUNDARY), "")


def is_long_sentence(
    sentence: Column | str, min_chars: int = MIN_SENTENCE_CHARS
) -> Column:
    """Check whether a sentence meets the minimum length for indexing, in code points."""
    return length(sentence) >= min_chars


def drop_short_sentences(
    sentences: Column | str, min_chars: int = MIN_SENTENCE_CHARS
) -> Column:
    """Drop sentences shorter than ``min_chars`` code points, preserving order."""
    return F.filter(sentences, lambda sentence: is_long_sentence(sentence, min_chars))


def group_sentences(
    sentences: Column | str, size: Column | int = CHUNK_SENTENCES
) -> Column:
    """Split sentences into consecutive non-overlapping groups; the last may be under ``size``."""
    starts = sequence(lit(1), F.size(sentences), lit(size))
    groups = transform(starts, lambda start: F.slice(sentences, start, size))
    return when(F.size(sentences) > 0, groups).otherwise(array())


def extract_words(text: Column | str) -> Column:
    """Tokenize the lowercased text into runs of Unicode letters and numbers."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words from ``extract_words``."""
    return array_distinct(extract_words(text))


def has_word(text: Column | str) -> Column:
    """Check whether the text contains a letter or a number."""
    return or_empty(text).rlike(_WORD)
