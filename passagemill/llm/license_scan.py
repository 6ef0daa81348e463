"""Fuzzy detection of short license notices in text, tolerant of typos and OCR errors."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from passagemill.llm.arrays import NUM_CODE_POINTS, blockwise_udf, to_strings
from passagemill.llm.corpus import temp_column_name
from passagemill.llm.seeds import SPACE, NormalizedTexts, CandidateRegion, SeedMatcher
from passagemill.plans.sizing import share, repartition_if_small


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# Names of the most common licenses.
LICENSE_NAMES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("cc-by", "cc by", 0),
    Notice("mit", "mit license", 1),
)
# Additional license names and the opening words of well-known license texts.
OTHER_NOTICES = (
    Notice("agpl", "gnu affero general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)

_NOTICE_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "word": pa.int64(),
    "label": pa.string(),
    "phrase": pa.string(),
    "edits": pa.int32(),
}
_SCAN_ARROW_TYPE = pa.struct(
    {"n_words": pa.int64(), "notices": pa.list_(pa.struct(_NOTICE_FIELDS))}
)
_SCAN_SPARK_TYPE = (
    "struct<n_words:bigint,"
    "notices:array<struct<start:int,end:int,word:bigint,label:string,phrase:string,edits:int>>>"
)


def scan_licenses(
    docs: DataFrame,
    text_column: str = "text",
    notices: Sequence[Notice] = LICENSE_NAMES + OTHER_NOTICES,
) -> DataFrame:
    """Scan each full text and add ``n_words`` and the matched ``notices``, ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A notice
    matches a sequence of whole words within ``max_edits`` of its phrase. Each match has ``start``
    and ``end`` character offsets, the zero-based index of its first ``word``, and the ``label``,
    ``phrase`` and number of ``edits``. Exact matches are always reported. Fuzzy matches are
    reported unless they overlap a better match of the same notice.

    Rows are processed independently. Null and empty texts have no words and no notices.
    """
    get_scanner = share(docs.sparkSession, _LicenseScanner(notices))
    scan_column = temp_column_name()
    scan_udf = blockwise_udf(lambda texts: get_scanner().scan(texts), _SCAN_SPARK_TYPE)
    scanned = repartition_if_small(docs).withColumn(
        scan_column, scan_udf(col(text_column))
    )
    return scanned.withColumns(
        {name: col(scan_column)[name] for name in _SCAN_ARROW_TYPE.names}
    ).drop(scan_column)


class _LicenseScanner:
    """Finds candidates by exact seed matching and verifies them with fuzzy regular expressions."""

    def __init__(self, notices: Sequence[Notice]):
        self._folding = np.arange(NUM_CODE_POINTS, dtype=np.uint32)
        for code_point, character in enumerate(map(chr, range(128))):
            self._folding[code_point] = (
                ord(character.lower()) if character.isalnum() else SPACE
            )
        normalized = NormalizedTexts(
            [notice.phrase for notice in notices], self._folding
        )
        self._notices = notices
        self._phrases = [normalized.row(row) for row in range(len(notices))]
        self._seeds = SeedMatcher(
            self._phrases, [notice.max_edits for notice in notices]
        )
        self._verifiers = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for phrase, notice in zip(self._phrases, notices, strict=True)
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        normalized = NormalizedTexts(to_strings(texts), self._folding)
        word_ends = np.flatnonzero(normalized.codes == SPACE)
        word_starts = np.concatenate([[0], word_ends + 1])
        word_offsets = np.searchsorted(word_ends, normalized.offsets)
        matches = {
            (*match, region.pattern, region.row)
            for hits in self._seeds.hits(normalized)
            for region in self._seeds.regions(normalized, *hits)
            for match in self._verify(normalized, region, word_starts, word_ends)
        }
        results = [[] for _ in range(len(texts))]
        matched_words = set()
        for edits, first_word, last_word, notice_index, row in sorted(matches):
            words = {(notice_index, word) for word in range(first_word, last_word + 1)}
            if edits == 0 or matched_words.isdisjoint(words):
                matched_words |= words
                label, phrase, _ = self._notices[notice_index]
                span = normalized.original_span(
                    row, word_starts[first_word], word_ends[last_word]
                )
                results[row].append(
                    (*span, first_word - word_offsets[row], label, phrase, edits)
                )
        return pa.array(
            list(zip(np.diff(word_offsets), map(sorted, results), strict=True)),
            _SCAN_ARROW_TYPE,
        )

    def _verify(
        self,
        normalized: NormalizedTexts,
        region: CandidateRegion,
        word_starts: np.ndarray,
        word_ends: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(edits, first_word, last_word)`` for each matching word sequence in the region."""
        verifiers = self._verifiers[region.pattern]
        phrase_length = len(self._phrases[region.pattern])
        max_edits = len(verifiers) - 1
        start_bounds = [region.start, region.end - phrase_length + max_edits + 1]
        for first_word in range(*word_starts.searchsorted(start_bounds)):
            start = word_starts[first_word]
            end_bounds = [
                start + phrase_length - max_edits,
                min(start + phrase_length + max_edits, region.end) + 1,
            ]
            for last_word in range(*word_ends.searchsorted(end_bounds)):
                candidate = normalized.text[start : word_ends[last_word]]
                if candidate == self._phrases[region.pattern] or verifiers[
                    -1
                ].fullmatch(candidate):
                    edit_counts = (
                        n
                        for n, verifier in enumerate(verifiers)
                        if verifier.fullmatch(candidate)
                    )
                    yield next(edit_counts), first_word, last_word
