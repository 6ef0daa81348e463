"""Tests that the edit distance threshold scales with line length. All data is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from passagemill.llm.edit_distance import is_within_edit_distance
from passagemill.llm.line_dedup import dedup_lines
from passagemill.llm.segment_scan import near_earlier
from tests.llm.texts import (
    collect_sorted_by_id,
    make_documents_df,
    random_text,
    replace_random_words,
    add_typos,
)


def test_long_lines_match_up_to_one_edit_per_ten_characters(spark):
    lines = [random_text(n, 200)[:640] for n in range(5)]
    earlier = [*lines[:4], "#" * 64 + lines[4]]
    later = [
        replace_random_words(lines[0], 2, random.Random(0)),
        "".join("#" if pos % 10 == 0 else char for pos, char in enumerate(lines[1])),
        "#" * 64 + lines[2],
        "#" * 65 + lines[3],
        lines[4],
    ]
    rows = collect_sorted_by_id(
        dedup_lines(make_documents_df(spark, ["\n".join(earlier), "\n".join(later)]))
    )
    assert rows == [(0, "\n".join(earlier), 0, 0), (1, later[3], 0, 4)]


@pytest.mark.parametrize("chars_per_edit", [2, 5, 10])
@pytest.mark.parametrize("n_words", [1, 3, 8, 20, 60])
def test_segment_scan_matches_brute_force(n_words, chars_per_edit):
    rng = random.Random(0)
    bases = [
        f"{random_text(n % 3, n_words)} {random_text(n, n_words // 5)}"
        for n in range(12)
    ]
    lines = [
        add_typos(base, rng.randrange(2 + len(base) // chars_per_edit), rng)
        for base in rng.choices(bases, k=90)
    ]
    needs_check = np.array([rng.random() < 0.8 for _ in lines])

    def is_near_duplicate(line, other):
        max_edits = min(len(line), len(other)) // chars_per_edit
        return len(line) >= chars_per_edit and is_within_edit_distance(
            line, other, max_edits
        )

    expected = [
        row
        for row, line in enumerate(lines)
        if needs_check[row]
        and any(is_near_duplicate(line, other) for other in lines[:row])
    ]
    assert (
        near_earlier(pa.array(lines), needs_check, chars_per_edit).tolist() == expected
    )
