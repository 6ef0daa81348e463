"""Tests for the results and memory use of a single line similarity join task, on synthetic data."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from passagemill.llm import line_pairs, segment_scan
from passagemill.llm.edit_distance import pairs_within_edits, is_within_edit_distance
from passagemill.llm.segment_scan import SegmentScan, near_earlier
from tests.llm.texts import edit_distance, random_text, add_typos


def test_full_block_scan_has_bounded_peak_memory():
    char_codes = np.random.default_rng(0).integers(97, 123, (40_000, 400), np.uint8)
    lines = pa.array([row.tobytes().decode() for row in char_codes])
    source = pa.array([f"#{lines[7].as_py()}"]), np.zeros(1, int)
    tracemalloc.start()
    try:
        duplicates = near_earlier(lines, np.ones(len(lines), bool), 10, [source])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert duplicates.tolist() == [7]
    assert peak_bytes < 6 * char_codes.size


@pytest.mark.parametrize("alphabet", ["ab", "abcdé漢😀 "])
def test_batched_comparison_matches_reference_edit_distance(alphabet):
    rng = random.Random(0)
    base_texts = ["".join(rng.choices(alphabet, k=size)) for size in (0, 3, 20, 45)]
    texts = [
        add_typos(base, rng.randrange(7), rng, alphabet) for base in base_texts * 10
    ]
    left_idx, right_idx = np.divmod(np.arange(len(texts) ** 2), len(texts))
    distances = np.array(
        [edit_distance(texts[a], texts[b]) for a, b in zip(left_idx, right_idx)]
    )
    for max_edits in (distances, np.maximum(distances - 1, 0), left_idx % 9):
        assert (
            pairs_within_edits(texts, left_idx, right_idx, max_edits)
            == (distances <= max_edits)
        ).all()


@pytest.mark.parametrize(
    "n_bases, n_lines", [(150, 200), (2, 700)], ids=["few", "many"]
)
def test_bidirectional_probe_finds_near_duplicates_on_both_sides(
    n_bases, n_lines, monkeypatch
):
    def spy_near_earlier(*args):
        reverse_scan_calls.append(args)
        return near_earlier(*args)

    rng, reverse_scan_calls = random.Random(0), []
    base_texts = ["la " * 40, *(random_text(n, 14) for n in range(1, n_bases))]
    lines = [
        add_typos(base, rng.randrange(14), rng, "qé漢😀")
        for base in rng.choices(base_texts, k=n_lines)
    ]
    expected = [
        i
        for i, line in enumerate(lines)
        if any(
            is_within_edit_distance(line, earlier, min(len(line), len(earlier)) // 10)
            for earlier in lines[:i]
        )
    ]
    build_idx = np.sort(rng.sample(range(n_lines), n_lines // 2))
    probe_idx, lines = np.setdiff1d(np.arange(n_lines), build_idx), pa.array(lines)
    monkeypatch.setattr(segment_scan, "near_earlier", spy_near_earlier)

    scan = SegmentScan(lines.take(build_idx), True, 10)
    cross_matches = scan.meet(
        lines.take(probe_idx), np.searchsorted(build_idx, probe_idx), mutual=True
    )
    scan.meet(lines.take(build_idx), np.arange(len(build_idx)) + 1, mutual=False)
    self_join_matches = near_earlier(
        lines.take(probe_idx), np.ones(len(probe_idx), bool), 10
    )

    assert (
        sorted(
            {
                *build_idx[scan.rows.found()],
                *probe_idx[cross_matches],
                *probe_idx[self_join_matches],
            }
        )
        == expected
    )
    assert bool(reverse_scan_calls) == (n_bases == 2)


def test_invalid_utf8_byte_counts_as_one_character():
    line = b"abcdefghijklmnopqrst"
    lines = [line, line + b"\x80\xff", b"\x80\x80\x80" + line]
    texts = pa.array(lines, pa.binary()).view(pa.string())
    assert near_earlier(texts, np.ones(3, bool), 10).tolist() == [1]


def test_repeated_character_lines_match_across_count_dtypes():
    source = pa.array(["=" * 1060, "-" * 1100]), np.zeros(2, int)
    duplicates = near_earlier(
        pa.array(["=" * 1000, "-" * 990]), np.ones(2, bool), 10, [source]
    )
    assert duplicates.tolist() == [0]


def test_unrelated_long_lines_in_same_language_skip_edit_distance_check(monkeypatch):
    def spy_pairs_within_edits(texts, left_idx, right_idx, max_edits):
        comparisons.extend(max_edits)
        return pairs_within_edits(texts, left_idx, right_idx, max_edits)

    comparisons = []
    texts = [random_text(n, 2000)[:8000] for n in range(12)]
    texts.append(add_typos(texts[3], 700, random.Random(0)))
    batch = line_pairs.LineBatch(pa.array(texts), True, 10)
    monkeypatch.setattr(line_pairs, "pairs_within_edits", spy_pairs_within_edits)

    line_pairs.mark_near_duplicates(
        batch, batch, np.array(np.tril_indices(len(texts), -1))
    )

    assert batch.found().tolist() == [12]
    assert len(comparisons) == 1


@pytest.mark.parametrize("length", [10, 39, 200, 1500, 3001])
def test_lines_match_at_max_edits_regardless_of_edit_position(length):
    line = random_text(length, length)[:length]
    max_edits = length // 10
    shift, padding = max_edits // 2, "#" * max_edits
    near_duplicates = [
        padding + line,
        line + padding,
        line[: length // 3] + padding + line[length // 3 :],
        line[shift:] + "漢" * shift,
        "😀" * shift + line[: length - shift],
        "".join("#" if pos % 10 == 9 else char for pos, char in enumerate(line)),
    ]
    for candidate in [*near_duplicates, f"{line}{padding}#"]:
        for pair in ([line, candidate], [candidate, line]):
            actual = near_earlier(pa.array(pair), np.ones(2, bool), 10)
            assert actual.tolist() == ([1] if candidate in near_duplicates else [])


def test_batched_comparison_is_exact_with_over_256_distinct_characters():
    rng = random.Random(0)
    alphabet = "".join(map(chr, range(0x4E00, 0x5200)))
    texts = [alphabet[start : start + 64] for start in range(0, len(alphabet), 64)]
    texts += [add_typos(text, 5, rng, alphabet) for text in texts]
    left_idx, right_idx = np.tril_indices(len(texts))
    distances = np.array(
        [edit_distance(texts[a], texts[b]) for a, b in zip(left_idx, right_idx)]
    )
    for max_edits in (distances, np.maximum(distances - 1, 0)):
        assert (
            pairs_within_edits(texts, left_idx, right_idx, max_edits)
            == (distances <= max_edits)
        ).all()
