"""Tests for document, line and passage dedup against brute force, on synthetic texts and edits."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from passagemill.llm import line_join
from passagemill.llm.components import connected_components
from passagemill.llm.groups import map_groups, open_tiles, pivot_tiles
from passagemill.llm.line_dedup import dedup_lines
from passagemill.llm.near_dedup import cluster_near_duplicates
from passagemill.llm.substring_dedup import dedup_substrings
from tests.llm.texts import (
    collect_sorted_by_id,
    make_documents_df,
    edit_distance,
    random_text,
    replace_random_words,
    shingle_set,
    reference_connected_components,
    add_typos,
    random_words,
)


@pytest.mark.usefixtures("nothing_fits")
def test_connected_components_handles_long_chains_and_hubs(spark):
    ids = random.Random(0).sample(range(-50, 400), 300)
    edges = [*zip(ids[:40], ids[1:41]), *((ids[50], other) for other in ids[50:200])]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), 50
    ).rows
    expected = reference_connected_components(ids, edges)
    assert dict(actual.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_open_tiles_pair_open_members_with_whole_group_in_small_tiles(spark):
    members = spark.range(200).selectExpr(
        "id", "id % 2 AS group", "id < 50 open", "0.1d weight"
    )
    tiles = defaultdict(list)
    for row in open_tiles(members, col("id")).collect():
        tiles[row.tile].append(row.id)
    pairs = {pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)}
    assert pairs >= {(a, b) for a in range(50) for b in range(a + 2, 200, 2)}
    assert max(map(len, tiles.values())) < 40


@pytest.mark.parametrize("cut", [open_tiles, pivot_tiles])
def test_large_group_tiles_are_distributed_evenly_across_tasks(spark, cut):
    members = spark.range(1024).selectExpr(
        "id", "7 group", "true open", "1 / 64 weight", "'' text"
    )
    tiles = cut(members, col("id")).select("tile", "text")
    mapped = map_groups(
        tiles, ["tile"], "text", lambda batch: batch, "tile bigint, text string"
    )
    per_task = mapped.withColumn("task", spark_partition_id()).groupBy("task")
    counts = [row[1] for row in per_task.agg(count_distinct("tile")).collect()]
    assert len(counts) == 8 and len(set(counts)) == 1


def make_near_duplicates():
    rng = random.Random(0)
    base = random_text("base", 150)
    prefix = random_text("shared", 70)
    edit_chain = [random_text("drift", 200)]
    for _ in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, rng))
    words = [f"w{n}" for n in range(104)]
    at_threshold = [" ".join(words[:size]) for size in (104, 84, 67)]
    variants = [replace_random_words(base, rng.randrange(7), rng) for _ in range(70)]
    templated = [f"{prefix} {random_text(n, 45)}" for n in range(70)]
    short = [None, "", " \n", "", "one two", "ONE\ttwo ", "one", "É", "é"]
    texts = edit_chain + at_threshold + variants + templated + short
    return rng.sample(texts, len(texts)) + [f"{templated[3]} more"]


@pytest.mark.parametrize(
    "settings", [{}, {"node_size": 12, "block_size": 8}], ids=["roomy", "split"]
)
def test_near_duplicate_clusters_match_brute_force(spark, request, settings):
    if settings:
        request.getfixturevalue("nothing_fits")
    texts = make_near_duplicates()
    shingle_sets = [shingle_set(text, 5) for text in texts]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    actual = cluster_near_duplicates(make_documents_df(spark, texts), **settings).drop(
        "text"
    )
    assert collect_sorted_by_id(actual) == [
        (n, len(shingles), roots[n], roots[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("cap", [{}, {"max_edits": 3}], ids=["default", "capped"])
@pytest.mark.parametrize("block_size", [256, 3], ids=["roomy", "split"])
def test_line_dedup_matches_brute_force(spark, request, block_size, cap):
    if block_size < 256:
        request.getfixturevalue("nothing_fits")
    rng = random.Random(0)
    bases = [random_text(n, count) for n, count in enumerate([1, 2, 4, 6, 8, 8, 12])]
    lines = [add_typos(rng.choice(bases), rng.randrange(6), rng) for _ in range(170)]
    templated = (
        f"The same long opening, then {random_text(n % 70, 3)}." for n in range(100)
    )
    lines += [add_typos(line, rng.randrange(9) // 3, rng) for line in templated]
    lines += ["", " \r"] * 5
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]

    def is_near_duplicate(line, other):
        max_edits = min(*cap.values(), len(line) // 10, len(other) // 10)
        return (
            abs(len(line) - len(other)) <= max_edits
            and edit_distance(line, other) <= max_edits
        )

    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        kept_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            is_exact = line in seen
            is_near = not is_exact and any(
                is_near_duplicate(line, other) for other in seen
            )
            kept_lines += [] if is_exact or is_near else [line]
            n_exact = n_exact + is_exact
            n_near = n_near + is_near
            seen |= {line} if line.strip() else set()
        expected.append((doc_id, "\n".join(kept_lines), n_exact, n_near))
    assert (
        collect_sorted_by_id(
            dedup_lines(make_documents_df(spark, texts), block_size=block_size, **cap)
        )
        == expected
    )


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    def open_tiles_spy(*args):
        tiles = open_tiles(*args)
        row_counts.append(tiles.count())
        return tiles

    row_counts, lines = [], [
        f"{random_text('opening', 30)} {random_text(n, 5)} and the end"
        for n in range(1500)
    ]
    lines += [f"{line[:-20]}é{line[-20:]}" for line in lines[::50]]
    monkeypatch.setattr(line_join, "open_tiles", open_tiles_spy)
    deduped = dedup_lines(make_documents_df(spark, lines), max_edits=3, block_size=16)
    assert [
        row.doc_id for row in collect_sorted_by_id(deduped) if not row.text
    ] == list(range(1500, 1530))
    assert sum(row_counts) < len(lines)


def test_duplicate_passages_are_removed_from_later_documents_only(spark):
    passage = random_text("passage", 50)
    words = random_words("long", 200)
    edited = " ".join(
        [*words[:40], "odd", *words[41:80], *words[81:120], "x", "y", *words[120:160]]
    )
    too_short = passage.rpartition(" ")[0]
    dissimilar = " ".join(words[:160:8] + words[160:])
    texts = [
        f"first {passage} middle {' '.join(words)}",
        f"😀 Before.\n{passage.replace('ba', 'BA')}\n After.",
        f"a {edited} z",
        f"b {too_short} y",
        f"{dissimilar} {random_text('own', 60)} {random_text('own', 60)}",
        passage,
    ]
    rows = collect_sorted_by_id(dedup_substrings(make_documents_df(spark, texts)))
    assert [row.text for row in rows] == [
        texts[0],
        "😀 Before.\nAfter.",
        "a z",
        *texts[3:5],
        "",
    ]
    assert rows[1].passages == [(10, 10 + len(passage), 0, 1.0)]
    left = shingle_set(edited, 5)
    right = shingle_set(" ".join(words[:160]), 5)
    assert rows[2].passages == [
        (2, 2 + len(edited), 0, len(left & right) / len(left | right))
    ]


def test_quotes_from_long_text_are_found_across_part_boundaries(spark):
    book = random_words("book", 1500)
    quotes = [" ".join(book[start : start + 60]) for start in range(0, 1440, 37)]
    texts = [
        " ".join(book),
        *(f"a {quote} z" for quote in quotes),
        " ".join(book[100:900]),
    ]
    rows = collect_sorted_by_id(
        dedup_substrings(make_documents_df(spark, texts), part_words=128)
    )
    assert [row.text for row in rows] == [texts[0], *["a z"] * len(quotes), ""]


@pytest.mark.usefixtures("nothing_fits")
def test_finds_exact_duplicates_when_windows_also_match_earlier_fragments(spark):
    rng = random.Random(0)
    words = random_words("stock", 240)
    fragments = [words[start : start + 30] for start in range(0, 240, 15)]
    excerpts = [words[rng.randrange(170) :][: rng.randrange(45, 70)] for _ in range(40)]
    parts = fragments + excerpts + [["la"] * 300, ["la"] * 55]
    texts = [f"head{n} {' '.join(part)} tail{n}" for n, part in enumerate(parts)]

    rows = collect_sorted_by_id(dedup_substrings(make_documents_df(spark, texts)))

    seen_input, seen_output = set(), set()
    for row, text in zip(rows, texts, strict=True):
        shingles = {shingle for shingle in shingle_set(text, 50) if len(shingle) == 50}
        assert not row.passages or shingles & seen_input
        assert not shingles & shingle_set(row.text, 50) & seen_output
        assert row.text.startswith("head") and row.text.endswith(f"tail{row.doc_id}")
        seen_input = seen_input | shingles
        seen_output = seen_output | shingle_set(row.text, 50)
    assert sum(bool(row.passages) for row in rows) > 20 and rows[-1].passages
