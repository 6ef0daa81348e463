"""Correctness and cost tests for finding keys shared across documents. All texts are synthetic."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from passagemill.llm import compact_windows, stored
from passagemill.llm.compact_windows import find_shared_passages
from passagemill.llm.shared_keys import _assign_key_buckets, shared_keys
from passagemill.llm.substring_dedup import dedup_substrings
from tests.llm.texts import collect_sorted_by_id, make_documents_df, random_text


def test_passage_dedup_does_not_checkpoint_a_row_per_shared_word(spark, monkeypatch):
    def spy_materialize(df, materialize=stored.materialize):
        df = materialize(df)
        row_counts.append(df.count())
        return df

    row_counts = []
    lines = [random_text(n, 45) for n in range(400)]
    texts = [
        " ".join(f"{line} own{copy}" for line in lines[start + 10 * copy :: 40])
        for copy in range(4)
        for start in range(10)
    ]
    texts += [
        f"{line} {random_text(f'{n} {copy}', 6)}"
        for copy in "ab"
        for n, line in enumerate(lines)
    ]
    monkeypatch.setattr(stored, "materialize", spy_materialize)

    assert [
        row.text
        for row in collect_sorted_by_id(
            dedup_substrings(make_documents_df(spark, texts))
        )
    ] == texts
    assert max(row_counts) < 10 * len(lines)


def test_shared_keys_match_group_by_for_hot_and_cold_keys(spark):
    def extract_keys(batches):
        return (
            {name: np.asarray(batch[name]) for name in batch.schema.names}
            for batch in batches
        )

    # Key 0 is hot in the first partition only, and key -1 is hot within a single document.
    df = spark.range(0, 3000, numPartitions=3).selectExpr(
        "if(id < 2500, id div 5 - 100, 999) doc_id",
        "int(id % 2 * (id div 2500)) origin",
        "if(id < 800 or id % 400 = 0 and id < 2500, 0, if(id < 2500, id % 1100, -1)) key",
        "id % 5 != 1 fresh",
        "int(id) place",
    )
    rows_by_key = defaultdict(list)
    for row in df.collect():
        rows_by_key[row.key].append(row)
    expected = [
        (
            row.place,
            row.doc_id,
            row.origin,
            group[0].doc_id,
            sum(member.fresh for member in group),
        )
        for group in rows_by_key.values()
        if group[0].doc_id < group[-1].doc_id
        for row in group
    ]
    with shared_keys(
        df, extract_keys, 3000, ["place", "doc_id", "origin", "source_id", "n"]
    ) as shared:
        assert sorted(shared.rows().collect()) == sorted(expected)


def test_hot_key_does_not_skew_buckets():
    ids = np.arange(100_000)
    columns = {
        "doc_id": ids,
        "origin": np.zeros(len(ids), np.int32),
        "key": ids * (ids % 2),
    }
    buckets, _ = _assign_key_buckets(columns, 50)
    assert np.bincount(buckets.astype(int)).max() < 1.2 * len(ids) / 50


@pytest.mark.parametrize("n_values", [3, 40, 5000])
def test_match_enumeration_and_run_hashing_find_same_passages(n_values, monkeypatch):
    rng = np.random.default_rng(0)
    source = rng.integers(1, n_values, 300, np.uint64)
    variants = [
        np.insert(source, rng.integers(300, size=size), 0)[size:] for size in range(12)
    ]
    results = []
    for max_matches in (0, len(source)):
        monkeypatch.setattr(compact_windows, "_MATCHES_PER_TOKEN", max_matches)
        results.append(
            [
                find_shared_passages(variant[:120], source, 46, 0.8)
                for variant in variants
            ]
        )
    assert results[0] == results[1] and any(results[0])
