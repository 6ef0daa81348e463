"""Tests for joining materialized ids to wide rows when the id table is too large to broadcast."""

import pytest

from passagemill.llm.stored import Stored

pytestmark = pytest.mark.usefixtures("nothing_fits")


@pytest.fixture
def texts(spark):
    return spark.range(5000).selectExpr("nullif(id, 1) AS doc_id", "string(id) AS text")


def make_stored_range(spark, step):
    return Stored(spark.range(0, 5000, step).selectExpr("id AS doc_id", "-id AS value"))


def test_fetch_filters_most_unmatched_rows_before_shuffle(spark, texts):
    stored_ids = make_stored_range(spark, 10)
    assert stored_ids.thin_out(texts, "doc_id").count() < 600
    fetched = sorted(stored_ids.fetch(texts, "doc_id").collect())
    assert fetched == [(n, -n, str(n)) for n in range(0, 5000, 10)]


@pytest.mark.parametrize("step", [1, 10], ids=["all match", "few match"])
def test_left_join_keeps_each_row_exactly_once(spark, texts, step):
    rows = make_stored_range(spark, step).add_to(texts, "doc_id", "result").collect()
    actual = sorted((int(row.text), row.result) for row in rows)
    assert actual == [
        (n, (-n,) if n % step == 0 and n != 1 else None) for n in range(5000)
    ]
