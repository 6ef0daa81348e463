"""Tests for KeyedTable upserts, deletes and interrupted writes."""

import re

import pytest

from passagemill.sources import keyed_table
from passagemill.sources.keyed_table import KeyedTable
from tests.comparison import collect_sorted_rows

SCHEMA = "key int, value string, part int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["part"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def test_nonexistent_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().columns == ["key", "value", "part"]
    assert table.read().count() == table.count() == 0


def test_rows_can_be_upserted_across_partitions_deleted_and_reinserted(table, rows):
    table.overwrite(rows((1, "a", 0), (2, "b", 0), (3, "c", None)))
    table.merge(
        rows((1, None, 1), (4, "d", 0)), deleted=rows((2, None, None), (3, None, None))
    )
    table.append(rows((2, "again", 1)))
    assert collect_sorted_rows(table.read()) == [
        (1, None, 1),
        (2, "again", 1),
        (4, "d", 0),
    ]
    assert collect_sorted_rows(table.read().where("part = 0")) == [(4, "d", 0)]
    assert table.count() == 3


def test_reads_use_snapshot_isolation(table, rows):
    table.overwrite(rows((1, "old", 0)))
    snapshot_df = table.read()
    table.overwrite(rows())
    assert collect_sorted_rows(snapshot_df) == [(1, "old", 0)]
    assert collect_sorted_rows(table.read()) == []


def test_uncommitted_write_is_not_visible(table, rows, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    table.overwrite(rows((1, "old", 0)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(keyed_table.files, "write_small_text", fail_commit)
        table.merge(rows((1, "lost", 0)))
    table.append(rows((2, "new", 0)))
    assert collect_sorted_rows(table.read()) == [(1, "old", 0), (2, "new", 0)]
    assert table.unused_folders() == [f"{table.path}/version=2"]


def test_accumulated_changes_are_compacted_into_one_snapshot(table, rows, monkeypatch):
    monkeypatch.setattr(
        keyed_table, "_FOLDER_ROWS", keyed_table._MIN_ROWS_TO_COMPACT // 3
    )
    table.overwrite(rows((1, "a", 0), (2, "b", 0)))
    table.merge(rows((1, "x", 0)))
    table.merge(rows((3, "y", 0)), deleted=rows((2, None, None)))
    assert collect_sorted_rows(table.read()) == [(1, "x", 0), (3, "y", 0)]
    assert all("version=4" in path for path in table.read().inputFiles())
    assert len(table.unused_folders()) == 3


@pytest.mark.usefixtures("nothing_fits")
def test_read_after_large_merge_shuffles_only_changed_rows(spark, table, rows):
    table.overwrite(
        spark.range(5000).selectExpr("id as key", "'old' as value", "0 as part")
    )
    table.merge(rows((1, "new", 1), (9000, "new", 0)), deleted=rows((2, None, None)))
    current_df = table.read()
    expected = {key: "old" for key in range(5000) if key != 2} | {1: "new", 9000: "new"}
    assert sorted(row[:2] for row in current_df.collect()) == sorted(expected.items())
    plan = spark._jvm.PythonSQLUtils.explainString(
        current_df._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
    assert 0 < max(map(float, shuffle_row_counts)) <= 5


def test_latest_commit_is_found_without_scanning_commit_log(
    table, rows, tmp_path, monkeypatch
):
    table.overwrite(rows((1, "a", 0)))
    [first_commit] = (tmp_path / "_commits").glob("0*.json")
    for commit_number in range(2, 3001):
        first_commit.with_name(f"{commit_number:010d}.json").write_text(
            first_commit.read_text()
        )
    exists_calls = []
    original_exists = keyed_table.files.exists
    monkeypatch.setattr(
        keyed_table.files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(keyed_table.files, "list_names")
    assert collect_sorted_rows(table.read()) == [(1, "a", 0)] and len(exists_calls) < 30
    assert table.last_commit() == 3000
