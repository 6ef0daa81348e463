"""Helpers to collect DataFrames and compare them with DuckDB results, ignoring row order."""

import math
from datetime import datetime
from functools import lru_cache
from pathlib import Path

import duckdb
import pyarrow as pa


@lru_cache(maxsize=None)
def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(
                f"create view {path.stem} as from read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame matches the SQL result, ignoring columns the SQL omits."""
    expected = run_sql(sql, tables_dir)
    assert_same_rows(df.select(*expected.column_names).toArrow(), expected)


def column(df, name: str) -> list:
    return df.select(name).toArrow().column(0).to_pylist()


def collect_sorted_rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)


def evaluate_column_function(
    spark, function, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.num_rows == expected.num_rows
    sorted_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(*sorted_rows, strict=True):
        for name, value in expected_row.items():
            if isinstance(value, float) and row[name] is not None:
                assert math.isclose(row[name], value, abs_tol=1e-9), (
                    name,
                    row,
                    expected_row,
                )
            else:
                assert row[name] == value or repr(row[name]) == repr(value), (
                    name,
                    row,
                    expected_row,
                )


def _sort_key(row: dict) -> tuple[str, list[float]]:
    """Sort by non-float values first so that rounding differences cannot change the order."""
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row.values()
        if not isinstance(value, float)
    ]
    return repr(exact_values), [
        value for value in row.values() if isinstance(value, float)
    ]
