"""Helpers for comparing Spark results with Python rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stopclock.plans import sql


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement in DuckDB over a directory of Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_records(name: str, data_dir: str) -> list[dict]:
    """Run the named library SQL statement and return its rows as dictionaries."""
    columns, rows = run_sql(sql.load_statement(name), data_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, counting duplicates and ignoring order. Floats are compared with a tolerance."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_records(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the DataFrame matches the expected records, comparing only the DataFrame's columns."""
    assert_rows_equal(
        df, ([record[name] for name in df.columns] for record in expected)
    )


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL statement's result."""
    columns, rows = run_sql(statement, data_dir)
    assert df.columns == columns, f"found {df.columns}, expected {columns}"
    assert_rows_equal(df, rows)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    return sorted(map(_normalize_value, rows), key=sort_key)


def _values_equal(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_equal, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
