"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from placefeed.plain_sql import with_shared_ctes


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples of Python values, with timestamps in UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return _normalize_and_sort(zip(*columns))


def run_statement(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on a data directory and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.execute(statement)
        return [column[0] for column in result.description], _normalize_and_sort(
            result.fetchall()
        )


def select(data_dir: str, query: str) -> list[tuple]:
    """Return the sorted rows of a DuckDB SELECT that may reference the shared CTEs."""
    return run_statement(data_dir, with_shared_ctes(query))[1]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame has exactly these rows in any order, comparing floats to nine digits."""
    actual = collect_sorted_rows(df)
    expected = _normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_statement(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame's column names and rows match the result of a DuckDB statement."""
    columns, expected = run_statement(data_dir, statement)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(df, expected)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return _normalize_value(tuple(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def _normalize_and_sort(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _sort_key(value: Any) -> tuple:
    if value is None:
        return ()
    return (tuple(map(_sort_key, value)) if isinstance(value, tuple) else value,)


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
