"""Helpers for comparing Spark results with DuckDB queries over the same snapshot folder."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "array<bigint>": "BIGINT[]"}


def run_sql(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run ``sql`` in DuckDB, registering the tables it references in ``folder`` as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(sql)


def collect_rows(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect all or the named columns without sorting. Timestamps are UTC in any local zone."""
    table = df.toArrow()
    columns = [
        column.to_pylist()
        for column in (table.select(column_names) if column_names else table).columns
    ]
    return [tuple(map(_to_utc, row)) for row in zip(*columns, strict=True)]


def collect_sorted_rows(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect all or the named columns in a deterministic row order for comparison."""
    return _normalise_rows(
        collect_rows(df.select(*column_names) if column_names else df)
    )


def collect_sql_rows(folder: str, sql: str) -> list[tuple]:
    """Collect the result of ``run_sql`` in the same format as ``collect_sorted_rows``."""
    return _normalise_rows(run_sql(folder, sql).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert multiset equality, with a floating-point tolerance and NaN equal to NaN."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    assert_same_rows(collect_sorted_rows(df), list(expected))


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` matches the SQL result in column names, column order, types and rows."""
    expected = run_sql(folder, sql)
    assert df.columns == expected.columns
    types = [_SQL_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes]
    assert types == [str(dtype) for dtype in expected.types]
    assert_same_rows(collect_sorted_rows(df), _normalise_rows(expected.fetchall()))


def _normalise_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted((tuple(map(_to_utc, row)) for row in rows), key=_sort_key)


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)],
        repr(row),
    )
