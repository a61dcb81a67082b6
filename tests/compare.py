"""Order-insensitive comparison of Spark results with expected rows or DuckDB queries."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from timepoint.schemas import INPUT_TABLES


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting nested values to tuples as well."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(table.to_pylist())


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable) -> None:
    """Assert that both sides have the same rows, including duplicates, with a float tolerance of 1e-9."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else _sort_rows(expected)
    )
    diffs = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _is_close(a, b)
    ]
    assert (
        not diffs
    ), f"{len(diffs)} of {len(actual_rows)} and {len(expected_rows)} rows differ: {diffs[:2]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: DataFrame, conn: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that columns and rows match a SQL query. An empty result fails, since it would verify no values."""
    result = conn.execute(sql)
    assert actual.columns == [column[0] for column in result.description]
    expected = result.fetchall()
    assert expected, "the statement gives no rows"
    assert_rows_equal(actual, expected)


def create_duckdb_connection(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def _sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value):
    """Build a sort key that compares non-float fields first, so floating-point noise cannot change the order."""
    if isinstance(value, tuple):
        exact_keys = [
            (1, 0.0) if isinstance(field, float) else _sort_key(field)
            for field in value
        ]
        return (
            1,
            exact_keys,
            [f"{field:.6g}" for field in value if isinstance(field, float)],
        )
    return (2,) if value is None else (1, value)


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
