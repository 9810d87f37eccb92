"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

EXPORT_TABLES = (
    "raw_billing",
    "processed_partitions",
    "billing_files",
    "billing_lines",
    "erasure_requests",
)

# Columns that are rounded after aggregation, where ties may round in either direction.
ROUNDING_STEPS = {"total_credit_usage": 0.01, "avg_credit_usage": 0.0001}


def rows_of(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def connect(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for table in EXPORT_TABLES:
        path = Path(export_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def run_sql(export_dir: str, sql: str) -> list[tuple]:
    return connect(export_dir).sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, export_dir: str, sql: str) -> None:
    expected = connect(export_dir).sql(sql)
    assert df.columns == expected.columns
    tolerances = ROUNDING_STEPS if "position" in df.columns else {}
    assert_rows(df, expected.fetchall(), tolerances)


def assert_rows(
    df: DataFrame,
    expected: Iterable[Sequence],
    tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    double_flags = [dtype == "double" for _, dtype in df.dtypes]
    abs_tolerances = [1e-6 + (tolerances or {}).get(name, 0) for name in df.columns]

    def sort_key(row: Sequence) -> tuple:
        non_doubles = [
            repr(value) for value, is_double in zip(row, double_flags) if not is_double
        ]
        doubles = [
            (2, 0) if value is None else (1, 0) if math.isnan(value) else (0, value)
            for value, is_double in zip(row, double_flags)
            if is_double
        ]
        return non_doubles, doubles

    def values_match(a, b, is_double: bool, tolerance: float) -> bool:
        if not is_double or a is None or b is None:
            return a == b
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)

    actual_rows = sorted(rows_of(df), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(values_match, actual_row, expected_row, double_flags, abs_tolerances)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)
