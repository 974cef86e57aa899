"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return all rows, sorted in an order that is insensitive to floating-point rounding error."""

    def sort_key(row: tuple) -> list:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return [
            repr(non_floats),
            *(f"{value + 0.0:.8e}" for value in row if isinstance(value, float)),
        ]

    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str | Path, sql: str
) -> None:
    """Assert that `result` has the query's column names and types in order, and its rows in any order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
