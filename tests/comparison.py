"""Helpers for comparing Spark results with DuckDB results and hard-coded expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reeltrail.plans.catalog import expand_sql_fragments
from reeltrail.sources.tables import SCHEMAS


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Expand the library's SQL fragments and run the query in DuckDB against a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(expand_sql_fragments(sql)).to_arrow_table()


def to_row_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, with naive UTC timestamps regardless of the system time zone."""
    table = _normalise_types(table)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual_rows = sorted(to_row_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows."""
    actual = _normalise_types(actual)
    expected = _normalise_types(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows_equal(actual, to_row_tuples(expected))


def _normalise_types(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _row_sort_key(row: tuple) -> list[tuple]:
    """Return a nulls-first sort key, rounding floats so that nearly equal values tie."""
    return [
        (
            value is not None,
            float(f"{value:.6e}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _close(mine, theirs) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return mine == theirs
