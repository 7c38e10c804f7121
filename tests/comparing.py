"""Helpers for comparing actual and expected rows, ignoring row order and with a floating-point tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from forgelens.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for every input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def collect_sorted_rows(table: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps as timezone-aware datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = list(zip(*(column.to_pylist() for column in table.columns)))
    return sorted(table, key=_row_sort_key)


def collect_records_by_key(table: DataFrame | pa.Table, key_column: str) -> dict:
    """Collect rows as dicts indexed by ``key_column``, which must be unique."""
    records = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    records_by_key = {record[key_column]: record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates. Check column names unless ``expected`` is a list."""
    if not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(expected_rows)


def _row_sort_key(row: tuple) -> list[tuple]:
    comparable = (
        (
            None
            if isinstance(value, float)
            else repr(value) if isinstance(value, list | dict) else value
        )
        for value in row
    )
    return [(value is not None, value) for value in comparable]


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other
