"""Helpers for comparing Spark results with DuckDB results or plain Python rows, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rentfold.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so floating-point error cannot misalign rows."""

    def value_key(value):
        if value is None or value != value:
            return (0 if value is None else 1, 0)
        if isinstance(value, float):
            return (2, float(f"{value:.10g}"))
        return (2, value.timestamp() if isinstance(value, datetime) else value)

    exact_keys = [
        (3, 0) if value is None or isinstance(value, float) else value_key(value)
        for value in row
    ]
    return (exact_keys, [value_key(value) for value in row])


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9) or (a != a and b != b)
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            (
                collect_rows(result)
                if isinstance(result, DataFrame)
                else map(tuple, result)
            ),
            key=_row_sort_key,
        )
        for result in (actual, expected)
    )
    for index, (a, b) in enumerate(zip(actual_rows, expected_rows)):
        rows_match = len(a) == len(b) and all(map(_is_close, a, b))
        assert (
            rows_match
        ), f"row {index} of {len(actual_rows)} is {a}, expected {b} of {len(expected_rows)}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual_table = actual_df.toArrow()
    expected_table = connect_duckdb(data_dir).sql(sql).to_arrow_table()

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    assert get_column_types(actual_table) == get_column_types(expected_table)
    assert_same_rows(collect_rows(actual_table), collect_rows(expected_table))
