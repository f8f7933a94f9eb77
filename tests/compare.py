"""Helpers for comparing job output with DuckDB results or literal rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripstrata.schemas import DATASETS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATASETS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, using naive UTC timestamps so the local time zone has no effect."""
    table = _to_normalized_table(result)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual_rows, expected_rows = (
        sorted(rows, key=_row_sort_key) for rows in (collect_rows(result), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    actual = _to_normalized_table(result)
    expected = _to_normalized_table(run_sql(sql, data_dir))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {actual.schema}, expected {expected.schema}"
    assert_rows_equal(actual, collect_rows(expected))


def _to_normalized_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not reorder rows."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
