"""Helpers for comparing a DataFrame with a DuckDB result or another DataFrame, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.queries.crosscheck import with_shared_views


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, with timestamps converted to timezone-naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(
    actual: DataFrame | list[tuple],
    expected: DataFrame | list[tuple],
    margin: float = 1e-9,
) -> None:
    """Assert that rows match in any order. NaN equals NaN, and floats may differ by rounding error or `margin`."""
    actual_rows, expected_rows = (
        _sort_rows(rows_of(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows where {len(expected_rows)} were expected"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(a, b, margin)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, margin: float = 1e-9
) -> None:
    """Assert that the result's schema and rows match the output of `sql` run in DuckDB on the same tables."""
    actual = result.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(rows_of(actual), rows_of(expected), margin)


def read_shared_view(data_dir: str, view: str) -> pd.DataFrame:
    """Load a shared DuckDB view, such as `valid_trips`, into pandas for a brute-force check."""
    return connect(data_dir).sql(with_shared_views(f"SELECT * FROM {view}")).df()


def to_pandas(result: DataFrame) -> pd.DataFrame:
    """Convert the result to pandas, with timestamps as timezone-naive UTC."""
    return pd.DataFrame(rows_of(result), columns=result.columns)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _values_match(a: object, b: object, margin: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-9, abs_tol=margin
        )
    return a == b


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort by non-float columns first so that floating-point error cannot misalign the rows being compared."""
    is_float_column = [
        any(isinstance(value, float) for value in column)
        for column in zip(*rows, strict=True)
    ]
    column_order = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)

    def sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, float(f"{value:.7g}") if isinstance(value, float) else value)

    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )
