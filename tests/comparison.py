"""Compare Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(
    actual_df: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    sql: str,
    ordered: bool = False,
):
    """Assert that the DataFrame has the same column names, types and rows as the SQL query result."""
    expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert actual_df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    assert_same_rows(actual_df.collect(), connection.execute(sql).fetchall(), ordered)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
):
    """Assert that the rows match, including duplicates, within floating-point tolerance."""
    actual, expected = (
        [tuple(map(_normalize_value, row)) for row in rows]
        for rows in (actual, expected)
    )
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _normalize_value(value):
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other
