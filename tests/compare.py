"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallydesk.plans.definitions import load_sql_definition
from tallydesk.sources.schemas import SCHEMAS

SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def sql_rows(data_dir: str, name: str) -> list[tuple]:
    """Run the SQL definition ``name`` in DuckDB against ``data_dir`` and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_sql_definition(name)).fetchall()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order, with timestamps as naive UTC regardless of the system time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns, strict=True)]


def _sort_key(row: tuple) -> tuple:
    exact_key = [repr(value) for value in row if not isinstance(value, float)]
    return exact_key, [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = [tuple(map(_normalize_value, row)) for row in expected]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    pairs = zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    )
    for got, want in pairs:
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as ``sql`` run against ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_schema = list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert [
            (name, SQL_TYPES[dtype]) for name, dtype in df.dtypes
        ] == expected_schema
        assert_same_rows(df, expected.fetchall())
