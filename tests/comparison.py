"""Helpers for comparing a Spark result with its reference SQL."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.definitions import get_reference_sql
from tallyhouse.sources.operational import ALL_TABLES

SURROGATE_KEYS = (
    "silver_customer_sk",
    "fact_sales_key",
    "customer_key",
    "product_key",
    "territory_key",
    "sales_person_key",
)

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view on each source table."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(source_dir) / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
    return connection


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples."""
    return sort_rows(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first."""

    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=lambda row: repr(sort_key(row)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, allowing a small tolerance for floats."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    with connect(source_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        columns = list(
            zip(expected.columns, (_SPARK_TYPES.get(t, t) for t in types), strict=True)
        )
        assert result.dtypes == columns
        assert_same_rows(rows_of(result), sort_rows(expected.fetchall()))


def assert_matches_definition(
    query: Callable, spark: SparkSession, source_dir: str
) -> None:
    """Compare a query with its reference SQL, excluding surrogate keys the SQL cannot reproduce."""
    result = query(spark, source_dir)
    sql = get_reference_sql(query)
    if sql is None:
        result = result.drop(*SURROGATE_KEYS)
        sql = get_reference_sql(query, "_without_keys")
    assert_matches_sql(result, sql, source_dir)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-15)
    return got == wanted
