"""Helpers for collecting results and comparing them regardless of row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from staylytics.queries.catalog import load_equivalent_sql
from staylytics.sources.schemas import TABLES


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict by unique key. Single-column keys are scalars, and composite keys are tuples."""
    rows = records(df)
    by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    rows = records(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order: floats within a 1e-9 tolerance, everything else by exact value and type."""
    assert len(actual) == len(expected)

    def sort_rows(rows: list[dict]) -> list[dict]:
        def sort_key(row: dict) -> list:
            return [
                (
                    value is not None,
                    round(value, 5) if isinstance(value, float) else value,
                )
                for value in row.values()
            ]

        return sorted(rows, key=sort_key)

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert list(left) == list(right)
        assert all(
            map(_values_equal, left.values(), right.values())
        ), f"\n{left}\n{right}"


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_sql_file(data_dir: str, name: str) -> list[dict]:
    """Run one of the library's SQL files in DuckDB and return the rows."""
    return run_sql(data_dir, load_equivalent_sql(name))
