"""Helpers for comparing query results with DuckDB reference SQL or with expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickmart.plans.catalog import get_query_sql


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def run_named_sql(name: str, data_dir: str) -> list[dict]:
    """Run the SQL of a named query and return its rows as dicts keyed by column name."""
    columns, rows = run_sql(get_query_sql(name), data_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    columns, expected = run_sql(statement, data_dir)
    assert expected, "the statement gives no rows, so the comparison would show nothing"
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def assert_same_rows(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, counting duplicates.

    Doubles are compared with a small relative tolerance; all other values must be equal.
    """
    actual_rows = sorted(map(tuple, result_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"\n{got}\n!=\n{want}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> list[str]:
    return [f"{value:.6g}" if isinstance(value, float) else str(value) for value in row]


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
