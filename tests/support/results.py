"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starmart.definitions import sql_definition
from starmart.sources.schemas import RAW_TABLES


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the raw tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = all(
            _is_close(left, right)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the result of the named SQL definition."""
    columns, expected = run_sql(data_dir, sql_definition(name))
    assert df.columns == columns, f"got {df.columns}, expected {columns}"
    actual = zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    try:
        assert_same_rows(actual, expected)
    except AssertionError as error:
        error.add_note(f"{name} on {data_dir}")
        raise


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
        return [isinstance(value, float) for value in row], exact_values, rounded_floats

    return sorted((tuple(row) for row in rows), key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
