"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import io
import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame


def parametrize_queries(sql_by_query: Mapping[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over each ``query`` and its reference ``sql``."""
    return pytest.mark.parametrize(
        ("query", "sql"),
        sql_by_query.items(),
        ids=[query.__name__ for query in sql_by_query],
    )


def run_reference_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_reference_sql(sql, data_dir)
    assert actual.columns == columns, (actual.columns, columns)
    assert_rows_equal(actual, rows)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual_rows, expected_rows = (
        sorted(
            map(_plain, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatch = next(
        (
            (left, right)
            for left, right in zip(actual_rows, expected_rows)
            if not _same(left, right)
        ),
        None,
    )
    assert mismatch is None, f"found {mismatch[0]}, expected {mismatch[1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def collect_column(df: DataFrame, expression: Any) -> list:
    return [row[0] for row in df.select(expression).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def _plain(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [f"{value + 0.0:.5g}" for value in row if isinstance(value, float)]
    )


def _same(left: Any, right: Any) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_same, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
