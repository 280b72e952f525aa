"""Helpers for comparing results as multisets of Python tuples. Timestamps are naive UTC."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.datasets import DATASETS


def _table_to_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return _table_to_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(query: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in DATASETS:
            path = Path(input_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def sql_rows(query: str, input_dir: str) -> list[tuple]:
    return _table_to_rows(run_sql(query, input_dir))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that rounding differences can't change which rows are compared."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _values_match(actual, expected, tolerance: float, margin: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=margin
        )
    return type(actual) is type(expected) and actual == expected


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
    margin: float = 1e-18,
) -> None:
    """Assert that rows match, ignoring order. Doubles may differ by a relative tolerance or an absolute margin."""
    actual = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance, margin)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"found {actual_row} in place of {expected_row} ({len(actual)} rows for {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected) :] or expected[len(actual) :])[:5]}"


def assert_matches_sql(actual: DataFrame, query: str, input_dir: str) -> None:
    expected = run_sql(query, input_dir)
    assert actual.columns == expected.column_names
    assert_rows(actual, _table_to_rows(expected))
