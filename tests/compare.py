"""Helpers for order-insensitive row comparison with floating-point tolerance."""

import math

import duckdb
from pyspark.sql import DataFrame

from chaintape.sources.dataset import TABLES


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True), key=_order
    )


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    left, right = (
        (
            to_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_order)
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(left, right, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def _order(row: tuple) -> list:
    return [_sort_key(value) for value in row]


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return True, round(value, 6)
    return value is not None, _order(value) if isinstance(value, list) else value


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
