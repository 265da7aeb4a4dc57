"""Helpers for comparing job output with DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pytest

from tests.tables import TABLE_COLUMNS


def run_query(data_dir, sql):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_COLUMNS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                # Use a table: with a view, DuckDB relies on Parquet statistics, which omit NaN.
                connection.read_parquet(str(files)).to_table(table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that the rows match on the columns of ``expected``, ignoring row order."""
    assert len(actual) == len(expected)
    if not expected:
        return
    columns = list(expected[0])

    def sort_key(row):
        values = [row[column] for column in columns]
        non_floats = [value for value in values if not isinstance(value, float)]
        return (
            [
                str(value.timestamp() if hasattr(value, "timestamp") else value)
                for value in non_floats
            ],
            [f"{value:.6f}" for value in values if isinstance(value, float)],
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=2e-9)
        return type(left) is type(right) and left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if not all(
            values_match(actual_row[column], expected_row[column]) for column in columns
        ):
            pytest.fail(f"got {actual_row}\nwanted {expected_row}")
