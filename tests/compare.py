"""Helpers for comparing DataFrames with expected rows and DuckDB results."""

import math
from pathlib import Path

import duckdb

from fundlake.queries.snapshot import SCHEMAS


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    """Sort by non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row):
        exact_values = [
            () if isinstance(value, float | None) else (value,) for value in row
        ]
        return exact_values, [(value is None, value) for value in row]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def run_duckdb(data_dir, sql):
    """Run a SQL statement in DuckDB against a snapshot's tables."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection.execute(sql)


def assert_matches_sql(df, data_dir, sql):
    result = run_duckdb(data_dir, sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows(df, result.fetchall())


def _values_match(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-11)
    return found == wanted
