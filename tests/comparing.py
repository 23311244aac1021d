"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import inspect
import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

from homeband.queries.catalog import QUERIES
from homeband.schema import TABLE_SCHEMAS

DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}

REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def run_sql(folder, statement):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection.sql(statement)


def collect_by_key(df, key, column=None):
    """Collect rows, or the values of one column, into a dict indexed by ``key``, which must be unique."""
    rows = df.collect()
    values_by_key = {row[key]: row if column is None else row[column] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def is_jit_compilable(df):
    """Return whether all generated methods fit the JVM's 8,000-byte JIT limit. Requires a finalized physical plan."""
    with redirect_stdout(io.StringIO()) as codegen_output:
        df.explain("codegen")
    return (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue())))
        <= 8000
    )


def close(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order. Rows are aligned by their non-float values."""

    def sort_key(row):
        return [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, (float, list))
        ]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not close(row, expected_row)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def assert_matches_sql(result_df, folder, statement):
    expected = run_sql(folder, statement)
    actual_types = [
        (name, _duckdb_type(data_type)) for name, data_type in result_df.dtypes
    ]
    assert actual_types == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(result_df.collect(), expected.fetchall())


def _duckdb_type(data_type):
    if data_type.startswith("array<"):
        return _duckdb_type(data_type.removeprefix("array<").removesuffix(">")) + "[]"
    return DUCKDB_TYPES.get(data_type, data_type.upper())
