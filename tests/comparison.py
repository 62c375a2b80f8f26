"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

import math

import duckdb
from pyspark.sql import DataFrame

from tripmart.schemas import INPUT_TABLES
from tripmart.sources.inputs import get_input_path

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    conn = duckdb.connect()
    for name in INPUT_TABLES:
        conn.read_parquet(get_input_path(data_dir, name)).create_view(name)
    return conn


def rows(result) -> list[tuple]:
    """Convert a DataFrame or a list of rows to a deterministically sorted list of tuples."""

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=sort_key,
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, tolerating float rounding caused by summation order."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB on the same tables."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual_df, expected.fetchall())


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
