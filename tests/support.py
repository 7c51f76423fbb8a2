"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import inspect
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stowline.sources.tables import SCHEMAS


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(spark, name, *records, **defaults):
    """Build the named input table from dicts, filling missing columns with ``defaults`` or null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    rows = [
        [{**defaults, **record}.get(column) for column in schema.names]
        for record in records
    ]
    return spark.createDataFrame(rows, schema)


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(_to_hashable(item) for item in value.values())
    if isinstance(value, list):
        return tuple(_to_hashable(item) for item in value)
    return round(value, 9) if isinstance(value, float) else value


def _to_row_multiset(arrow_table):
    return Counter(_to_hashable(record) for record in arrow_table.to_pylist())


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(_to_row_multiset(selected_df.toArrow()).elements(), key=repr)


def assert_rows(df, expected):
    """Assert that a DataFrame contains exactly the expected tuples, in any order."""
    assert collect_sorted_rows(df) == sorted(expected, key=repr)


def run_sql(data_dir, statement):
    """Run DuckDB SQL with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, data_dir, statement):
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    expected = run_sql(data_dir, statement)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _to_row_multiset(df.toArrow())
    expected_rows = _to_row_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"extra: {list(actual_rows - expected_rows)[:3]}; missing: {list(expected_rows - actual_rows)[:3]}"
    return len(expected)


def queries_with_sql(queries_module, sql_module):
    """Return the names of public query functions that have a matching SQL constant."""
    function_names = [
        name for name, _ in inspect.getmembers(queries_module, inspect.isfunction)
    ]
    return [
        name
        for name in function_names
        if not name.startswith("_") and hasattr(sql_module, name.upper())
    ]


def remove_success_markers(output_dir, pattern):
    """Delete the ``_SUCCESS`` markers of matching batches to simulate an interrupted write."""
    markers = list(output_dir.glob(f"{pattern}/_SUCCESS"))
    assert markers
    for marker in markers:
        marker.unlink()


def get_final_plan(df):
    """Run the query and return its physical plan after adaptive execution, as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
