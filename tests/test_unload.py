"""Tests for the output files and rerun behaviour of the unload jobs."""

from __future__ import annotations

import random

import pytest

from stowline.operators.changes import diff_tables
from tests.support import assert_rows, table

ROWS = [(n, [None, "", " padded ", "line\nbreak", "größe"][n % 5]) for n in range(40)]


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


VERSIONS_SCHEMA = "entry_id BIGINT, object_id INT, changed_at INT, status VARCHAR(10)"


def test_diff_reports_changed_columns(spark):
    schema = "id int, a string, b string"
    old_df = spark.createDataFrame(
        [(1, None, None), (2, None, "x"), (3, None, "x")], schema
    )
    new_df = spark.createDataFrame(
        [(2, None, "x"), (3, "", "x "), (4, None, None)], schema
    )
    expected = [(1, "removed", None), (3, "changed", "a,b"), (4, "added", None)]
    assert_rows(diff_tables(old_df, new_df, ["id"]), expected)
