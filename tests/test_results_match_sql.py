"""Compare each query with its reference SQL, where one exists, on typical and edge-case data."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests import awkward
from tests.support import assert_matches_sql, queries_with_sql

PACKAGES = [
    "plans.backup",
    "plans.inventory",
    "plans.power",
    "plans.proximity",
    "plans.rollout",
    "plans.runlog",
    "plans.unload",
    "streaming",
]


def _generate_query_cases():
    for package in PACKAGES:
        queries, sql = (
            import_module(f"stowline.{package}.{module}")
            for module in ("queries", "sql")
        )
        for name in queries_with_sql(queries, sql):
            yield pytest.param(
                getattr(queries, name), getattr(sql, name.upper()), id=name
            )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), seed=0, empty=True)


@pytest.mark.parametrize(("query", "statement"), list(_generate_query_cases()))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    rows_compared = assert_matches_sql(query(spark, data_dir), data_dir, statement)
    assert rows_compared > 0


@pytest.mark.parametrize(("query", "statement"), list(_generate_query_cases()))
def test_query_matches_reference_sql_on_empty_tables(
    spark, empty_dir, query, statement
):
    assert_matches_sql(query(spark, empty_dir), empty_dir, statement)
