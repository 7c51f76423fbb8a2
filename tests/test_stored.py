"""Tests for persisted tables and scratch storage, including reruns and interrupted writes."""

from __future__ import annotations

import math
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stowline.sources.stored import (
    CompactionPolicy,
    MergeTable,
    UpsertTable,
    append_new,
)
from stowline.workspace import materialize, shared_folder
from tests.support import assert_rows, remove_success_markers

SCHEMA = "key string, value bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


def test_only_new_keys_are_appended(spark, tmp_path):
    append_new(
        spark.createDataFrame([("a", 1), (None, 1)], SCHEMA), str(tmp_path), ["key"]
    )
    next_batch_df = spark.createDataFrame([("a", 2), (None, 2), ("b", 2)], SCHEMA)
    assert_rows(
        append_new(next_batch_df, str(tmp_path), ["key"]),
        [("a", 1), (None, 1), ("b", 2)],
    )
    assert_rows(spark.read.parquet(str(tmp_path / "batch=1")), [("b", 2)])


def test_reruns_add_no_batch_and_reads_skip_compacted_batches(spark, tmp_path):
    for value in (0, 0, 1, 2, 1, 3, 0):
        batch_df = spark.range(value, value + 1, 1, 1)
        result_df = append_new(batch_df, str(tmp_path), ["id"], max_batches=3)
    assert_rows(result_df, [(0,), (1,), (2,), (3,)])
    assert len(list(tmp_path.glob("batch=*"))) == 4
    scanned_dirs = {
        path.split(tmp_path.name)[1].rsplit("/", 1)[0]
        for path in result_df.inputFiles()
    }
    assert scanned_dirs == {"/_history/batch=2", "/batch=3"}


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    append_new(
        spark.createDataFrame([("a", 1), ("gone", 1)], SCHEMA), str(tmp_path), ["key"]
    )
    remove_success_markers(tmp_path, "batch=0")
    retry_df = spark.createDataFrame([("a", 2)], SCHEMA)
    assert_rows(append_new(retry_df, str(tmp_path), ["key"]), [("a", 2)])


def test_batch_merge_is_idempotent_and_compaction_preserves_results(spark, tmp_path):
    batch_df = spark.createDataFrame([("a", 1), ("a", 1), (None, 1)], SCHEMA)
    assert_rows(MergeTable(spark, str(tmp_path), SCHEMA, add_up).read(), [])
    for batch_id in range(7):
        totals_table = MergeTable(
            spark, str(tmp_path), SCHEMA, add_up, CompactionPolicy(math.inf, 5)
        )
        totals_table.merge(batch_df, batch_id)
        for directory in totals_table.superseded_folders():
            shutil.rmtree(directory)
        totals_table.merge(batch_df, batch_id)
        assert_rows(
            totals_table.read(), [("a", 2 * batch_id + 2), (None, batch_id + 1)]
        )
    remaining_dirs = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/batch=*")
    )
    assert remaining_dirs == ["changes/batch=6", "versions/batch=5"]


def test_only_large_batch_triggers_compaction(spark, tmp_path):
    def make_batch(row_count):
        return spark.range(0, row_count, 1, 1).selectExpr(
            "md5(string(id)) AS key", "1 AS value"
        )

    totals_table = MergeTable(spark, str(tmp_path), SCHEMA, add_up)
    for row_count in (5000, 10, 10, 2500, 10):
        totals_table.merge(make_batch(row_count))
    assert [path.name for path in (tmp_path / "versions").iterdir()] == ["batch=3"]
    assert_rows(
        totals_table.read().groupBy("value").count(), [(1, 2500), (2, 2490), (5, 10)]
    )


@pytest.mark.parametrize(("order", "winner"), [((), 3), (("value",), 9)])
def test_upsert_replaces_existing_row_unless_incoming_row_is_older(
    spark, tmp_path, order, winner
):
    upsert_table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], order, CompactionPolicy(1.5)
    )
    for batch in ([("a", 5), ("b", 5)], [("a", 9)], [("a", 3)]):
        upsert_table.merge(spark.createDataFrame(batch, SCHEMA))
    assert_rows(upsert_table.read(), [("a", winner), ("b", 5)])


def test_materialize_truncates_lineage_using_shared_storage(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, [(0,), (1,), (2,)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
