"""Check the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from stowline.operators.joins import left_join_salting_nulls, join_skewed_to_summary
from stowline.plans.backup import queries as backup
from stowline.plans.inventory import queries as inventory
from stowline.plans.proximity import documents, lists
from stowline.plans.rollout import queries as rollout
from stowline.sources.tables import read_table
from tests.support import get_final_plan, collect_sorted_rows, session_settings


@pytest.mark.parametrize(
    "query",
    [
        backup.backup_run_status,
        backup.expired_volume_snapshots,
        backup.orphan_snapshots,
        backup.purge_name_conflicts,
        backup.retention_comparison,
        backup.snapshot_tag_stamp,
        rollout.volume_detach_status,
    ],
)
def test_name_and_prefix_lookups_use_equi_joins_and_single_scan(
    spark, sample_dir, query
):
    plan = get_final_plan(query(spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert plan.count("FileScan parquet [snapshot_id") <= 1


def test_attribute_filters_are_pushed_down(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(inventory.snapshot_attribute_filter(spark, sample_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert all(
        f"({name}," in pushed_filters
        for name in ("kind", "snapshot_type", "region", "state")
    )
    assert "tags" not in read_schema and "Exchange" not in plan


def test_expired_db_snapshots_prunes_tags_column(spark, sample_dir):
    assert "tags" not in get_final_plan(backup.expired_db_snapshots(spark, sample_dir))


@pytest.mark.parametrize(
    "measure", [lists.min_distances, lists.last_distances, lists.running_gaps]
)
def test_distance_lookups_do_not_shuffle(spark, sample_dir, measure):
    assert "Exchange" not in get_final_plan(
        measure(read_table(spark, sample_dir, "word_lists"))
    )


def test_proximity_search_tokenizes_once_and_limits_before_shuffle(spark, sample_dir):
    corpus_df = read_table(spark, sample_dir, "documents")
    plan = get_final_plan(
        documents.proximity_search(corpus_df, [("the", "of"), ("a", "in")], 5)
    )
    pre_shuffle_plan = plan.rsplit("Exchange", 1)[1]
    assert plan.count("split(") == 1 and "WindowGroupLimit" in pre_shuffle_plan


def test_each_document_is_parsed_once(spark, sample_dir):
    assert (
        get_final_plan(rollout.volume_detach_status(spark, sample_dir)).count(
            "from_json("
        )
        == 1
    )


@pytest.fixture
def hot_rows(spark, many_partitions):
    """Yield data with key 0 in a third of the rows, with AQE skew thresholds lowered to test scale."""
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    with session_settings(spark, skew_conf):
        yield spark.range(0, 90_000, 1, 16).withColumn("key", key)


def get_largest_task_share(df):
    """Return the fraction of rows in the largest partition.

    Keep the `id` column because Spark measures skew in bytes and the key alone compresses too well.
    """
    row_counts = Counter(
        partition
        for partition, _ in collect_sorted_rows(df, spark_partition_id(), "id")
    )
    return max(row_counts.values()) / row_counts.total()


def test_join_skewed_to_summary_splits_hot_key(hot_rows):
    summary_df = hot_rows.groupBy("key").count()
    assert get_largest_task_share(hot_rows.join(summary_df, "key")) > 0.3
    assert (
        get_largest_task_share(join_skewed_to_summary(hot_rows, summary_df, ["key"]))
        < 0.1
    )


def test_salting_distributes_null_keys_without_aqe(spark, hot_rows):
    df = hot_rows.replace(0, None, "key")
    lookup_df = spark.range(900).selectExpr("id AS key", "-id")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = left_join_salting_nulls(df, lookup_df, "key", spread_by="id")
        assert get_largest_task_share(joined_df) < 0.1
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", "left")
        )
