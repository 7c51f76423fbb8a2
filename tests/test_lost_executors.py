"""Check that results that depend on partition IDs are unchanged after executor loss."""

from __future__ import annotations

import pytest

from stowline.plans.power.queries import power_stopped_periods, stack_power_clusters
from stowline.plans.proximity.queries import document_proximity_search
from stowline.plans.runlog.queries import log_sequence_distance


def remove_shuffle_outputs(spark):
    spark_env = spark.sparkContext._gateway.jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "query",
    [
        document_proximity_search,
        log_sequence_distance,
        power_stopped_periods,
        stack_power_clusters,
    ],
)
def test_shuffle_recomputation_returns_same_rows(
    spark, many_partitions, awkward_dir, query
):
    result_df = query(spark, awkward_dir)
    expected = result_df.collect()
    row_iterator = result_df.toLocalIterator()
    first_row = next(row_iterator)
    remove_shuffle_outputs(spark)
    assert sorted([first_row, *row_iterator], key=repr) == sorted(expected, key=repr)
