"""Check sketches against exact results and evaluate models on held-out data."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, when
from stowline.plans.backup import forecast
from stowline.plans.backup import queries as backup
from stowline.plans.backup.sql import SNAPSHOT_OUTCOMES, SNAPSHOT_WAITS
from stowline.plans.inventory.queries import approx_tag_cardinality
from stowline.plans.inventory.sql import EXACT_TAG_CARDINALITY
from stowline.sources.tables import read_table
from tests.support import collect_sorted_rows, run_sql, table

HOLDOUT_START_DATE = date(2024, 3, 7)


def test_wait_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    waits = (
        run_sql(data_dir, SNAPSHOT_WAITS)
        .to_pandas()
        .groupby(["region", "kind"])
        .wait_seconds
    )
    estimates = collect_sorted_rows(
        backup.approx_snapshot_wait_quantiles(spark, data_dir)
    )
    assert len(estimates) == waits.ngroups
    for region, kind, count, *quantiles in estimates:
        exact = sorted(waits.get_group((region, kind)))
        assert count == len(exact) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert exact[min_rank - 1] <= estimate <= exact[max_rank - 1]


def test_tag_cardinalities_are_within_five_percent(spark, data_dir):
    exact = [
        tuple(row.values())
        for row in run_sql(data_dir, EXACT_TAG_CARDINALITY).to_pylist()
    ]
    estimated = collect_sorted_rows(approx_tag_cardinality(spark, data_dir))
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_wait_model_beats_median_baseline_on_holdout(spark, sample_dir):
    waits = run_sql(sample_dir, SNAPSHOT_WAITS).to_pandas()
    is_holdout = waits.started_at >= str(HOLDOUT_START_DATE)
    predictions = backup.snapshot_wait_model(spark, sample_dir).toPandas()
    holdout = waits[is_holdout].merge(
        predictions, "outer", ["snapshot_id", "kind", "region"]
    )
    assert list(holdout.actual_seconds) == pytest.approx(list(holdout.wait_seconds))

    model_mae = (holdout.predicted_seconds - holdout.wait_seconds).abs().mean()
    baseline_mae = (
        (waits[~is_holdout].wait_seconds.median() - holdout.wait_seconds).abs().mean()
    )
    assert model_mae <= 0.4 * baseline_mae
    snapshots_df = read_table(spark, sample_dir, "snapshots")
    metrics = forecast.forecast_waits(snapshots_df, HOLDOUT_START_DATE).quality
    assert list(metrics.values()) == pytest.approx([model_mae, baseline_mae], rel=0.01)


def test_failure_model_has_high_auc_on_holdout(spark, sample_dir):
    outcomes = run_sql(sample_dir, SNAPSHOT_OUTCOMES).to_pandas()
    holdout = outcomes[outcomes.started_at >= str(HOLDOUT_START_DATE)]
    scored = backup.snapshot_failure_model(spark, sample_dir).toPandas()
    outcome_columns = ["snapshot_id", "failed"]
    assert sorted(scored[outcome_columns].values.tolist()) == sorted(
        holdout[outcome_columns].values.tolist()
    )

    n_positive = scored.failed.sum()
    n_negative = (~scored.failed).sum()
    u_statistic = (
        scored.failure_score.rank()[scored.failed].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) >= 0.8


def test_holdout_labels_do_not_leak_into_scores(spark, sample_dir):
    snapshots_df = read_table(spark, sample_dir, "snapshots")
    is_recent = col("created_at") >= "2024-03-08"
    relabelled_df = snapshots_df.withColumn(
        "state", when(is_recent, "failed").otherwise(col("state"))
    )
    scores_before, scores_after = (
        dict(
            collect_sorted_rows(
                forecast.forecast_failures(df, HOLDOUT_START_DATE).predictions.drop(
                    "failed"
                )
            )
        )
        for df in (snapshots_df, relabelled_df)
    )
    assert scores_after == pytest.approx(scores_before, abs=1e-6)


@pytest.mark.parametrize("training_rows", [0, 1, 3])
def test_predictions_are_valid_with_little_or_no_training_data(spark, training_rows):
    days = [datetime(2024, 3, 1)] * training_rows + [datetime(2024, 3, 9)]
    records = [{"snapshot_id": str(n), "created_at": day} for n, day in enumerate(days)]
    defaults = {
        "kind": "db",
        "region": "x",
        "state": "available",
        "seen_at": datetime(2024, 3, 9),
    }
    assert_valid_predictions(table(spark, "snapshots", *records, **defaults))


def test_predictions_are_valid_on_edge_case_rows(spark, awkward_dir):
    assert_valid_predictions(read_table(spark, awkward_dir, "snapshots"))


def assert_valid_predictions(snapshots_df):
    waits = collect_sorted_rows(
        forecast.forecast_waits(snapshots_df, HOLDOUT_START_DATE).predictions
    )
    scores = collect_sorted_rows(
        forecast.forecast_failures(snapshots_df, HOLDOUT_START_DATE).predictions
    )
    assert waits and all(0 <= row[-1] < math.inf for row in waits)
    assert scores and all(0 <= row[-1] <= 1 for row in scores)
