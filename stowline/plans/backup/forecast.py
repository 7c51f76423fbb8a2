"""Snapshot wait time statistics, and wait time and failure models for scheduling.

Both models use only features available when a snapshot starts. To mirror production use, they are
trained on snapshots created before a given day and evaluated on the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    exp,
    expm1,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    percentile_approx,
)

from stowline.functions.states import DB, first_ready_at, is_failed
from stowline.functions.times import start_of_day, seconds_between
from stowline.plans.backup.policy import REGIONS
from stowline.workspace import materialize_with_counts

PERCENTILES = (50, 90, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_HOURS_PER_BUCKET = 4


@dataclass(frozen=True)
class Forecast:
    """Predictions and evaluation metrics for the holdout set. Undefined metrics are None."""

    predictions: DataFrame
    quality: dict[str, float | None]


def _snapshot_attribute_aggs() -> list[Column]:
    return [
        F.min("created_at").alias("created_at"),
        F.max("size_gib").alias("size_gib"),
        bool_or(col("source_snapshot_id").isNotNull()).alias("is_copy"),
    ]


def _kind_and_region_features() -> dict[str, Column]:
    region_flags = {
        f"in_region_{i}": col("region") == region for i, region in enumerate(REGIONS)
    }
    return {"is_db": col("kind") == DB, **region_flags}


def _features() -> list[Column]:
    """Return non-null features: log size, missing size, copy flag, kind, region and hour bucket."""
    hour_bucket = floor(hour("created_at") / _HOURS_PER_BUCKET)
    features = [
        log(greatest("size_gib", lit(1))),
        col("size_gib").isNull(),
        col("is_copy"),
        *map(col, _kind_and_region_features()),
        *(hour_bucket == bucket for bucket in range(1, 24 // _HOURS_PER_BUCKET)),
    ]
    return [feature.cast("double") for feature in features]


def _fit(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame, label: Column
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression, avoiding a UDF."""
    features = _features()
    vector = array_to_vector(array(*features))
    model = estimator.fit(
        train_df.select(vector.alias("features"), label.alias("label"))
    )
    weights = model.coefficients.toArray().tolist()
    return sum(
        (feature * weight for feature, weight in zip(features, weights)),
        lit(model.intercept),
    )


def compute_snapshot_waits(snapshots: DataFrame) -> DataFrame:
    """Return each completed snapshot with ``wait_seconds`` from creation until first seen ready."""
    wait_seconds = seconds_between(col("created_at"), col("ready_at")).cast("double")
    return (
        snapshots.groupBy("snapshot_id", "kind", "region")
        .agg(*_snapshot_attribute_aggs(), first_ready_at().alias("ready_at"))
        .withColumn("wait_seconds", wait_seconds)
        .filter(col("wait_seconds").isNotNull())
    )


def compute_wait_quantiles(snapshots: DataFrame) -> DataFrame:
    """Compute approximate wait time percentiles per region and kind using mergeable sketches."""
    probabilities = [pct / 100 for pct in PERCENTILES]
    quantiles = percentile_approx("wait_seconds", probabilities, _QUANTILE_ACCURACY)
    quantile_cols = (
        quantiles[i].alias(f"p{pct}_seconds") for i, pct in enumerate(PERCENTILES)
    )
    grouped_waits = compute_snapshot_waits(snapshots).groupBy("region", "kind")
    return grouped_waits.agg(count("*").alias("snapshot_count"), *quantile_cols)


def forecast_waits(snapshots: DataFrame, holdout_from: date) -> Forecast:
    """Predict wait times and compare the mean absolute error against a training-median baseline.

    Feature effects are multiplicative, so the label is log-transformed. This also keeps outliers,
    such as the rare snapshot that hangs for days, from skewing the fit.
    """
    is_train = col("created_at") < start_of_day(holdout_from)
    waits, counts = materialize_with_counts(
        compute_snapshot_waits(snapshots), "waits", training=is_train
    )
    waits = waits.withColumns(_kind_and_region_features())
    train_df = waits.filter(is_train)
    holdout_df = waits.filter(~is_train)
    log_wait = lit(0.0)
    if counts["training"]:
        label = log1p(greatest("wait_seconds", lit(0.0)))
        log_wait = _fit(LinearRegression(regParam=1e-4), train_df, label)
    predictions = holdout_df.select(
        "snapshot_id",
        "kind",
        "region",
        col("wait_seconds").alias("actual_seconds"),
        greatest(expm1(log_wait), lit(0.0)).alias("predicted_seconds"),
    )
    median = train_df.agg(percentile_approx("wait_seconds", 0.5)).first()[0]
    actual = col("actual_seconds")
    metrics = predictions.agg(
        avg(F.abs(actual - col("predicted_seconds"))).alias("model_error_seconds"),
        avg(F.abs(actual - lit(median))).alias("baseline_error_seconds"),
    )
    return Forecast(predictions, metrics.first().asDict())


def forecast_failures(snapshots: DataFrame, holdout_from: date) -> Forecast:
    """Predict snapshot failure probability with logistic regression and evaluate it by ROC AUC."""
    failed = col("failed")
    is_train = col("created_at") < start_of_day(holdout_from)
    labeled_df = snapshots.groupBy("snapshot_id").agg(
        *_snapshot_attribute_aggs(),
        *(
            bool_or(flag).alias(name)
            for name, flag in _kind_and_region_features().items()
        ),
        (count_if(is_failed()) > 0).alias("failed"),
    )
    labeled_df, counts = materialize_with_counts(
        labeled_df.filter(col("created_at").isNotNull()),
        "outcomes",
        failed=is_train & failed,
        sound=is_train & ~failed,
        later_failed=~is_train & failed,
        later_sound=~is_train & ~failed,
    )
    score = lit(float(counts["failed"] > 0))
    if counts["failed"] and counts["sound"]:
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
        log_odds = _fit(estimator, labeled_df.filter(is_train), failed.cast("double"))
        score = 1 / (1 + exp(-log_odds))
    predictions = labeled_df.filter(~is_train).select(
        "snapshot_id", failed, score.alias("failure_score")
    )
    auc = None
    if counts["later_failed"] and counts["later_sound"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="failure_score")
        auc = evaluator.evaluate(predictions.withColumn("label", failed.cast("double")))
    return Forecast(predictions, {"area_under_roc": auc})
