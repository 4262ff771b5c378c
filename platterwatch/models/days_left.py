"""Remaining useful life in days, estimated by a linear regression trained on failed disks."""

import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from platterwatch.models import features
from platterwatch.operators.joins import prefilter_by_keys
from platterwatch.operators.sensors import get_dated_readings
from platterwatch.scratch import materialize

HORIZON_DAYS = 30
REGULARIZATION = 0.01


def _first_failures(raw: DataFrame) -> DataFrame:
    failures = get_dated_readings(raw, []).filter("failed")
    return failures.groupBy("serial_number").agg(F.min("date").alias("failure_date"))


def _days_within_horizon(
    disk_days: DataFrame, failures: DataFrame, output_col: str
) -> DataFrame:
    """Return disk-days within the horizon of a failure, with days to failure in ``output_col``."""
    return (
        disk_days.join(failures, "serial_number")
        .withColumn(output_col, datediff("failure_date", "date"))
        .filter(col(output_col).between(0, HORIZON_DAYS))
    )


def _fit(
    raw: DataFrame, failures: DataFrame, cutoff: datetime.date
) -> LinearRegressionModel:
    train_failures = failures.filter(col("failure_date") < cutoff)
    examples = _days_within_horizon(
        features.features_before(raw, cutoff), train_failures, "label"
    )
    estimator = LinearRegression(
        weightCol="weight", regParam=REGULARIZATION, solver="normal"
    )
    return estimator.fit(features.training_set(examples, HORIZON_DAYS))


def predict(
    raw: DataFrame, cutoff: datetime.date, model: LinearRegressionModel
) -> DataFrame:
    """Predict days to failure for each disk-day from ``cutoff`` on, assuming the disk is failing."""
    prediction = features.linear_prediction(model.intercept, list(model.coefficients))
    return features.features_from(raw, cutoff).selectExpr(
        "serial_number",
        "date",
        f"least(greatest({prediction}, 0D), {HORIZON_DAYS}D) AS predicted_days",
    )


def backtest(
    raw: DataFrame, cutoff: datetime.date
) -> tuple[LinearRegressionModel, DataFrame]:
    """Train on failures before ``cutoff`` and pair predictions with actuals for later failures.

    Both steps use only failed disks, so the rest are filtered out before any shuffle.
    """
    failures = materialize(_first_failures(raw))
    prefiltered = prefilter_by_keys(raw, failures, ["serial_number"])
    model = _fit(prefiltered, failures, cutoff)
    predictions = _days_within_horizon(
        predict(prefiltered, cutoff, model), failures, "days_left"
    )
    return model, predictions.select(
        "serial_number", "date", "days_left", "predicted_days"
    )
