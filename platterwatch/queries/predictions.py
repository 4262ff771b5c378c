"""Statistical and ML queries. Predictive models are evaluated on held-out dates."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from platterwatch.models import (
    change_points,
    days_left,
    failure_risk,
    forecast,
    health_profiles,
    ranking_stability,
    risk_factors,
    weibull,
)
from platterwatch.scratch import new_folder
from platterwatch.sources import tables

# Default start dates of the holdout periods. Only earlier dates are used for training.
TRAINING_CUTOFF = datetime.date(2023, 8, 1)
FORECAST_START = datetime.date(2023, 4, 1)


def model_ranking_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the stability of each disk model's rank in the top ten.

    Failures are rare, so adjacent ranks may differ only by chance.

    Columns: model, failures, top_ten_share, first_share
    """
    return ranking_stability.model_ranking_stability(tables.disk_days(spark, folder))


def model_vault_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose failure risk into disk model and vault factors.

    Without this adjustment, a reliable model in a high-risk vault looks unreliable. The model
    factor is in failures per report, and the vault factor is a multiplier on it.

    Columns: kind, model, vault_id, reports, failures, factor
    """
    return risk_factors.model_vault_risk_factors(tables.disk_days(spark, folder))


def model_weibull_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Weibull distribution per disk model to distinguish early failures from wear-out.

    A ``shape`` below 1 suggests burn-in testing; above 1, age-based replacement.

    Columns: model, disks, failed_disks, shape, scale_hours
    """
    return weibull.model_weibull_fit(tables.raw_telemetry(spark, folder))


def failure_rate_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Segment the history of each disk model and vault into periods of constant failure rate.

    Change points can be compared with the dates of firmware updates, moves and repairs.

    Columns: kind, model, vault_id, start_date, end_date, reports, failures, afr_pct,
    previous_afr_pct
    """
    return change_points.failure_rate_change_points(tables.disk_days(spark, folder))


def _train_risk_model(raw_df: DataFrame, cutoff: datetime.date) -> str:
    model_path = new_folder(raw_df.sparkSession, "risk-model")
    failure_risk.train(raw_df, cutoff, model_path)
    return model_path


def predict_disk_failure(
    spark: SparkSession, folder: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the risk of failure within a week for each disk-day on or after ``cutoff``.

    Allows data to be migrated off high-risk disks before they fail. The true label is included for
    evaluation.

    Columns: serial_number, date, fails_within_week, risk
    """
    raw_df = tables.raw_telemetry(spark, folder)
    return failure_risk.score(raw_df, cutoff, _train_risk_model(raw_df, cutoff))


def explain_failure_risk(
    spark: SparkSession, folder: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the sensor readings that explain the prediction for each high-risk disk.

    Operators can verify the readings before replacing a disk. There is one row per disk and
    sensor, largest contribution first. Disks that are still in service come before failed and
    silent ones.

    Columns: serial_number, date, risk, status, sensor, level, rise, odds_factor, position
    """
    raw_df = tables.raw_telemetry(spark, folder)
    return failure_risk.explain(raw_df, cutoff, _train_risk_model(raw_df, cutoff))


def predict_days_to_failure(
    spark: SparkSession, folder: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Backtest predicted against actual days to failure over the final days of failed disks.

    Helps prioritize replacements among disks known to be degraded.

    Columns: serial_number, date, days_left, predicted_days
    """
    _, predictions_df = days_left.backtest(tables.raw_telemetry(spark, folder), cutoff)
    return predictions_df


def forecast_vault_failures(
    spark: SparkSession, folder: str, start: datetime.date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual failure counts per vault for the period beginning at ``start``.

    The forecast indicates how many spares to stock at each vault.

    Columns: vault_id, reports, failures, forecast
    """
    return forecast.forecast_vault_failures(tables.disk_days(spark, folder), start)


def cluster_disk_health(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all disks into four health profiles by their error counters.

    Policies are easier to define for a few profiles than for three counters. Cluster IDs are
    arbitrary.

    Columns: serial_number, reallocated_sectors, pending_sectors, uncorrectable_errors, cluster
    """
    return health_profiles.cluster_disks(tables.raw_telemetry(spark, folder))


def disk_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each disk from its sensor readings.

    Scoring is unsupervised, so it also works for new disk models with no failure history.
    ``failed`` is included only for evaluation.

    Columns: serial_number, failed, score
    """
    return health_profiles.anomaly_scores(tables.raw_telemetry(spark, folder))
