"""Test ML models for row coverage, holdout accuracy and leakage of future data."""

import datetime
import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, lit, when

from platterwatch.models import days_left, failure_risk, forecast, health_profiles
from platterwatch.queries import predictions
from platterwatch.queries import sql_parts as sql
from platterwatch.queries.predictions import FORECAST_START, TRAINING_CUTOFF
from platterwatch.schemas import ERROR_COUNTERS
from platterwatch.sources import tables
from tests.support import (
    assert_same_rows,
    make_df,
    make_raw_row,
    rows_of,
    run_sql,
    sample,
)

LAST_LABELED_DAY = datetime.date(2023, 8, 25)
DISK_DAYS_SQL = f"""(
    SELECT serial_number, date, bool_or(failed) AS failed FROM {sql.READINGS}
    WHERE serial_number IS NOT NULL AND date IS NOT NULL GROUP BY ALL)"""


def roc_auc(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def overwrite_values_from_day(raw, start_date, **values):
    """Overwrite the given columns in rows dated on or after ``start_date``."""
    in_range = col("date") >= start_date
    updates = {
        name: when(in_range, value).otherwise(col(name))
        for name, value in values.items()
    }
    return raw.withColumns(updates)


@pytest.fixture(scope="module")
def raw(spark, sample_tables):
    return tables.raw_telemetry(spark, sample_tables)


@pytest.fixture(scope="module")
def risk_model(raw, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "risk")
    failure_risk.train(raw, TRAINING_CUTOFF, path)
    return path


def test_risk_scores_cover_all_holdout_disk_days(spark, any_tables):
    expected_sql = f"""
        SELECT serial_number, date, bool_or(failed) OVER (
            PARTITION BY serial_number ORDER BY date
            RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAYS FOLLOWING)
        FROM {DISK_DAYS_SQL} WHERE date >= '{TRAINING_CUTOFF}'"""
    actual = rows_of(predictions.predict_disk_failure(spark, any_tables))
    assert_same_rows(
        [row[:3] for row in actual], rows_of(run_sql(expected_sql, any_tables))
    )
    assert all(0 <= row[3] <= 1 for row in actual)


def test_risk_scores_are_accurate_on_holdout_data(raw, risk_model):
    scored_pdf = (
        failure_risk.score(raw, TRAINING_CUTOFF, risk_model).toArrow().to_pandas()
    )
    labeled_pdf = scored_pdf[scored_pdf.date <= LAST_LABELED_DAY]
    labels = labeled_pdf.fails_within_week
    assert labels.sum() >= 200
    assert roc_auc(labels, labeled_pdf.risk) >= 0.8
    assert ((labeled_pdf.risk - labels) ** 2).mean() <= 0.9 * labels.var(ddof=0)


def test_risk_scores_do_not_leak_future_data(raw, risk_model, tmp_path):
    def get_early_scores(df, model_path):
        scored_df = failure_risk.score(df, TRAINING_CUTOFF, model_path)
        return rows_of(scored_df.where("date < '2023-08-15'").drop("fails_within_week"))

    modified_df = overwrite_values_from_day(raw, "2023-08-01", failure="1")
    modified_df = overwrite_values_from_day(
        modified_df, "2023-08-15", pending_sectors="999", temperature_c="70"
    )
    failure_risk.train(modified_df, TRAINING_CUTOFF, str(tmp_path / "risk"))
    assert_same_rows(
        get_early_scores(modified_df, str(tmp_path / "risk")),
        get_early_scores(raw, risk_model),
    )


def test_explanation_identifies_contributing_sensor(spark, risk_model):
    def make_daily_rows(disk, reallocated_sectors):
        return [
            (
                f"2023-08-0{day_number}",
                disk,
                "M",
                "0",
                "1",
                "100",
                "30",
                str(sectors),
                "0",
                "0",
            )
            for day_number, sectors in enumerate(reallocated_sectors, start=1)
        ]

    rows = make_daily_rows("ailing", [0, 100, 900, 5000]) + make_daily_rows(
        "healthy", [0] * 4
    )
    rows += make_daily_rows("recovered", [0, 5000, 0, 0, 0, 0, 0])
    telemetry_df = make_df(spark, "raw_telemetry", rows)

    (explanation,) = failure_risk.explain(
        telemetry_df, TRAINING_CUTOFF, risk_model
    ).collect()
    assert (explanation.serial_number, explanation.sensor) == (
        "ailing",
        "reallocated_sectors",
    )
    assert (explanation.position, explanation.level, explanation.rise) == (
        1,
        5000,
        5000,
    )
    baseline_odds = math.exp(LogisticRegressionModel.load(risk_model).intercept)
    assert explanation.risk / (1 - explanation.risk) == pytest.approx(
        baseline_odds * explanation.odds_factor
    )


def test_explanations_list_in_service_disks_first(spark, risk_model):
    last_readings = {
        "failed": (9, "1", 9000),
        "silent": (6, "0", 7000),
        "in_service": (7, "0", 5000),
    }
    rows = [
        make_raw_row(
            serial_number=disk, date=f"2023-08-0{last_day - days_back}", **values
        )
        for disk, (last_day, failure, sectors) in last_readings.items()
        for days_back, values in enumerate(
            [
                {"failure": failure, "reallocated_sectors": str(sectors)},
                {"reallocated_sectors": "0"},
            ]
        )
    ]
    explanations_df = failure_risk.explain(
        make_df(spark, "raw_telemetry", rows), TRAINING_CUTOFF, risk_model
    )
    expected = [(status, status) for status in ("in_service", "failed", "silent")]
    assert rows_of(explanations_df.select("serial_number", "status")) == expected


def test_explanations_are_high_risk_only_and_ranked_by_odds_factor(spark, any_tables):
    explanations_pdf = (
        predictions.explain_failure_risk(spark, any_tables).toArrow().to_pandas()
    )
    assert (explanations_pdf.risk >= failure_risk.HIGH_RISK_THRESHOLD).all()
    for _, group in explanations_pdf.sort_values("position").groupby("serial_number"):
        assert list(group.position) == list(range(1, len(group) + 1))
        assert group.odds_factor.is_monotonic_decreasing and group.date.nunique() == 1


def test_days_to_failure_covers_holdout_rows_within_30_days_of_failure(
    spark, any_tables
):
    expected_sql = f"""
        SELECT serial_number, date,
               min(date) FILTER (failed) OVER (PARTITION BY serial_number) - date AS days_left
        FROM {DISK_DAYS_SQL} QUALIFY days_left BETWEEN 0 AND 30 AND date >= '{TRAINING_CUTOFF}'"""
    actual = rows_of(predictions.predict_days_to_failure(spark, any_tables))
    assert_same_rows(
        [row[:3] for row in actual], rows_of(run_sql(expected_sql, any_tables))
    )
    assert all(0 <= row[3] <= 30 for row in actual)


def test_days_to_failure_beats_median_baseline_without_label_leakage(raw):
    _, holdout_df = days_left.backtest(raw, TRAINING_CUTOFF)
    holdout_pdf = holdout_df.toArrow().to_pandas()
    assert holdout_pdf.serial_number.nunique() >= 40
    baseline_mae = (holdout_pdf.days_left - holdout_pdf.days_left.median()).abs().mean()
    assert (
        holdout_pdf.days_left - holdout_pdf.predicted_days
    ).abs().mean() <= 0.95 * baseline_mae

    masked_df = overwrite_values_from_day(raw, "2023-08-01", failure="0")
    masked_model, _ = days_left.backtest(masked_df, TRAINING_CUTOFF)
    masked_predictions_pdf = (
        days_left.predict(masked_df, TRAINING_CUTOFF, masked_model)
        .toArrow()
        .to_pandas()
    )
    joined_pdf = holdout_pdf.merge(
        masked_predictions_pdf, how="left", on=["serial_number", "date"]
    )
    assert np.allclose(joined_pdf.predicted_days_x, joined_pdf.predicted_days_y)


def test_forecast_covers_all_vaults_in_period(spark, any_tables):
    expected_sql = f"""
        SELECT vault_id, count(*), count(*) FILTER (failure > 0) FROM disk_days
        WHERE date >= '{FORECAST_START}' AND vault_id IS NOT NULL GROUP BY ALL"""
    actual = rows_of(predictions.forecast_vault_failures(spark, any_tables))
    assert_same_rows(
        [row[:3] for row in actual], rows_of(run_sql(expected_sql, any_tables))
    )
    assert all(0 < row[3] < math.inf for row in actual)


def test_forecast_handles_empty_history_and_ignores_holdout_failures(spark):
    rows = [(FORECAST_START, "a", "M", 1, 1), (FORECAST_START, "b", None, 0, 2)]
    forecast_df = forecast.forecast_vault_failures(
        make_df(spark, "disk_days", rows), FORECAST_START
    )
    failing_forecast, healthy_forecast = (row.forecast for row in forecast_df.collect())
    assert failing_forecast == healthy_forecast > 0


def test_forecast_beats_fleet_average_baseline(spark):
    data_dir = sample("sf0.1")
    vaults_pdf = (
        predictions.forecast_vault_failures(spark, data_dir).toArrow().to_pandas()
    )
    ((fleet_rate,),) = rows_of(
        run_sql(
            f"""SELECT avg(if(failure > 0, 1, 0)) FROM disk_days
                WHERE date < '{FORECAST_START}' AND vault_id IS NOT NULL""",
            data_dir,
        )
    )

    def deviance(expected):
        actual = vaults_pdf.failures
        return (
            actual * np.log(actual.clip(lower=1) / expected) - actual + expected
        ).sum()

    assert len(vaults_pdf) >= 100
    assert deviance(vaults_pdf.forecast) < deviance(vaults_pdf.reports * fleet_rate)
    assert vaults_pdf.forecast.sum() == pytest.approx(
        vaults_pdf.failures.sum(), rel=0.3
    )


def test_clusters_cover_all_disks_with_error_counters(spark, any_tables):
    max_counters_sql = ", ".join(f"coalesce(max({name}), 0)" for name in ERROR_COUNTERS)
    expected_sql = f"""
        SELECT serial_number, {max_counters_sql} FROM {sql.READINGS}
        WHERE serial_number IS NOT NULL AND coalesce({", ".join(ERROR_COUNTERS)}) IS NOT NULL
        GROUP BY serial_number"""
    actual = rows_of(predictions.cluster_disk_health(spark, any_tables))
    assert_same_rows(
        [row[:4] for row in actual], rows_of(run_sql(expected_sql, any_tables))
    )
    assert {row[4] for row in actual} <= {0, 1, 2, 3}
    assert len({row[1:] for row in actual}) == len({row[1:4] for row in actual})


def test_clusters_are_compact_and_converged(raw):
    disks_pdf = health_profiles.cluster_disks(raw).toArrow().to_pandas()
    points = np.log1p(disks_pdf[list(ERROR_COUNTERS)].to_numpy())
    centroids = np.array(
        [points[disks_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), disks_pdf.cluster]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.99
    assert (
        assigned_sq_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_identical_disks_have_one_cluster_and_zero_anomaly_scores(spark):
    rows = [(None, disk, "M", "0", "1", "5", "30", "0", "0", "0") for disk in "abc"]
    telemetry_df = make_df(spark, "raw_telemetry", rows)
    assert (
        len(
            {
                row.cluster
                for row in health_profiles.cluster_disks(telemetry_df).collect()
            }
        )
        == 1
    )
    assert {
        row.score for row in health_profiles.anomaly_scores(telemetry_df).collect()
    } == {0}


def test_anomaly_scores_cover_all_disks_with_readings(spark, any_tables):
    expected_sql = f"""
        SELECT serial_number, bool_or(failed) FROM {sql.READINGS} WHERE serial_number IS NOT NULL
        GROUP BY serial_number HAVING count(coalesce({", ".join(health_profiles.DISK_FEATURES)})) > 0"""
    actual = rows_of(predictions.disk_anomaly_scores(spark, any_tables))
    assert_same_rows(
        [row[:2] for row in actual], rows_of(run_sql(expected_sql, any_tables))
    )
    assert all(math.isfinite(row[2]) for row in actual)


def test_anomaly_scores_detect_failed_disks_without_labels(raw):
    scores_df = health_profiles.anomaly_scores(raw)
    scores_pdf = scores_df.toArrow().to_pandas()
    assert scores_pdf.failed.sum() >= 100
    assert roc_auc(scores_pdf.failed, scores_pdf.score) >= 0.75
    masked_scores_df = health_profiles.anomaly_scores(
        raw.withColumn("failure", lit("0"))
    )
    assert_same_rows(masked_scores_df.drop("failed"), rows_of(scores_df.drop("failed")))
