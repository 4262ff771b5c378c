"""Failure rates adjusted for fleet size, time in service and disk age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    product,
    try_divide,
)

from platterwatch.functions.parsing import parse_flag, parse_reading
from platterwatch.operators.disks import build_disk_calendars, build_disk_inventory
from platterwatch.operators.joins import salted_join
from platterwatch.scratch import materialize

HOURS_PER_YEAR = 8760
# Converts failures per disk-day to an annualized percentage.
ANNUALIZED_PERCENT_FACTOR = 36500
# Half the 95% z-score, since the square root of a Poisson count has a standard deviation of ~1/2.
HALF_Z_SCORE = 0.98


def model_failure_rates(disk_days: DataFrame) -> DataFrame:
    """Compute each model's annualized failure rate in percent, with a 95% confidence interval.

    Duplicate rows do not affect the result.
    """

    def afr_sql(failures_sql: str) -> str:
        return f"{ANNUALIZED_PERCENT_FACTOR}D * {failures_sql} / n_disk_days"

    sqrt_sql = f"sqrt(failures + {HALF_Z_SCORE}D * {HALF_Z_SCORE}D)"
    return (
        build_disk_calendars(disk_days, "model")
        .groupBy("model")
        .agg(
            count_distinct("serial_number").alias("disks"),
            expr("sum(bit_count(reported)) AS n_disk_days"),
            expr("sum(bit_count(failed)) AS failures"),
        )
        .selectExpr(
            "*",
            afr_sql("failures") + " AS afr_pct",
            afr_sql(f"if(failures = 0, 0, pow({sqrt_sql} - {HALF_Z_SCORE}D, 2))")
            + " AS afr_low",
            afr_sql(f"pow({sqrt_sql} + {HALF_Z_SCORE}D, 2)") + " AS afr_high",
        )
    )


def compute_exposure(disk_days: DataFrame, *keys: str) -> DataFrame:
    """Count all rows (``reports``) and failure rows (``failures``), grouped by ``keys``."""
    return disk_days.groupBy(*keys).agg(
        count("*").alias("reports"), expr("count_if(failure > 0) AS failures")
    )


def vault_excess_failures(disk_days: DataFrame) -> DataFrame:
    """Compare each vault's observed failures with those expected from fleet-wide model rates."""
    exposure = materialize(
        compute_exposure(disk_days.filter("vault_id IS NOT NULL"), "vault_id", "model")
    )
    model_rates = exposure.groupBy("model").agg(
        expr("sum(failures) / sum(reports) AS rate")
    )
    return (
        salted_join(exposure, model_rates, ["model"])
        .groupBy("vault_id")
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("failures").alias("failures"),
            expr("sum(reports * rate) AS expected"),
        )
        .withColumn("ratio", try_divide("failures", "expected"))
    )


def model_survival_curves(disk_days: DataFrame) -> DataFrame:
    """Compute each model's Kaplan-Meier curve over observed days, censoring surviving disks."""
    observed_days = expr(
        "datediff(coalesce(failure_date, last_date), first_date) + 1 AS days"
    )
    model_window = Window.partitionBy("model")
    conditional_survival = expr("1 - failed / at_risk")
    return (
        build_disk_inventory(disk_days.filter("model IS NOT NULL"))
        .groupBy("model", observed_days)
        .agg(
            count("failure_date").alias("failed"),
            expr("count_if(failure_date IS NULL) AS censored"),
        )
        .withColumn(
            "at_risk",
            expr("sum(failed + censored)").over(model_window.orderBy(desc("days"))),
        )
        .withColumn(
            "survival", product(conditional_survival).over(model_window.orderBy("days"))
        )
        .select("model", "days", "at_risk", "failed", "censored", "survival")
    )


def failure_rate_by_age(raw_df: DataFrame) -> DataFrame:
    """Compute the annualized failure rate by model and age in years. Each row is one disk-day."""
    return (
        raw_df.select(
            "model",
            parse_reading("power_on_hours").alias("hours"),
            parse_flag("failure").alias("failed"),
        )
        .groupBy("model", expr(f"int(hours div {HOURS_PER_YEAR}) AS age_years"))
        .agg(
            expr("count(hours, failed) AS reports"),
            count_if("failed").alias("failures"),
        )
        .filter("reports > 0")
        .withColumn(
            "afr_pct", expr(f"{ANNUALIZED_PERCENT_FACTOR}D * failures / reports")
        )
    )
