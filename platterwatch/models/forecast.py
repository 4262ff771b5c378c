"""Per-vault failure forecasts for spare disk planning."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from platterwatch.operators.joins import salted_join
from platterwatch.scratch import materialize

# Prior strength: at this many failures, a model's or vault's history has the same weight as the
# average. With fewer, its factor shrinks toward 1.
PRIOR_FAILURES = 10


def _smoothed_factor(expected: str) -> str:
    return f"(sum(past_failures) + {PRIOR_FAILURES}) / ({expected} + {PRIOR_FAILURES})"


def forecast_vault_failures(disk_days: DataFrame, start: datetime.date) -> DataFrame:
    """Return each vault's ``reports``, ``failures`` and failure ``forecast`` from ``start`` on.

    The forecast is the fleet's historical rate times a disk model factor times a vault factor (a
    gamma-Poisson model). Report counts are its only input from the forecast period.
    """
    is_past = f"date < DATE '{start}'"
    counts = materialize(
        disk_days.filter("date IS NOT NULL AND vault_id IS NOT NULL")
        .groupBy("vault_id", "model")
        .agg(
            expr(f"count_if({is_past}) AS past_reports"),
            expr(f"count_if({is_past} AND failure > 0) AS past_failures"),
            expr(f"count_if(NOT {is_past}) AS reports"),
            expr(f"count_if(NOT {is_past} AND failure > 0) AS failures"),
        )
    )
    # Additive smoothing keeps the rate positive when there is no history.
    fleet_rate = counts.selectExpr(
        "(sum(past_failures) + 0.5D) / (sum(past_reports) + 1)"
    ).scalar()
    model_rates = (
        counts.withColumn("fleet_rate", fleet_rate)
        .groupBy("model")
        .agg(
            expr(
                f"max(fleet_rate) * {_smoothed_factor('sum(past_reports * fleet_rate)')} AS rate"
            )
        )
    )
    return (
        salted_join(counts, model_rates, ["model"])
        .groupBy("vault_id")
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("failures").alias("failures"),
            expr(
                f"sum(reports * rate) * {_smoothed_factor('sum(past_reports * rate)')} AS forecast"
            ),
        )
        .filter("reports > 0")
    )
