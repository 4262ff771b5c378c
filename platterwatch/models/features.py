"""Disk-day features for the failure models. No feature uses future data."""

import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    rint,
    try_divide,
    unix_date,
    zeroifnull,
)

from platterwatch.operators.sensors import MAX_TEMPERATURE_C, get_daily_max_readings
from platterwatch.schemas import ERROR_COUNTERS
from platterwatch.scratch import materialize

SENSORS = (*ERROR_COUNTERS, "temperature_c")
RECENT_DAYS = 3
BASELINE_DAYS = 30

# Feature expressions derived from each sensor's ``_level`` and ``_rise`` columns.
FEATURES_BY_SENSOR = {
    **{
        name: (f"log1p({name}_level)", f"log1p({name}_rise)") for name in ERROR_COUNTERS
    },
    "temperature_c": ("temperature_c_rise",),
}
ALL_FEATURES = [
    expression
    for expressions in FEATURES_BY_SENSOR.values()
    for expression in expressions
]


def disk_window() -> WindowSpec:
    """Return a per-disk window ordered by day. All its frames share one shuffle and one sort."""
    return Window.partitionBy("serial_number").orderBy("day")


def _baseline(value: Column) -> Column:
    """Return the rolling mean of ``value`` over a disk's baseline period.

    Spark recomputes a sliding frame for every row, so this subtracts two running totals instead.
    """
    cumulative = disk_window().rangeBetween(Window.unboundedPreceding, 0)
    expired = disk_window().rangeBetween(Window.unboundedPreceding, -BASELINE_DAYS - 1)
    total = F.sum(value).over(cumulative) - zeroifnull(F.sum(value).over(expired))
    return try_divide(total, count(value).over(cumulative) - count(value).over(expired))


def _with_features(raw: DataFrame) -> DataFrame:
    recent_window = disk_window().rangeBetween(-RECENT_DAYS, 0)
    valid_temperature = expr(
        f"if(temperature_c <= {MAX_TEMPERATURE_C}, temperature_c, null)"
    )
    rolling_cols = {
        **{f"{name}_level": F.max(name).over(recent_window) for name in ERROR_COUNTERS},
        **{f"{name}_base": F.min(name).over(recent_window) for name in ERROR_COUNTERS},
        "temperature_c_level": avg("temperature_c").over(recent_window),
        "temperature_c_base": _baseline(col("temperature_c")),
    }
    rise_cols = {
        f"{name}_rise": expr(f"{name}_level - {name}_base") for name in SENSORS
    }
    # Round to half degrees: the sensor is no more precise, and healthy days get identical features.
    rise_cols["temperature_c_rise"] = rint(2 * rise_cols["temperature_c_rise"]) / 2
    return (
        get_daily_max_readings(raw, SENSORS)
        .withColumns({"day": unix_date("date"), "temperature_c": valid_temperature})
        .withColumns(rolling_cols)
        .withColumns(rise_cols)
        .fillna(0, [*rolling_cols, *rise_cols])
    )


def features_before(raw: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Compute each sensor's recent level and rise for the disk-days before ``cutoff``."""
    # Valid date strings sort chronologically, and a string predicate is pushed down to the scan.
    return _with_features(raw.filter(col("date") < cutoff.isoformat()))


def features_from(raw: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Like :func:`features_before`, for the disk-days from ``cutoff`` on."""
    lookback_start = cutoff - datetime.timedelta(days=BASELINE_DAYS)
    with_lookback = raw.filter(col("date") >= lookback_start.isoformat())
    return _with_features(with_lookback).filter(col("date") >= cutoff)


def training_set(examples: DataFrame, max_label: float) -> DataFrame:
    """Build ``features, label, weight`` from rows with a ``label`` between 0 and ``max_label``.

    Duplicate examples are aggregated into one weighted row. Most disk-days are healthy and have
    identical features, so training on all of them is cheap and needs no sampling. A pseudo-example
    of weight 0.5 at each end of the label range acts as a prior, which keeps the fit well-defined
    for a fleet without failures.
    """
    features_expr = f"array({', '.join(ALL_FEATURES)})"
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(ALL_FEATURES)})", f"id * {max_label}D", "0.5D"
    )
    return materialize(
        examples.selectExpr(
            f"{features_expr} AS inputs", "double(label) AS label", "1D AS weight"
        )
        .union(prior)
        .groupBy("inputs", "label")
        .agg(F.sum("weight").alias("weight"))
    ).select(array_to_vector(col("inputs")).alias("features"), "label", "weight")


def contributions(coefficients: list[float]) -> dict[str, str]:
    """Return a SQL expression for each sensor's contribution to a linear model's prediction."""
    weights = dict(zip(ALL_FEATURES, coefficients, strict=True))
    return {
        sensor: " + ".join(f"{float(weights[term])!r}D * {term}" for term in terms)
        for sensor, terms in FEATURES_BY_SENSOR.items()
    }


def linear_prediction(intercept: float, coefficients: list[float]) -> str:
    """Return a SQL expression that evaluates a linear model without building feature vectors."""
    return " + ".join([f"{intercept!r}D", *contributions(coefficients).values()])
