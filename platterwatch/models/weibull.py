"""Weibull lifetime fit per disk model. A shape below 1 means early failures; above 1, wear-out.

A disk is observed from its entry ``a`` to its exit ``b``, in hours. With ``d`` failed disks, the
log-likelihood of the shape ``k`` is ``d ln k - d ln S(k) + k L``, where ``S(k)`` sums ``b^k - a^k``
over all disks and ``L`` sums ``ln b`` over the failed ones.

Solving for ``k`` would normally take a full scan per iteration. Instead, ``ln t`` is written as a
grid point ``c`` plus a small offset ``x``, giving the Taylor expansion
``t^k = exp(k c) * sum((k x)^j / j!)``. A single pass sums the powers of ``x`` per model and grid
point. This yields at most 170 rows per model, from which ``S(k)`` can be evaluated to double
precision for any ``k``.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint

from platterwatch.functions.parsing import with_pushdown_barrier
from platterwatch.operators.sensors import readings

MIN_FAILED_DISKS = 5
SHAPE_RANGE = (0.2, 10.0)

_FIT_SCHEMA = (
    "model string, disks bigint, failed_disks bigint, shape double, scale_hours double"
)
_GRID_STEP = 0.125
_POWERS = [f"power_{exponent}" for exponent in range(17)]
_BISECTIONS = 60


def _power_sums(raw: DataFrame) -> DataFrame:
    """Sum the powers of the offsets per model and grid point, adding exits and subtracting entries."""
    disks = (
        readings(raw, ["power_on_hours"])
        .withColumn("hours", with_pushdown_barrier(col("power_on_hours")))
        .where("model IS NOT NULL AND serial_number IS NOT NULL AND hours IS NOT NULL")
        .groupBy("model", "serial_number")
        .agg(
            expr("ln(min(hours) + 1) AS entry"),
            expr("ln(max(hours) + 24) AS exit"),
            F.max("failed").alias("failed"),
        )
    )
    stack_expr = (
        "stack(2, exit, 1, failed, entry, -1, false) AS (log_hours, sign, failed)"
    )
    return (
        disks.selectExpr("model", stack_expr)
        .withColumn("grid", rint(col("log_hours") / _GRID_STEP) * _GRID_STEP)
        .groupBy("model", "grid")
        .agg(
            expr("count_if(sign = 1) AS disks"),
            expr("count_if(failed) AS failed_disks"),
            expr("sum(if(failed, log_hours, 0)) AS failed_log_hours"),
            *(
                expr(f"sum(sign * pow(log_hours - grid, {exponent})) AS {name}")
                for exponent, name in enumerate(_POWERS)
            ),
        )
    )


def model_weibull_fit(raw: DataFrame) -> DataFrame:
    """Estimate ``shape`` and ``scale_hours`` for each model with at least five failed disks."""

    def fit(sums: pd.DataFrame) -> pd.DataFrame:
        grid = sums["grid"].to_numpy()
        powers = sums[_POWERS].to_numpy()
        n_failed = sums["failed_disks"].sum()
        mean_log_hours = sums["failed_log_hours"].sum() / n_failed

        def compute_exposure_and_derivative(shape: float) -> tuple[float, float]:
            taylor_coeffs = [
                shape**j / math.factorial(j) for j in range(len(_POWERS) - 1)
            ]
            series = powers[:, :-1] @ taylor_coeffs
            series_derivative = powers[:, 1:] @ taylor_coeffs
            weights = np.exp(shape * grid)
            return weights @ series, weights @ (grid * series + series_derivative)

        # The log-likelihood is concave, so bisect on the sign of its derivative to maximize it.
        low, high = SHAPE_RANGE
        for _ in range(_BISECTIONS):
            shape = (low + high) / 2
            exposure, derivative = compute_exposure_and_derivative(shape)
            is_increasing = 1 / shape - derivative / exposure + mean_log_hours > 0
            low, high = (shape, high) if is_increasing else (low, shape)
        scale = (exposure / n_failed) ** (1 / shape)
        return pd.DataFrame(
            [(sums["model"].iloc[0], sums["disks"].sum(), n_failed, shape, scale)]
        )

    return (
        _power_sums(raw)
        .withColumn("all_failed", expr("sum(failed_disks) OVER (PARTITION BY model)"))
        .where(f"all_failed >= {MIN_FAILED_DISKS}")
        .groupBy("model")
        .applyInPandas(fit, _FIT_SCHEMA)
    )
