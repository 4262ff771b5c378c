"""Pairwise correlations of sensor readings, each over the rows where both values are valid.

Spark's ``corr`` fails on a constant column and would recompute a column's variance for every pair.
Instead, each reading is split into whole millions and a remainder, and rows are grouped by their
millions, which are null for an unparseable value. All pairs share a group's means and variances,
and large readings lose no precision. The groups are then merged by the law of total covariance.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    covar_pop,
    expr,
    inline,
    lit,
    struct,
    var_pop,
    when,
)

from platterwatch.functions.parsing import parse_reading
from platterwatch.schemas import ERROR_COUNTERS
from platterwatch.scratch import materialize

CORRELATED_COLUMNS = ("failure", "power_on_hours", "temperature_c", *ERROR_COUNTERS)

_PAIR_KEY = ["column_a", "column_b"]
_MILLION = 1_000_000
# The sum of squared deviations of integers is either 0 or at least 1/2. Anything below this
# threshold is floating-point error on a constant column.
_MIN_SPREAD = 0.25


def _moments(a: str, b: str) -> Column:
    """Aggregate a column pair's moments within a group; ``n`` is 0 if either column is null."""
    covariance = covar_pop(f"{a}_rest", f"{b}_rest")
    return struct(
        lit(a).alias("column_a"),
        lit(b).alias("column_b"),
        when(covariance.isNull(), 0).otherwise(count("*")).alias("n"),
        expr(f"{a}_millions * {_MILLION} + avg({a}_rest) AS mean_a"),
        expr(f"{b}_millions * {_MILLION} + avg({b}_rest) AS mean_b"),
        var_pop(f"{a}_rest").alias("variance_a"),
        var_pop(f"{b}_rest").alias("variance_b"),
        covariance.alias("covariance"),
    )


def _moments_by_group(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute :func:`_moments` for every group and column pair."""
    # An all-null row affects no statistics, but ensures every pair appears even for empty input.
    null_row = raw.sparkSession.range(1, numPartitions=1).select()
    return (
        raw.select(*(parse_reading(name).alias(name) for name in columns))
        .selectExpr(
            *(f"{name} div {_MILLION} AS {name}_millions" for name in columns),
            *(f"double({name} % {_MILLION}) AS {name}_rest" for name in columns),
        )
        .unionByName(null_row, allowMissingColumns=True)
        .groupBy(*(f"{name}_millions" for name in columns))
        .agg(
            inline(
                array(*(_moments(a, b) for a, b in combinations(sorted(columns), 2)))
            )
        )
    )


def sensor_correlations(
    raw: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Return the Pearson correlation of each pair of ``columns``, or null if either is constant."""
    group_moments = materialize(_moments_by_group(raw, columns))
    # Safe to broadcast: one row per column pair, regardless of input size.
    global_means = group_moments.groupBy(*_PAIR_KEY).agg(
        expr("try_divide(sum(n * mean_a), sum(n)) AS centre_a"),
        expr("try_divide(sum(n * mean_b), sum(n)) AS centre_b"),
    )
    both_have_variance = f"spread_a > {_MIN_SPREAD} AND spread_b > {_MIN_SPREAD}"
    correlation = f"if({both_have_variance}, joint / sqrt(spread_a * spread_b), null) AS correlation"
    return (
        group_moments.join(broadcast(global_means), _PAIR_KEY)
        .groupBy(*_PAIR_KEY)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n * (variance_a + pow(mean_a - centre_a, 2))) AS spread_a"),
            expr("sum(n * (variance_b + pow(mean_b - centre_b, 2))) AS spread_b"),
            expr(
                "sum(n * (covariance + (mean_a - centre_a) * (mean_b - centre_b))) AS joint"
            ),
        )
        .selectExpr(*_PAIR_KEY, "n", correlation)
    )
