"""Change point detection: segments of constant failure rate per model and per vault.

Daily failures are modeled as Poisson counts, with the number of reports as exposure. The optimal
segmentation under a fixed penalty per segment is found exactly with PELT (Killick et al., "Optimal
Detection of Changepoints With a Linear Computational Cost", 2012).
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, expr, inline, lag, pandas_udf

from platterwatch.operators.rates import ANNUALIZED_PERCENT_FACTOR, compute_exposure

# Each additional segment must reduce the deviance by PENALTY * log(number of days).
PENALTY = 3.0

_SERIES_KEY = ["kind", "model", "vault_id"]


def _period_starts(reports_col: str, failures_col: str, penalty: float) -> Column:
    """Return an array column holding the start index of each day's segment."""

    def segment_series(reports: np.ndarray, failures: np.ndarray) -> np.ndarray:
        segment_penalty = penalty * np.log(len(reports))
        # Splitting between two zero-failure days never lowers the cost, so most splits are skipped.
        splits = np.flatnonzero(np.r_[True, failures[:-1] + failures[1:] > 0, True])
        cum_reports = np.r_[0, reports.cumsum()][splits]
        cum_failures = np.r_[0, failures.cumsum()][splits]

        # Per split point: the minimum cost of the preceding days and their last segment's start.
        min_cost = np.zeros(len(splits))
        last_start = np.zeros(len(splits), dtype=int)
        starts = np.array([0])
        for end in range(1, len(splits)):
            n_failures = cum_failures[end] - cum_failures[starts]
            rate = np.maximum(n_failures, 1) / (cum_reports[end] - cum_reports[starts])
            costs = min_cost[starts] - 2 * n_failures * np.log(rate)
            min_cost[end], last_start[end] = (
                costs.min() + segment_penalty,
                starts[costs.argmin()],
            )
            starts = np.append(starts[costs <= min_cost[end]], end)

        segment_starts = np.zeros(len(reports), dtype=np.int32)
        end = len(splits) - 1
        while end > 0:
            start = last_start[end]
            segment_starts[splits[start] : splits[end]] = splits[start]
            end = start
        return segment_starts

    @pandas_udf("array<int>")
    def segment_series_udf(reports: pd.Series, failures: pd.Series) -> pd.Series:
        return pd.Series(map(segment_series, reports, failures), dtype=object)

    return segment_series_udf(reports_col, failures_col)


def failure_rate_change_points(
    disk_days: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Return segments per model and vault, with current and previous annualized failure rates.

    Each collected series has one element per calendar day, regardless of the number of disks.
    """
    stack_expr = "stack(2, 'model', model, null, 'vault', null, vault_id) AS (kind, model, vault_id)"
    unpivoted = (
        disk_days.where("date IS NOT NULL")
        .selectExpr("date", "failure", stack_expr)
        .where("model IS NOT NULL OR vault_id IS NOT NULL")
    )
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("start_date")
    return (
        compute_exposure(unpivoted, *_SERIES_KEY, "date")
        .groupBy(*_SERIES_KEY)
        .agg(expr("sort_array(collect_list(struct(date, reports, failures))) AS day"))
        .withColumn("period", _period_starts("day.reports", "day.failures", penalty))
        .select(*_SERIES_KEY, inline(arrays_zip("day", "period")))
        .groupBy(*_SERIES_KEY, "period")
        .agg(
            F.min("day.date").alias("start_date"),
            F.max("day.date").alias("end_date"),
            F.sum("day.reports").alias("reports"),
            F.sum("day.failures").alias("failures"),
        )
        .withColumn(
            "afr_pct", expr(f"{ANNUALIZED_PERCENT_FACTOR}D * failures / reports")
        )
        .withColumn("previous_afr_pct", lag("afr_pct").over(series_window))
        .drop("period")
    )
