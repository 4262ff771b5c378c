"""Test statistical models against brute-force references and synthetic data."""

import itertools
import math

import numpy as np
import pytest

from platterwatch.models import change_points, weibull
from platterwatch.queries import predictions
from platterwatch.queries import sql_parts as sql
from tests.support import assert_same_rows, day, make_df, rows_of, run_sql


def test_risk_factors_match_pandas_reference(spark, any_tables):
    pdf = run_sql(
        """SELECT model, vault_id, if(failure > 0, 1, 0) AS failed FROM disk_days
           WHERE model IS NOT NULL AND vault_id IS NOT NULL""",
        any_tables,
    ).to_pandas()
    pdf["by_vault"] = 1.0
    for _ in range(20):
        totals = pdf.groupby("model")[["failed", "by_vault"]].transform("sum")
        pdf["by_model"] = totals.failed / totals.by_vault
        totals = pdf.groupby("vault_id")[["failed", "by_model"]].transform("sum")
        pdf["by_vault"] = (totals.failed + 1) / (totals.by_model + 1)

    expected = [
        (
            "model",
            model,
            None,
            len(group),
            int(group.failed.sum()),
            group.by_model.iloc[0],
        )
        for model, group in pdf.groupby("model")
    ] + [
        (
            "vault",
            None,
            vault,
            len(group),
            int(group.failed.sum()),
            group.by_vault.iloc[0],
        )
        for vault, group in pdf.groupby("vault_id")
    ]
    assert_same_rows(predictions.model_vault_risk_factors(spark, any_tables), expected)


def weibull_by_grid_search(disks):
    entry = disks.entry.to_numpy()
    exit_ = disks.exit.to_numpy()
    failed = disks.failed.to_numpy()
    low, high = 0.2, 10.0
    for _ in range(8):
        shapes = np.linspace(low, high, 21)
        exposure = (exit_ ** shapes[:, None] - entry ** shapes[:, None]).sum(axis=1)
        log_lik = (
            failed.sum() * np.log(shapes / exposure)
            + shapes * np.log(exit_[failed]).sum()
        )
        best_idx = log_lik.argmax()
        low = shapes[max(best_idx - 1, 0)]
        high = shapes[min(best_idx + 1, 20)]
    return shapes[best_idx], (exposure[best_idx] / failed.sum()) ** (
        1 / shapes[best_idx]
    )


def test_weibull_fit_matches_grid_search(spark, any_tables):
    disks = run_sql(
        f"""SELECT model, min(power_on_hours) + 1 AS entry, max(power_on_hours) + 24 AS exit,
                   bool_or(failed) AS failed
            FROM {sql.READINGS} WHERE serial_number IS NOT NULL AND power_on_hours IS NOT NULL
            GROUP BY model, serial_number""",
        any_tables,
    ).to_pandas()
    expected = {
        model: pytest.approx(
            (len(group), group.failed.sum(), *weibull_by_grid_search(group)), rel=1e-5
        )
        for model, group in disks.groupby("model")
        if group.failed.sum() >= 5
    }
    actual = rows_of(predictions.model_weibull_fit(spark, any_tables))
    assert {row[0]: row[1:] for row in actual} == expected


def test_weibull_fit_recovers_parameters_from_left_truncated_data(spark):
    rng = np.random.default_rng(0)
    lifetimes = 30_000 * rng.weibull(3, 6000)
    entry_hours = rng.uniform(0, 30_000, 6000)
    rows = []
    for disk in np.flatnonzero(lifetimes > entry_hours):
        failed = lifetimes[disk] < entry_hours[disk] + 8000
        for hours in (
            entry_hours[disk],
            min(lifetimes[disk], entry_hours[disk] + 8000),
        ):
            rows.append((None, str(disk), "M", str(int(failed)), None, str(int(hours))))

    (fit,) = weibull.model_weibull_fit(make_df(spark, "raw_telemetry", rows)).collect()
    assert (fit.shape, fit.scale_hours) == pytest.approx((3, 30_000), rel=0.05)


def test_ranking_stability_matches_row_level_poisson_bootstrap(spark, any_tables):
    counts_sql = (
        "SELECT model, count(*) FROM disk_days WHERE failure > 0 AND model IS NOT NULL"
    )
    model_counts = rows_of(run_sql(f"{counts_sql} GROUP BY 1 ORDER BY 1", any_tables))
    actual = sorted(rows_of(predictions.model_ranking_stability(spark, any_tables)))
    assert [row[:2] for row in actual] == model_counts
    assert (
        sorted(rows_of(predictions.model_ranking_stability(spark, any_tables)))
        == actual
    )
    assert sum(row[2] for row in actual) == pytest.approx(min(10, len(model_counts)))
    assert sum(row[3] for row in actual) == pytest.approx(min(1, len(model_counts)))

    rng = np.random.default_rng(0)
    totals = np.array(
        [rng.poisson(1, (count, 20_000)).sum(axis=0) for _, count in model_counts]
    )
    ranks = np.argsort(-totals, axis=0, kind="stable").argsort(axis=0)
    for row, model_ranks in zip(actual, ranks, strict=True):
        assert row[2:] == pytest.approx(
            ((model_ranks < 10).mean(), (model_ranks == 0).mean()), abs=0.05
        )


def fit_vault_periods(spark, daily_failures, num_disks=40):
    """Segment each vault's daily failure counts into ``(first day, last day)`` periods."""
    rows = [
        (day(day_number), None, None, int(disk < failures), vault)
        for vault, series in enumerate(daily_failures)
        for day_number, failures in enumerate(series)
        for disk in range(num_disks)
    ]
    periods_df = change_points.failure_rate_change_points(
        make_df(spark, "disk_days", rows)
    )
    periods = [[] for _ in daily_failures]
    for row in periods_df.orderBy("start_date").collect():
        periods[row.vault_id].append(
            ((row.start_date - day(0)).days, (row.end_date - day(0)).days)
        )
    return periods


def test_change_points_detect_spike_without_splitting_stable_vaults(spark):
    baseline = [0, 0, 1, 0, 0] * 6
    actual = fit_vault_periods(
        spark, [baseline + [5, 7, 6, 5, 8] + baseline, baseline * 2, [0] * 20, [3]]
    )
    assert actual == [[(0, 29), (30, 34), (35, 64)], [(0, 59)], [(0, 19)], [(0, 0)]]


def test_change_points_minimize_cost_over_all_segmentations(spark):
    days, rng = 9, np.random.default_rng(0)
    all_series = rng.poisson(rng.choice([0.3, 3, 12], (12, days)))

    def cost(series, periods):
        sums = [
            (series[first : last + 1].sum(), last - first + 1)
            for first, last in periods
        ]
        deviance = -2 * sum(
            count * math.log(count / length) for count, length in sums if count
        )
        return deviance + len(periods) * change_points.PENALTY * math.log(days)

    segmentations = [
        [(start, end - 1) for start, end in itertools.pairwise((0, *breakpoints, days))]
        for num_breakpoints in range(days)
        for breakpoints in itertools.combinations(range(1, days), num_breakpoints)
    ]
    for series, actual in zip(
        all_series, fit_vault_periods(spark, all_series), strict=True
    ):
        assert cost(series, actual) == pytest.approx(
            min(cost(series, s) for s in segmentations)
        )


def test_period_totals_match_source_counts(spark, any_tables):
    periods_df = predictions.failure_rate_change_points(spark, any_tables)
    totals = (
        "count(*), count(*) FILTER (failure > 0) FROM disk_days WHERE date IS NOT NULL"
    )
    expected = run_sql(
        f"""SELECT 'model', model, NULL, {totals} AND model IS NOT NULL GROUP BY model UNION ALL
            SELECT 'vault', NULL, vault_id, {totals} AND vault_id IS NOT NULL GROUP BY vault_id""",
        any_tables,
    )
    actual_df = periods_df.groupBy("kind", "model", "vault_id").sum(
        "reports", "failures"
    )
    assert_same_rows(actual_df, rows_of(expected))
