"""Test the bursts, top models and top vaults reports on inputs with known results."""

from platterwatch.operators import dashboards, reports
from platterwatch.sources import tables
from tests.support import assert_same_rows, day, make_df, make_timestamp, rows_of


def failures(count, date=None, vault=1, model="M"):
    return [(date or day(1), f"S{n}", model, 1, vault) for n in range(count)]


def test_bursts_require_two_to_four_failures(spark):
    rows = [row for size in range(1, 6) for row in failures(size, vault=size)]
    rows += failures(2, day(2), vault=None) + [(day(1), "S", "M", None, 2)]
    assert rows_of(reports.vault_day_failures(make_df(spark, "disk_days", rows))) == [
        (day(1), 4, 4),
        (day(1), 3, 3),
        (day(1), 2, 2),
        (day(2), None, 2),
    ]


def test_burst_size_zero_returns_days_without_failures(spark):
    rows = [
        (day(1), "S", "M", 0, 1),
        (day(1), "S", "M", None, 2),
        *failures(1, vault=3),
    ]
    assert rows_of(reports.bursts(make_df(spark, "disk_days", rows), sizes=[0])) == [
        (day(1), 1, 0)
    ]


def test_top_models_breaks_ties_by_name_ascending(spark):
    rows = [row for name in "kjihgfedcba" for row in failures(1, model=name)]
    ranking_df = reports.top_models(
        make_df(spark, "disk_days", rows + failures(1, model="k"))
    )
    assert rows_of(ranking_df) == [("k", 2), *((name, 1) for name in "abcdefghi")]


def test_vaults_without_failures_rank_last_or_are_excluded(spark):
    rows = [
        (day(1), "S", "M", None, 1),
        (day(1), "S", "M", 0, 2),
        (day(1), "S", "Z", 0, 3),
    ]
    rows += failures(2, vault=3, model="B,1") + failures(1, vault=3, model="A")
    disk_days_df = make_df(spark, "disk_days", rows + failures(1, vault=None))

    assert rows_of(reports.top_vaults(disk_days_df)) == [
        (3, 3, "A,B,1"),
        (None, 1, ""),
        (2, 0, ""),
        (1, None, ""),
    ]
    failing_vaults_df = reports.top_vaults(
        disk_days_df, failing_only=True, as_array=True
    )
    assert rows_of(failing_vaults_df) == [(3, 3, ["A", "B,1"]), (None, 1, [])]


def test_preaggregation_preserves_results(spark, awkward_tables):
    disk_days_df = tables.disk_days(spark, awkward_tables)
    preaggregated_results = reports.build_published_results(
        reports.preaggregate(disk_days_df)
    )
    for name, expected_df in reports.build_published_results(disk_days_df).items():
        assert rows_of(preaggregated_results[name]) == rows_of(expected_df)


def test_dashboard_panels_apply_view_filters(spark):
    rows = (
        failures(2, day(1), 1, "A")
        + failures(3, day(5), 1, "B")
        + failures(3, day(5), 2, "C")
    )
    results = reports.build_published_results(make_df(spark, "disk_days", rows))

    def make_view(dashboard, **filters):
        return dashboards.single_view(spark, dashboard, **filters)

    series_df = dashboards.vault_series(
        results, make_view(reports.VAULT_DAYS, time_from=make_timestamp(1, 22))
    )
    assert_same_rows(series_df, [(1, make_timestamp(5), 3)] * 2)
    models_df = dashboards.model_bars(
        results, make_view(reports.TOP_MODELS, models=["B", "B", "b", None])
    )
    assert_same_rows(models_df, [(1, "B", 3)])
    vaults_df = dashboards.vault_bars(
        results, make_view(reports.TOP_VAULTS, vaults=[1, 2], models=["A"])
    )
    assert_same_rows(vaults_df, [(1, 1, 5, ["A", "B"])])
    assert dashboards.vault_bars(
        results, make_view(reports.TOP_VAULTS, vaults=[])
    ).isEmpty()
