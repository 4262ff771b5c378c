"""Test operators on small datasets against hand-calculated results."""

import datetime

import numpy as np
import pytest

from platterwatch.operators import (
    corrections,
    correlations,
    disks,
    drilldowns,
    sensors,
    vaults,
)
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_timestamp,
    make_raw_row,
    rows_of,
)


def test_model_names_are_normalized_before_ranking(spark):
    model_failures = [
        ("AB 1", 0),
        ("AB 1", 1),
        (" ab  1 ", 1),
        ("AB\u00a01", 1),
        ("AB1", 2),
        (None, 9),
    ]
    rows = [(day(1), "S", model, failure, 1) for model, failure in model_failures]
    ranking_df = drilldowns.get_top_normalized_models(make_df(spark, "disk_days", rows))
    assert rows_of(ranking_df) == [("AB 1", 3, 3, 2), ("AB1", 2, 1, 0)]


def test_corrections_are_distinguished_from_resent_reports(spark):
    failures_by_disk = {
        "once": [1],
        "again": [0, 0],
        "added": [None, 1],
        "undone": [1, 0],
        "back": [0, 1, 0],
    }
    reports = [
        (disk, failure)
        for disk, failures in failures_by_disk.items()
        for failure in failures
    ]
    feed_rows = [
        (n, make_timestamp(2), day(1), disk, "M", failure, 1)
        for n, (disk, failure) in enumerate(reports)
    ]
    summary_df = corrections.correction_summary(
        make_df(spark, "disk_feed", feed_rows * 2)
    )
    assert rows_of(summary_df) == [(day(1), 5, 4, 2, 1, 1)]


def test_capacity_is_counted_once_per_disk(spark):
    rows = [
        make_raw_row(serial_number="a", capacity_bytes=str(4 * 10**12)),
        make_raw_row(
            serial_number="a", capacity_bytes="-1", failure="1", date="2023-04-02"
        ),
        *[make_raw_row(serial_number="b", capacity_bytes=str(12 * 10**12))] * 3,
        make_raw_row(serial_number="c", failure="1"),
    ]
    losses_df = vaults.compute_capacity_losses(make_df(spark, "raw_telemetry", rows))
    assert rows_of(losses_df) == [
        (1, datetime.date(2023, 4, 1), 3, 1, 2, 16.0, 4.0, 0.25)
    ]


def test_overheating_baseline_is_lower_median_across_disks(spark):
    temperatures_by_disk = {
        "a": [20, 20, 20],
        "b": [30],
        "c": [39, 255],
        "d": [25, 40],
        "e": ["n/a"],
    }
    rows = [
        make_raw_row(serial_number=disk, temperature_c=str(temperature))
        for disk, readings in temperatures_by_disk.items()
        for temperature in readings
    ]
    overheating_df = sensors.overheating_disks(make_df(spark, "raw_telemetry", rows))
    assert rows_of(overheating_df) == [(day(1), 1, "d", 40, 30)]


def test_counter_is_compared_to_last_valid_reading_regardless_of_age(spark):
    readings = {1: "5", 2: "n/a", 200: "6", 201: "2", 202: "3"}
    rows = [
        make_raw_row(
            serial_number="a", date=str(day(day_number)), pending_sectors=sectors
        )
        for day_number, sectors in readings.items()
    ]
    increases_df = sensors.error_counter_increases(
        make_df(spark, "raw_telemetry", rows)
    )
    expected = [(day(200), 6, day(1), 5), (day(202), 3, day(201), 2)]
    assert_same_rows(increases_df.drop("serial_number", "counter"), expected)


def test_reporting_gap_is_detected_but_does_not_end_vault_assignment(spark):
    observations = [
        (1, 7, 0),
        (2, 7, 0),
        (150, 7, 1),
        (151, 9, 0),
        (151, 8, 0),
        (152, 7, 0),
    ]
    disk_days_df = make_df(
        spark,
        "disk_days",
        [
            (day(n), "a", "M", failure, vault_id)
            for n, vault_id, failure in observations
        ],
    )

    assert rows_of(disks.find_reporting_gaps(disk_days_df)) == [
        ("a", day(3), day(149), 147, True)
    ]
    expected_history = [
        (day(1), day(151), 7, 3),
        (day(151), day(152), 8, 1),
        (day(152), None, 7, 1),
    ]
    assert_same_rows(
        disks.build_vault_history(disk_days_df).drop("serial_number"), expected_history
    )


def test_correlation_is_numerically_stable_for_large_readings_across_partitions(spark):
    raw_df = spark.range(90_000, numPartitions=3).selectExpr(
        "string(999000000 + id div 1000) AS drifting",
        "string(999000000 + id div 9000 + id % 7) AS noisy",
        "'999999999' AS stuck",
    )
    row_ids = np.arange(90_000)
    expected = np.corrcoef(row_ids // 1000, row_ids // 9000 + row_ids % 7)[0, 1]
    assert sorted(
        rows_of(correlations.sensor_correlations(raw_df, raw_df.columns))
    ) == [
        ("drifting", "noisy", 90_000, pytest.approx(expected, abs=1e-7)),
        ("drifting", "stuck", 90_000, None),
        ("noisy", "stuck", 90_000, None),
    ]
