"""Test that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pytest

from platterwatch.operators import sketches
from platterwatch.queries import estimates
from platterwatch.queries import sql_parts as sql
from tests.support import rows_of, run_sql


def test_approx_distinct_disk_counts_are_within_five_percent(spark, any_tables):
    exact_counts = run_sql(
        f"""SELECT model, date_trunc('month', date)::DATE AS month, count(*),
                   count(DISTINCT serial_number)
            FROM {sql.KEYED_DISK_DAYS} GROUP BY model, ROLLUP (month)""",
        any_tables,
    )
    estimated_rows = rows_of(estimates.approx_distinct_disks(spark, any_tables))
    estimated_counts = {row[:2]: row[2:] for row in estimated_rows}
    assert len(estimated_counts) == exact_counts.num_rows
    for model, month, report_count, disk_count in rows_of(exact_counts):
        assert estimated_counts[model, month][0] == report_count
        assert abs(estimated_counts[model, month][1] - disk_count) <= max(
            2, 0.05 * disk_count
        )


def test_large_fleet_sketch_has_bounded_size_and_counts_distinct_disks(spark):
    fleet_df = spark.range(400_000).selectExpr(
        "'M' AS model",
        "string(id) AS serial_number",
        "explode(array(DATE '2023-03-31', DATE '2023-04-01')) AS date",
    )
    sketches_df = sketches.build_disk_sketches(fleet_df)
    one_byte_per_register = pytest.approx(2**sketches.SKETCH_BITS, abs=64)
    assert [len(row.sketch) for row in sketches_df.collect()] == [
        one_byte_per_register
    ] * 2
    for row in sketches.estimate_distinct_disks(sketches_df).collect():
        assert abs(row.approx_disks / 400_000 - 1) < 0.05


def test_approx_quantiles_are_observed_values_within_rank_error(spark, any_tables):
    readings_sql = " UNION ALL ".join(
        f"SELECT model, '{sensor}' AS sensor, {sql.parse_reading(sensor)} AS value FROM raw_telemetry"
        for sensor in sketches.QUANTILE_SENSORS
    )
    grouped_sql = f"""SELECT model, sensor, list(value) FROM ({readings_sql})
                 WHERE value IS NOT NULL GROUP BY ALL"""
    readings_by_group = {
        row[:2]: np.array(row[2]) for row in rows_of(run_sql(grouped_sql, any_tables))
    }

    estimated_rows = rows_of(estimates.approx_sensor_quantiles(spark, any_tables))
    assert len(estimated_rows) == len(readings_by_group)
    for model, sensor, n, *quantiles in estimated_rows:
        values = readings_by_group[model, sensor]
        assert n == len(values)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.005) * n + 1
            assert (values <= estimate).sum() >= (probability - 0.005) * n - 1
