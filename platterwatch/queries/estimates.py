"""Approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators import sketches
from platterwatch.scratch import new_folder
from platterwatch.sources import tables
from platterwatch.sources.formats import load, store


def approx_distinct_disks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct disk counts per model, by month and overall, from stored sketches.

    Sketches can be merged across any months without rescanning the reports. A null month means all
    months.

    Columns: model, month, reports, approx_disks
    """
    path = f"{new_folder(spark, 'sketches')}/disks.parquet"
    store(sketches.build_disk_sketches(tables.disk_days(spark, folder)), path)
    return sketches.estimate_distinct_disks(
        load(spark, path, sketches.DISK_SKETCH_SCHEMA)
    )


def approx_sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of each model's sensor readings.

    Useful for setting per-model alert thresholds, since normal readings vary by model.

    Columns: model, sensor, readings, p50, p90, p99
    """
    return sketches.estimate_sensor_quantiles(tables.raw_telemetry(spark, folder))


def approx_failure_hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vault and model combinations that account for at least 0.2% of all failures.

    These heavy hitters are where a repair campaign has the most impact.

    Columns: vault_id, model, approx_failures, total_failures
    """
    return sketches.find_failure_hot_spots(tables.disk_days(spark, folder))


APPROX_FAILURE_HOT_SPOTS_SQL = """
    SELECT vault_id, model, count(*) AS approx_failures,
           (sum(count(*)) OVER ())::BIGINT AS total_failures
    FROM disk_days WHERE failure > 0 AND vault_id IS NOT NULL AND model IS NOT NULL
    GROUP BY vault_id, model QUALIFY approx_failures >= 0.002 * total_failures"""
