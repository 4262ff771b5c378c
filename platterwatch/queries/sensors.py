"""Queries over disk health sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators import correlations, sensors
from platterwatch.queries import sql_parts as sql
from platterwatch.sources import tables

_DATED = f"(SELECT * FROM {sql.READINGS} WHERE serial_number IS NOT NULL AND date IS NOT NULL)"
_COUNTER_DAYS = f"""(
    SELECT serial_number, counter, date, max(value) AS reading
    FROM {_DATED}
    UNPIVOT (value FOR counter IN (reallocated_sectors, pending_sectors, uncorrectable_errors))
    GROUP BY ALL)"""


def power_on_hours_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles of power-on hours for failed and non-failed disks.

    Shows whether failures are concentrated in older disks.

    Columns: failed, disks, min_hours, p25, p50, p75, max_hours
    """
    return sensors.power_on_hours_quartiles(tables.raw_telemetry(spark, folder))


POWER_ON_HOURS_QUARTILES_SQL = f"""
    WITH per_disk AS (
        SELECT bool_or(failed) AS failed, max(power_on_hours) AS hours
        FROM {sql.READINGS} WHERE serial_number IS NOT NULL GROUP BY serial_number)
    SELECT failed, len(sorted) AS disks, sorted[1] AS min_hours,
           sorted[ceil(0.25 * disks)::BIGINT] AS p25, sorted[ceil(0.5 * disks)::BIGINT] AS p50,
           sorted[ceil(0.75 * disks)::BIGINT] AS p75, sorted[-1] AS max_hours
    FROM (SELECT failed, list(hours ORDER BY hours) AS sorted
          FROM per_disk WHERE hours IS NOT NULL GROUP BY failed)"""


def overheating_disks(spark: SparkSession, folder: str) -> DataFrame:
    """Find disks that ran at least 10 degrees Celsius above their vault's daily median.

    Ambient temperature affects all disks equally, so comparing with the vault median isolates a
    faulty disk or slot.

    Columns: date, vault_id, serial_number, temperature_c, vault_median
    """
    return sensors.overheating_disks(tables.raw_telemetry(spark, folder))


OVERHEATING_DISKS_SQL = f"""
    WITH per_disk AS (
        SELECT date, vault_id, serial_number, max(temperature_c)::INTEGER AS temperature_c
        FROM {_DATED} WHERE temperature_c <= 100 GROUP BY ALL),
    medians AS (
        SELECT date, vault_id,
               list(temperature_c ORDER BY temperature_c)[(count(*) + 1) // 2] AS vault_median
        FROM per_disk GROUP BY date, vault_id)
    SELECT * FROM per_disk JOIN medians USING (date, vault_id)
    WHERE temperature_c - vault_median >= 10"""


def error_counter_increases(spark: SparkSession, folder: str) -> DataFrame:
    """Find every increase in a disk's error counters relative to the previous reading.

    An increase is a more timely warning signal than a counter that has long been high.

    Columns: serial_number, counter, date, reading, previous_date, previous_reading
    """
    return sensors.error_counter_increases(tables.raw_telemetry(spark, folder))


ERROR_COUNTER_INCREASES_SQL = f"""
    SELECT *, lag(date) OVER in_time AS previous_date, lag(reading) OVER in_time AS previous_reading
    FROM {_COUNTER_DAYS} WINDOW in_time AS (PARTITION BY serial_number, counter ORDER BY date)
    QUALIFY reading > previous_reading"""


def warning_signs_before_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate how well a non-zero error counter predicts failure within a week.

    Shows whether a single counter justifies replacement. ``hit_rate`` is the precision of the
    warnings, and ``recall`` is the fraction of pre-failure disk-days (``doomed``) with a warning.

    Columns: counter, n_disk_days, warned, doomed, hits, hit_rate, recall
    """
    return sensors.evaluate_warning_signals(tables.raw_telemetry(spark, folder))


WARNING_SIGNS_BEFORE_FAILURE_SQL = f"""
    WITH failures AS (SELECT serial_number, date FROM {_DATED} WHERE failed),
    judged AS (
        SELECT counter, reading > 0 AS is_warned,
               EXISTS (SELECT 1 FROM failures WHERE failures.serial_number = day.serial_number
                       AND failures.date - day.date BETWEEN 0 AND 6) AS is_doomed
        FROM {_COUNTER_DAYS} AS day WHERE date + 6 <= (SELECT max(date) FROM {_DATED}))
    SELECT counter, count(is_warned) AS n_disk_days, count(*) FILTER (is_warned) AS warned,
           count(*) FILTER (is_doomed) AS doomed, count(*) FILTER (is_warned AND is_doomed) AS hits,
           hits / nullif(warned, 0) AS hit_rate, hits / nullif(doomed, 0) AS recall
    FROM unnest(['reallocated_sectors', 'pending_sectors', 'uncorrectable_errors']) AS t(counter)
    LEFT JOIN judged USING (counter) GROUP BY counter"""


def sensor_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet-wide pairwise correlations among the sensor readings and the failure flag.

    Helps identify which readings to monitor and which are redundant.

    Columns: column_a, column_b, n, correlation
    """
    return correlations.sensor_correlations(tables.raw_telemetry(spark, folder))


SENSOR_CORRELATIONS_SQL = f"WITH numbers AS MATERIALIZED {sql.READINGS} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
               if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL)
               AS correlation
        FROM numbers WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in correlations.CORRELATED_COLUMNS
    for b in correlations.CORRELATED_COLUMNS
    if a < b
)
