"""Disk lifecycle queries."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators import disks
from platterwatch.queries import sql_parts as sql
from platterwatch.sources import tables


def disk_vault_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each disk's vault assignments with validity intervals (SCD Type 2).

    Supports point-in-time joins from events to vaults. ``valid_to`` is exclusive, and null for the
    latest assignment.

    Columns: serial_number, valid_from, valid_to, vault_id, days_reported
    """
    return disks.build_vault_history(tables.disk_days(spark, folder))


DISK_VAULT_HISTORY_SQL = f"""
    WITH days AS (
        SELECT serial_number, date, min(vault_id) AS vault_id
        FROM {sql.KEYED_DISK_DAYS} WHERE vault_id IS NOT NULL GROUP BY ALL),
    stays AS (
        SELECT serial_number, vault_id, stay, min(date) AS valid_from, count(*) AS days_reported
        FROM (SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY date)
                  - row_number() OVER (PARTITION BY serial_number, vault_id ORDER BY date) AS stay
              FROM days)
        GROUP BY ALL)
    SELECT serial_number, valid_from,
           lead(valid_from) OVER (PARTITION BY serial_number ORDER BY valid_from) AS valid_to,
           vault_id, days_reported
    FROM stays"""


def disk_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of missing dates between each disk's consecutive reports.

    Gaps understate service time, and a disk that reports a failure right after a gap may have
    failed earlier.

    Columns: serial_number, gap_start, gap_end, missing_days, failed_on_return
    """
    return disks.find_reporting_gaps(tables.disk_days(spark, folder))


DISK_REPORTING_GAPS_SQL = f"""
    SELECT serial_number,
           lag(date) OVER (PARTITION BY serial_number ORDER BY date) + 1 AS gap_start,
           date - 1 AS gap_end, (date - gap_start)::INTEGER AS missing_days, failed_on_return
    FROM (SELECT serial_number, date, coalesce(max(failure) > 0, false) AS failed_on_return
          FROM {sql.KEYED_DISK_DAYS} GROUP BY ALL)
    QUALIFY missing_days > 0"""


def disk_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the disk inventory: each disk's model, service period and status.

    Also exposes data quality issues: disks with multiple models, and disks that keep reporting
    after a failure.

    Columns: serial_number, model, n_models, first_date, last_date, days_reported, failure_date,
    status
    """
    return disks.compute_disk_lifetimes(tables.disk_days(spark, folder))


DISK_LIFETIMES_SQL = f"""
    SELECT *, CASE WHEN failure_date = last_date THEN 'failed'
                   WHEN failure_date < last_date THEN 'reported_after_failure'
                   WHEN max(last_date) OVER () - last_date <= 7 THEN 'active'
                   ELSE 'retired' END AS status
    FROM ({sql.disk_inventory(sql.KEYED_DISK_DAYS)})"""


def daily_fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of reporting, new, failed and retired disks.

    Puts failure counts in context as the fleet size changes.

    Columns: date, disks, new_disks, failed_disks, retired_disks, failed_to_date
    """
    return disks.daily_fleet_summary(tables.disk_days(spark, folder))


DAILY_FLEET_SUMMARY_SQL = f"""
    WITH days AS (
        SELECT date, count(*) AS disks, count(*) FILTER (date = first_date) AS new_disks,
               count(*) FILTER (date = failure_date) AS failed_disks,
               count(*) FILTER (date = last_date AND failure_date IS NULL
                   AND date < (SELECT max(date) FROM {sql.KEYED_DISK_DAYS})) AS retired_disks
        FROM (SELECT DISTINCT serial_number, date FROM {sql.KEYED_DISK_DAYS})
        JOIN ({sql.disk_inventory(sql.KEYED_DISK_DAYS)}) USING (serial_number)
        GROUP BY date)
    SELECT *, (sum(failed_disks) OVER (ORDER BY date))::BIGINT AS failed_to_date FROM days"""


def replacement_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of days from each failure until the next disk was added to the vault.

    A vault has reduced redundancy until then. ``wait_days`` is null if no disk has been added yet.

    Columns: vault_id, serial_number, failure_date, next_serial, wait_days
    """
    return disks.replacement_waits(tables.disk_days(spark, folder))


REPLACEMENT_WAITS_SQL = f"""
    WITH stays AS (
        SELECT vault_id, serial_number, min(date) AS arrival,
               min(date) FILTER (failure > 0) AS failure_date
        FROM {sql.KEYED_DISK_DAYS} WHERE vault_id IS NOT NULL GROUP BY ALL)
    SELECT failed.vault_id, failed.serial_number, failed.failure_date,
           first(later.serial_number ORDER BY later.arrival, later.serial_number) AS next_serial,
           min(later.arrival - failed.failure_date)::INTEGER AS wait_days
    FROM stays AS failed
    LEFT JOIN stays AS later
      ON later.vault_id = failed.vault_id AND later.arrival > failed.failure_date
    WHERE failed.failure_date IS NOT NULL GROUP BY ALL"""
