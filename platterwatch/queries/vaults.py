"""Queries that analyze each vault over time."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators import vaults
from platterwatch.queries import sql_parts as sql
from platterwatch.sources import tables


def vault_reporting_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find vault-days where most or all telemetry is missing.

    A vault that does not report looks healthy, so its failure counts are unreliable on these days.

    Columns: vault_id, date, disks, usual_disks
    """
    return vaults.find_reporting_outages(tables.disk_days(spark, folder))


VAULT_REPORTING_OUTAGES_SQL = f"""
    WITH reported AS (
        SELECT vault_id, date, count(DISTINCT serial_number) AS seen
        FROM {sql.KEYED_DISK_DAYS} WHERE vault_id IS NOT NULL GROUP BY ALL),
    calendar AS (
        SELECT vault_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM reported GROUP BY vault_id)
    SELECT vault_id, date, coalesce(seen, 0) AS disks,
           max(seen) OVER (PARTITION BY vault_id ORDER BY date
                           ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_disks
    FROM calendar LEFT JOIN reported USING (vault_id, date) QUALIFY disks < usual_disks / 2"""


def vault_rolling_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vault's rolling seven-day failure count.

    Captures sustained problems, such as one failure per day, that never reach the burst threshold.

    Columns: vault_id, date, failures, failures_7d, reports_7d, failures_to_date
    """
    return vaults.compute_rolling_failures(tables.disk_days(spark, folder))


VAULT_ROLLING_FAILURES_SQL = """
    WITH days AS (
        SELECT vault_id, date, coalesce(sum(failure), 0)::BIGINT AS failures, count(*) AS reports
        FROM disk_days GROUP BY ALL)
    SELECT day.vault_id, day.date, day.failures,
           (sum(past.failures) FILTER (day.date - past.date < 7))::BIGINT AS failures_7d,
           (sum(past.reports) FILTER (day.date - past.date < 7))::BIGINT AS reports_7d,
           sum(past.failures)::BIGINT AS failures_to_date
    FROM days AS day JOIN days AS past ON past.vault_id = day.vault_id AND past.date <= day.date
    GROUP BY ALL"""


def vault_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Group each vault's consecutive days with failures into incidents.

    Failures on consecutive days often share a root cause and are best investigated together.

    Columns: vault_id, start_date, end_date, days, failures, disks, models
    """
    return vaults.find_failure_streaks(tables.disk_days(spark, folder))


VAULT_FAILURE_STREAKS_SQL = """
    SELECT vault_id, min(date) AS start_date, max(date) AS end_date,
           count(DISTINCT date)::INTEGER AS days, sum(failure)::BIGINT AS failures,
           count(DISTINCT serial_number) AS disks,
           coalesce(list(DISTINCT model ORDER BY model) FILTER (model IS NOT NULL), []) AS models
    FROM (SELECT *, date - (dense_rank() OVER (PARTITION BY vault_id ORDER BY date))::INT AS streak
          FROM disk_days WHERE failure > 0 AND vault_id IS NOT NULL AND date IS NOT NULL)
    GROUP BY vault_id, streak"""


def vault_capacity_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the capacity lost to failures per vault and month, in terabytes.

    Lost capacity must be rebuilt, and failure counts do not show that larger disks take longer.

    Columns: vault_id, month, disks, unsized_disks, failed_disks, installed_tb, lost_tb, lost_share
    """
    return vaults.compute_capacity_losses(tables.raw_telemetry(spark, folder))


VAULT_CAPACITY_LOSSES_SQL = f"""
    WITH disks AS (
        SELECT {sql.parse_vault_id()} AS vault_id, date_trunc('month', {sql.parse_date()})::DATE AS month,
               serial_number, max({sql.parse_integer("failure", "INTEGER")}) > 0 AS failed,
               max(try_cast(regexp_extract(capacity_bytes, '^[0-9]{{1,15}}$') AS BIGINT)) AS bytes
        FROM raw_telemetry GROUP BY ALL)
    SELECT vault_id, month, count(*) AS disks, count(*) - count(bytes) AS unsized_disks,
           count(*) FILTER (failed) AS failed_disks, coalesce(sum(bytes), 0) / 1e12 AS installed_tb,
           coalesce(sum(bytes) FILTER (failed), 0) / 1e12 AS lost_tb,
           lost_tb / nullif(installed_tb, 0) AS lost_share
    FROM disks WHERE vault_id IS NOT NULL AND month IS NOT NULL AND serial_number IS NOT NULL
    GROUP BY vault_id, month"""


def vault_exchange_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of vaults linked by disk moves, with their failure totals.

    Worn disks retain their failure risk when moved, so linked vaults are not independent.
    ``group_id`` is the smallest vault ID in the component.

    Columns: vault_id, group_id, group_vaults, group_failures
    """
    return vaults.find_connected_vault_groups(tables.disk_days(spark, folder))


VAULT_EXCHANGE_GROUPS_SQL = """
    WITH RECURSIVE stays AS (
        SELECT vault_id, serial_number, coalesce(sum(failure), 0) AS failures
        FROM disk_days WHERE vault_id IS NOT NULL GROUP BY ALL),
    links AS (
        SELECT DISTINCT a.vault_id AS here, b.vault_id AS there
        FROM stays AS a JOIN stays AS b USING (serial_number)),
    reach (vault_id, reached) AS (
        SELECT vault_id, vault_id FROM stays
        UNION SELECT vault_id, there FROM reach JOIN links ON reached = here)
    SELECT vault_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_vaults,
           (sum(sum(failures)) OVER (PARTITION BY group_id))::BIGINT AS group_failures
    FROM stays JOIN (SELECT vault_id, min(reached) AS group_id FROM reach GROUP BY ALL)
         USING (vault_id)
    GROUP BY vault_id, group_id"""
