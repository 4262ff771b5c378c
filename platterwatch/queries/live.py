"""Streaming queries that replay the stored feed until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.queries import sql_parts as sql
from platterwatch.scratch import new_folder
from platterwatch.sources import tables
from platterwatch.streaming import fleet, incidents, ingest, publishing, rankings
from platterwatch.streaming.job import StreamJob
from platterwatch.streaming.replay import replay_feed, replay_rows

_FAILURES = (
    f"(SELECT * FROM {sql.DISTINCT_REPORTS} WHERE failure > 0 AND vault_id IS NOT NULL)"
)


def _run_job_on_feed(
    job_type: type[StreamJob], spark: SparkSession, folder: str
) -> DataFrame:
    return replay_feed(
        job_type(spark, new_folder(spark, "job")), tables.disk_feed(spark, folder)
    )


def stream_vault_day_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally maintain the failure bursts: vault-days with 2, 3 or 4 failures.

    A late-arriving report can create a burst, or remove one by raising its count above four.

    Columns: date, vault_id, count
    """
    return _run_job_on_feed(rankings.LiveBursts, spark, folder)


STREAM_VAULT_DAY_FAILURES_SQL = sql.bursts(sql.DISTINCT_REPORTS)


def stream_top_models_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten models by failure count, applying corrections from the feed.

    Only the latest report per disk and day is counted, so retracted failures are removed from the
    ranking.

    Columns: position, model, failures_count
    """
    return _run_job_on_feed(rankings.CorrectedTopModels, spark, folder)


STREAM_TOP_MODELS_CORRECTED_SQL = f"""
    WITH counting AS (SELECT model, coalesce(failure, 0) AS failure FROM {sql.LATEST_REPORTS})
    SELECT row_number() OVER ({sql.ranking_order("model")})::INTEGER AS position, *
    FROM ({sql.top_models("counting")})"""


def stream_top_vaults(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally maintain the top ten vaults by failure count, with their failed models.

    Keeps the dashboard current between batch runs. Replayed reports are deduplicated.

    Columns: vault_id, failures_count, list_of_models
    """
    return _run_job_on_feed(rankings.LiveTopVaults, spark, folder)


STREAM_TOP_VAULTS_SQL = sql.top_vaults(sql.DISTINCT_REPORTS)


def stream_corrections_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the three published results while merging the feed into the stored history.

    Corrections, including retractions of published rows, reach the dashboards in the micro-batch
    they arrive in.

    Columns: result, date, vault_id, model, failures, list_of_models
    """
    job = publishing.CorrectionPublishing(spark, new_folder(spark, "job"))
    job.begin_with(tables.disk_days(spark, folder))
    return replay_feed(job, tables.disk_feed(spark, folder))


STREAM_CORRECTIONS_TO_REPORTS_SQL = f"""
    SELECT * EXCLUDE (position) FROM ({sql.stacked_results(sql.MERGED_DISK_DAYS)})"""


def stream_sliding_vault_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten vaults by failure count in each three-day sliding window.

    Highlights recent problems that an all-time ranking hides. Late-arriving reports update the
    windows they belong to.

    Columns: window_start, position, vault_id, failures, disks
    """
    return _run_job_on_feed(rankings.SlidingVaultRanking, spark, folder)


STREAM_SLIDING_VAULT_RANKING_SQL = f"""
    SELECT window_start,
           row_number() OVER (
               PARTITION BY window_start ORDER BY sum(failure) DESC, vault_id)::INTEGER AS position,
           vault_id, sum(failure)::BIGINT AS failures, count(DISTINCT serial_number) AS disks
    FROM (SELECT *, unnest([date, date - 1, date - 2]) AS window_start
          FROM {_FAILURES} WHERE date IS NOT NULL)
    GROUP BY window_start, vault_id QUALIFY position <= 10"""


def stream_vault_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per vault and day when a second distinct disk fails.

    A single failure is routine, but a second needs investigation. ``report_id`` and ``alert_at``
    come from the second disk's report.

    Columns: date, vault_id, first_serial, second_serial, report_id, alert_at
    """
    return _run_job_on_feed(incidents.VaultAlerts, spark, folder)


STREAM_VAULT_ALERTS_SQL = f"""
    SELECT DISTINCT ON (date, vault_id)
           date, vault_id, first_serial, serial_number AS second_serial, report_id,
           received_at AS alert_at
    FROM (SELECT *, first_value(serial_number) OVER (
                 PARTITION BY date, vault_id ORDER BY received_at, report_id) AS first_serial
          FROM {_FAILURES} WHERE date IS NOT NULL AND serial_number IS NOT NULL)
    WHERE serial_number != first_serial ORDER BY received_at, report_id"""


def stream_failure_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each vault's failure reports into incidents, using a 36-hour inactivity gap.

    Allows one ticket per incident instead of one per report.

    Columns: vault_id, first_at, last_at, reports, disks
    """
    return _run_job_on_feed(incidents.FailureSessions, spark, folder)


STREAM_FAILURE_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, received_at > lag(received_at) OVER (
                   PARTITION BY vault_id ORDER BY received_at) + INTERVAL 36 HOURS AS opens
        FROM {_FAILURES})
    SELECT vault_id, min(received_at) AS first_at, max(received_at) AS last_at,
           count(*) AS reports, count(DISTINCT serial_number) AS disks
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vault_id ORDER BY received_at) AS run
          FROM marked)
    GROUP BY vault_id, run"""


def stream_disk_status(spark: SparkSession, folder: str) -> DataFrame:
    """Track the latest status of each disk: failed, silent or reporting.

    A dead disk may never report its failure, so it is marked silent after three days without a
    report.

    Columns: serial_number, last_date, model, vault_id, status
    """
    return _run_job_on_feed(fleet.DiskStatus, spark, folder)


STREAM_DISK_STATUS_SQL = f"""
    SELECT serial_number, date AS last_date, model, vault_id,
           CASE WHEN failure > 0 THEN 'failed' WHEN max(date) OVER () - date >= 3 THEN 'silent'
                ELSE 'reporting' END AS status
    FROM {sql.LATEST_REPORTS} QUALIFY date = max(date) OVER (PARTITION BY serial_number)"""


def stream_route_late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Count timely, late, early and undated reports per arrival date.

    Shows how long it takes for a day's data to be complete, and exposes clock skew.

    Columns: arrival_date, route, reports, failures, max_delay_days
    """
    return _run_job_on_feed(ingest.ReportRouting, spark, folder)


STREAM_ROUTE_LATE_REPORTS_SQL = f"""
    SELECT received_at::DATE AS arrival_date,
           CASE WHEN delay < 0 THEN 'early' WHEN delay <= 1 THEN 'timely' WHEN delay > 1 THEN 'late'
                ELSE 'undated' END AS route,
           count(*) AS reports, coalesce(sum(failure), 0)::BIGINT AS failures,
           max(delay)::INTEGER AS max_delay_days
    FROM (SELECT *, received_at::DATE - date AS delay FROM {sql.DISTINCT_REPORTS}) GROUP BY ALL"""


def stream_new_and_moved_disks(spark: SparkSession, folder: str) -> DataFrame:
    """Find disks in the feed that are new or have changed vault relative to the stored history.

    These disks require an inventory update.

    Columns: serial_number, vault_id, known_vault, kind, first_date, reports
    """
    job = fleet.NewAndMovedDisks(spark, new_folder(spark, "job"))
    job.begin_with(tables.disk_days(spark, folder))
    return replay_feed(job, tables.disk_feed(spark, folder))


STREAM_NEW_AND_MOVED_DISKS_SQL = f"""
    WITH known AS (
        SELECT serial_number, first(vault_id ORDER BY date DESC, vault_id) AS known_vault
        FROM {sql.KEYED_DISK_DAYS} WHERE vault_id IS NOT NULL GROUP BY ALL)
    SELECT serial_number, vault_id, known_vault, if(known_vault IS NULL, 'new', 'moved') AS kind,
           min(date) AS first_date, count(*) AS reports
    FROM {sql.DISTINCT_REPORTS} LEFT JOIN known USING (serial_number)
    WHERE serial_number IS NOT NULL AND date IS NOT NULL AND vault_id IS NOT NULL
      AND known_vault IS DISTINCT FROM vault_id
    GROUP BY ALL"""


def stream_vault_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily temperature statistics per vault from the raw telemetry stream.

    Helps detect cooling problems before disks start to fail.

    Columns: date, vault_id, readings, min_c, max_c, mean_c, stddev_c
    """
    job = fleet.VaultTemperatures(spark, new_folder(spark, "job"))
    raw_df = tables.raw_telemetry(spark, folder)
    return replay_rows(job, raw_df.select("date", "vault_id", "temperature_c"))


STREAM_VAULT_TEMPERATURES_SQL = f"""
    SELECT date, vault_id, count(*) AS readings, min(temperature_c)::INTEGER AS min_c,
           max(temperature_c)::INTEGER AS max_c, avg(temperature_c) AS mean_c,
           stddev_pop(temperature_c) AS stddev_c
    FROM {sql.READINGS} WHERE date IS NOT NULL AND vault_id IS NOT NULL AND temperature_c <= 100
    GROUP BY ALL"""
