"""Table maintenance queries: deduplication, upserts, retractions and incremental refreshes."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators import corrections, drilldowns, reports
from platterwatch.plans import refresh, retract
from platterwatch.queries import sql_parts as sql
from platterwatch.scratch import new_folder
from platterwatch.sources import monthly_store, tables
from platterwatch.sources.result_stores import FolderStore
from platterwatch.streaming.ingest import FeedMerge
from platterwatch.streaming.replay import replay_feed

# Default date range (inclusive) of the time series dashboard.
DEFAULT_WINDOW = (datetime.date(2023, 4, 4), datetime.date(2023, 4, 20))


def dedupe_disk_days(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate to one row per disk and day, preferring failure reports on conflict.

    Duplicate reports inflate the published counts. ``n_versions`` above 1 indicates conflicting
    reports.

    Columns: date, serial_number, model, failure, vault_id, n_rows, n_versions
    """
    return corrections.dedupe_disk_days(tables.disk_days(spark, folder))


DEDUPE_DISK_DAYS_SQL = f"""
    SELECT *, count(*) OVER same_key AS n_rows,
           count(DISTINCT (model, failure, vault_id)) OVER same_key AS n_versions
    FROM {sql.KEYED_DISK_DAYS} WINDOW same_key AS (PARTITION BY date, serial_number)
    QUALIFY row_number() OVER (
        same_key ORDER BY failure DESC NULLS LAST, vault_id NULLS LAST, model NULLS LAST) = 1"""


def upsert_feed_into_disk_days(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed in micro-batches into a stored copy of the clean table and return the result.

    Applies late and corrected reports without a full reload. ``report_id`` is null for rows that
    the feed did not replace.

    Columns: date, serial_number, model, failure, vault_id, report_id
    """
    job = FeedMerge(spark, new_folder(spark, "merge"))
    job.begin_with(tables.disk_days(spark, folder))
    return replay_feed(job, tables.disk_feed(spark, folder), deliveries=3)


UPSERT_FEED_INTO_DISK_DAYS_SQL = f"SELECT * FROM {sql.MERGED_DISK_DAYS}"


def retract_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate file deliveries from the stored table and correct the saved results.

    ``change`` indicates whether the vault-day is deleted, inserted or updated in the published
    results.

    Columns: date, vault_id, reports_before, reports_after, failures_before, failures_after, change
    """
    work_dir = new_folder(spark, "retraction")
    lines_df = tables.csv_lines(spark, folder)
    clean_table = retract.BucketedCleanTable(spark, f"{work_dir}/data")
    clean_table.store(lines_df)
    return clean_table.retract(lines_df, FolderStore(f"{work_dir}/results", "csv"))


RETRACT_REDELIVERED_FILES_SQL = f"""
    WITH files AS (
        SELECT file_id, file_id = min(file_id) OVER (
                   PARTITION BY string_agg(line, chr(10) ORDER BY line_no)) AS stays
        FROM csv_lines GROUP BY file_id)
    SELECT date, vault_id, count(*) AS reports_before, count(*) FILTER (stays) AS reports_after,
           sum(failure)::BIGINT AS failures_before,
           (sum(failure) FILTER (stays))::BIGINT AS failures_after,
           CASE WHEN failures_before IN (2, 3, 4) AND failures_after IN (2, 3, 4)
                THEN if(failures_before = failures_after, 'none', 'update')
                WHEN failures_before IN (2, 3, 4) THEN 'delete'
                WHEN failures_after IN (2, 3, 4) THEN 'insert' ELSE 'none' END AS change
    FROM {sql.INGESTED} JOIN files USING (file_id) GROUP BY date, vault_id"""


def feed_correction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count corrected reports per day, and the failures those corrections added or withdrew.

    Indicates how reliable a day's initial figures are.

    Columns: date, disks, resent, corrected, failures_added, failures_withdrawn
    """
    return corrections.correction_summary(tables.disk_feed(spark, folder))


FEED_CORRECTION_SUMMARY_SQL = f"""
    WITH firsts AS (
        SELECT DISTINCT ON (date, serial_number) * FROM disk_feed ORDER BY received_at, report_id)
    SELECT date, count(*) AS disks, count(*) FILTER (a.report_id != z.report_id) AS resent,
           count(*) FILTER (a.model IS DISTINCT FROM z.model OR a.failure IS DISTINCT FROM z.failure
                            OR a.vault_id IS DISTINCT FROM z.vault_id) AS corrected,
           count(*) FILTER (z.failure > 0 AND (a.failure > 0) IS NOT TRUE) AS failures_added,
           count(*) FILTER (a.failure > 0 AND (z.failure > 0) IS NOT TRUE) AS failures_withdrawn
    FROM firsts AS a JOIN {sql.LATEST_REPORTS} AS z USING (date, serial_number) GROUP BY date"""


def refresh_vault_day_results(spark: SparkSession, folder: str) -> DataFrame:
    """Save the failure bursts, refresh them from the feed, and return the diff.

    Consumers of the previous results need to know which bursts were inserted, deleted or updated.

    Columns: date, vault_id, old_count, new_count, change
    """
    disk_days_df = tables.disk_days(spark, folder)
    burst_table = refresh.open_burst_table(spark, new_folder(spark, "bursts"))
    burst_table.replace(reports.bursts(disk_days_df))
    return refresh.refresh_bursts(
        burst_table, disk_days_df, tables.disk_feed(spark, folder)
    )


REFRESH_VAULT_DAY_RESULTS_SQL = f"""
    SELECT date, vault_id, max(count) FILTER (NOT is_new) AS old_count,
           max(count) FILTER (is_new) AS new_count,
           CASE WHEN old_count IS NULL THEN 'insert' WHEN new_count IS NULL THEN 'delete'
                WHEN old_count = new_count THEN 'same' ELSE 'update' END AS change
    FROM (SELECT *, false AS is_new FROM ({sql.bursts("disk_days")})
          UNION ALL SELECT *, true FROM ({sql.bursts(sql.MERGED_DISK_DAYS)}))
    GROUP BY date, vault_id"""


def monthly_store_window_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table partitioned by month, then aggregate the default date range.

    Partition pruning keeps queries on recent dates cheap as the history grows.

    Columns: date, vault_id, reports, failures
    """
    path = new_folder(spark, "months")
    monthly_store.overwrite_month_partitions(tables.disk_days(spark, folder), path)
    return drilldowns.compute_vault_day_totals(
        monthly_store.read_date_range(spark, path, *DEFAULT_WINDOW)
    )


MONTHLY_STORE_WINDOW_QUERY_SQL = """
    SELECT date, vault_id, count(*) AS reports, sum(failure)::BIGINT AS failures
    FROM disk_days WHERE date BETWEEN DATE '2023-04-04' AND DATE '2023-04-20' GROUP BY ALL"""
