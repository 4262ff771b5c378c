"""Incident detection on the feed: alerts on a vault's second failed disk, and failure sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, struct, zeroifnull

from platterwatch.operators.joins import salted_join
from platterwatch.operators.ordering import preceding_rows_window, top_k_per_group

SESSION_GAP_HOURS = 36
SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_HOURS} HOURS"


def get_first_two_failed_disks(failures: DataFrame) -> DataFrame:
    """Return the earliest report and ``position`` of each of the first two disks per day and vault.

    Safe to apply incrementally: running it on its own output plus new reports gives the same result
    as running it on all reports.
    """
    first_reports = (
        failures.groupBy("date", "vault_id", "serial_number")
        .agg(expr("min(struct(received_at, report_id)) AS first"))
        .select("date", "vault_id", "serial_number", "first.*")
    )
    return top_k_per_group(
        first_reports, ["date", "vault_id"], ["received_at", "report_id"], 2
    )


def alerts(first_two_disks: DataFrame) -> DataFrame:
    """Return one alert per day and vault with a second disk in :func:`get_first_two_failed_disks`."""

    def value_at(position: int, column: str) -> str:
        return f"max({column}) FILTER (WHERE position = {position})"

    return (
        first_two_disks.groupBy("date", "vault_id")
        .agg(
            expr(value_at(1, "serial_number")).alias("first_serial"),
            expr(value_at(2, "serial_number")).alias("second_serial"),
            expr(value_at(2, "report_id")).alias("report_id"),
            expr(value_at(2, "received_at")).alias("alert_at"),
        )
        .filter("report_id IS NOT NULL")
    )


def _with_time_bucket(failures: DataFrame) -> DataFrame:
    """Add a 36-hour time bucket as ``slot``. A vault's reports in one bucket share a session."""
    bucket = f"floor(timestampdiff(HOUR, TIMESTAMP_NTZ '-9999-01-01', received_at) / {SESSION_GAP_HOURS})"
    return failures.withColumn("slot", expr(bucket))


def merge_sessions(stored_sessions: DataFrame, new_reports: DataFrame) -> DataFrame:
    """Merge new failure reports into stored ``vault_id, first_at, last_at, reports, disks`` rows.

    Reports are pre-aggregated by time bucket, so only buckets and sessions are sorted. Each bucket
    or stored session yields one row with its ``slot``, if any, and its merged session. ``joined``
    counts the stored sessions in the merged session, and ``disks`` sums their disk counts.
    """
    buckets = (
        _with_time_bucket(new_reports)
        .groupBy("vault_id", "slot")
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("reports"),
        )
    )
    vault_window = Window.partitionBy("vault_id").orderBy("first_at")
    session_window = Window.partitionBy("vault_id", "session")
    return (
        stored_sessions.unionByName(buckets, allowMissingColumns=True)
        .withColumn(
            "previous_at",
            F.max("last_at").over(preceding_rows_window(["vault_id"], "first_at")),
        )
        .withColumn("opens", expr(f"first_at > previous_at + {SESSION_GAP_INTERVAL}"))
        .withColumn("session", count_if("opens").over(vault_window))
        .select(
            "vault_id",
            "slot",
            F.min("first_at").over(session_window).alias("first_at"),
            F.max("last_at").over(session_window).alias("last_at"),
            F.sum("reports").over(session_window).alias("reports"),
            count("disks").over(session_window).alias("joined"),
            zeroifnull(F.sum("disks").over(session_window)).alias("disks"),
        )
    )


def get_session_disks(new_reports: DataFrame, merged_sessions: DataFrame) -> DataFrame:
    """Return each disk's earliest new report in each session from :func:`merge_sessions`."""
    sessions = merged_sessions.filter("slot IS NOT NULL").select(
        "vault_id", "slot", "first_at", "last_at"
    )
    disk_reports = _with_time_bucket(new_reports.filter("serial_number IS NOT NULL"))
    return (
        salted_join(disk_reports, sessions, ["vault_id", "slot"])
        .groupBy("vault_id", "first_at", "last_at", "serial_number")
        .agg(F.min(struct("received_at", "report_id")).alias("first"))
        .select("vault_id", "first_at", "last_at", "serial_number", "first.*")
    )


def join_sessions_to_reports(
    sessions: DataFrame, reports: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join sessions to reports with matching ``keys`` received within the session's time range."""
    keys_match = " AND ".join(f"session.{key} = report.{key}" for key in keys)
    condition = expr(
        f"{keys_match} AND report.received_at BETWEEN first_at AND last_at"
    )
    return sessions.alias("session").join(reports.alias("report"), condition, how)
