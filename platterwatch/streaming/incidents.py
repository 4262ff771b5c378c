"""Streaming jobs that detect vault incidents from disk failure reports."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from platterwatch import schemas
from platterwatch.functions.parts import calendar_order
from platterwatch.operators import incidents
from platterwatch.operators.corrections import HAS_DISK_AND_DAY
from platterwatch.operators.joins import null_safe_join
from platterwatch.scratch import materialize
from platterwatch.sources.report_log import ReportLog
from platterwatch.sources.versioned_table import VersionedTable
from platterwatch.streaming.job import MergingJob


class VaultAlerts(MergingJob):
    """Raises one alert per vault and day as soon as a second disk fails.

    Stores two reports per vault-day. If an earlier report arrives late, the alert is updated.
    """

    @cached_property
    def first_two(self) -> VersionedTable:
        schema = (
            "date date, vault_id bigint, position int, serial_number string, "
            "received_at timestamp_ntz, report_id bigint"
        )
        return self._table("first_two", schema, day="date")

    @cached_property
    def alerts(self) -> VersionedTable:
        schema = (
            "date date, vault_id bigint, first_serial string, second_serial string, "
            "report_id bigint, alert_at timestamp_ntz"
        )
        return self._table("alerts", schema, day="date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(
            f"failure > 0 AND vault_id IS NOT NULL AND {HAS_DISK_AND_DAY}"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self.first_two.parts_of(batch_df)
        candidates_df = self.first_two.read(partitions).unionByName(
            batch_df, allowMissingColumns=True
        )
        self.first_two.replace(
            incidents.get_first_two_failed_disks(candidates_df), partitions
        )
        self.alerts.replace(
            incidents.alerts(self.first_two.read(partitions)), partitions
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class FailureSessions(MergingJob):
    """Sessionizes each vault's failure reports into incidents, using a 36-hour inactivity gap.

    Each batch merges its new reports into the affected sessions without rereading their earlier
    reports. Distinct disks are counted incrementally by looking up the batch's disks in
    ``members``, which stores one report per session and disk. A session's count is recomputed only
    when a late report merges two existing sessions into one.
    """

    key = ("vault_id", "first_at")

    @cached_property
    def failures(self) -> ReportLog:
        return self._log("failures", schemas.BATCHED_REPORT, day="received_at")

    @cached_property
    def members(self) -> ReportLog:
        schema = (
            "vault_id bigint, serial_number string, "
            "received_at timestamp_ntz, report_id bigint, batch_id bigint"
        )
        return self._log("members", schema, key="serial_number")

    @cached_property
    def sessions(self) -> VersionedTable:
        schema = (
            "vault_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
            "reports bigint, disks bigint"
        )
        return self._table("sessions", schema, day="last_at")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("failure > 0 AND vault_id IS NOT NULL")

    def _within_reach(self, batch_df: DataFrame) -> set[str]:
        """Return the partitions in which affected sessions may end, before or after the merge."""
        bounds_expr = (
            f"array(received_at, received_at - {incidents.SESSION_GAP_INTERVAL})"
        )
        batch_partitions = self.sessions.parts_of(
            batch_df.selectExpr(f"explode({bounds_expr}) AS last_at")
        )
        earliest = min(map(calendar_order, batch_partitions), default=None)
        later_partitions = (
            name
            for name in self.sessions.parts()
            if batch_partitions and calendar_order(name) > earliest
        )
        return {*batch_partitions, *later_partitions}

    def _admit(self, disks_df: DataFrame, batch_id: int) -> DataFrame:
        """Record the disks that are new to their session, and count them per session."""
        members_df = self.members.read(self.members.parts_of(disks_df))
        existing_df = members_df.filter(col("batch_id") < batch_id)
        join_keys = ["vault_id", "serial_number"]
        new_members_df = materialize(
            incidents.join_sessions_to_reports(
                disks_df, existing_df, join_keys, "left_anti"
            )
        )
        self.members.first_seen(new_members_df.drop("first_at", "last_at"), batch_id)
        return new_members_df.groupBy(*self.key).agg(count("*").alias("admitted"))

    def _recount(self, merged_sessions_df: DataFrame) -> DataFrame:
        members_df = self.members.read([] if merged_sessions_df.isEmpty() else None)
        return (
            incidents.join_sessions_to_reports(
                merged_sessions_df, members_df, ["vault_id"], "inner"
            )
            .groupBy("session.vault_id", "first_at")
            .agg(count_distinct("serial_number").alias("recounted"))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.sessions.updates() > batch_id:
            return
        new_reports_df = self.failures.first_seen(batch_df, batch_id)
        partitions = self._within_reach(batch_df)
        extended_df = materialize(
            incidents.merge_sessions(self.sessions.read(partitions), new_reports_df)
        )
        new_disk_counts_df = self._admit(
            materialize(incidents.get_session_disks(new_reports_df, extended_df)),
            batch_id,
        )
        sessions_df = extended_df.drop("slot").distinct()
        for counts_df in (
            new_disk_counts_df,
            self._recount(sessions_df.filter("joined > 1")),
        ):
            sessions_df = null_safe_join(sessions_df, counts_df, self.key, "left")
        disk_count = expr("coalesce(recounted, disks + admitted, disks)")
        self.sessions.replace(sessions_df.withColumn("disks", disk_count), partitions)

    def result(self) -> DataFrame:
        return self.sessions.read()
