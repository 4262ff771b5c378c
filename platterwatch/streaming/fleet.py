"""Streaming jobs that track the state of disks and vaults."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, when

from platterwatch import schemas
from platterwatch.operators.corrections import HAS_DISK_AND_DAY, merge_by_key
from platterwatch.operators.disks import SILENT_AFTER_DAYS
from platterwatch.operators.joins import lookup_join
from platterwatch.operators.sensors import get_valid_temperatures
from platterwatch.sources.report_log import ReportLog
from platterwatch.sources.versioned_table import VersionedTable
from platterwatch.streaming.job import JobWithHistory, MergingJob

_HAS_DISK_DAY_AND_VAULT = f"{HAS_DISK_AND_DAY} AND vault_id IS NOT NULL"


def _get_latest_per_disk(reports: DataFrame) -> DataFrame:
    latest = expr(
        "max(struct(date, received_at, report_id, model, vault_id, failure)) AS latest"
    )
    return (
        reports.groupBy("serial_number").agg(latest).select("serial_number", "latest.*")
    )


class DiskStatus(MergingJob):
    """Tracks each disk's latest report and classifies the disk as failed, silent or reporting.

    A disk can become silent without appearing in a batch. To avoid scanning all disks per batch,
    the fleet's latest date is stored separately and the status is derived from both tables on read.
    """

    caches_batch = False

    @cached_property
    def status(self) -> VersionedTable:
        return self._table("status", schemas.FEED_REPORT, key="serial_number")

    @cached_property
    def today(self) -> VersionedTable:
        return self._table("today", "date date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(HAS_DISK_AND_DAY)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets = self.status.parts_of(batch_df)
        merged = merge_by_key(
            self.status.read(buckets), batch_df, ["serial_number"], _get_latest_per_disk
        )
        self.status.replace(merged.rows, buckets)
        dates_df = self.today.read().union(batch_df.select("date"))
        self.today.replace(dates_df.agg(F.max("date").alias("date")))

    def result(self) -> DataFrame:
        days_since_report = datediff(self.today.read().scalar(), "last_date")
        status = (
            when(col("failure") > 0, "failed")
            .when(days_since_report >= SILENT_AFTER_DAYS, "silent")
            .otherwise("reporting")
        )
        disks_df = self.status.read().withColumnRenamed("date", "last_date")
        disks_df = disks_df.withColumn("status", status)
        return disks_df.select(
            "serial_number", "last_date", "model", "vault_id", "status"
        )


class NewAndMovedDisks(JobWithHistory):
    """Detects disks that are absent from the stored history or report from a different vault.

    Their reports are logged to deduplicate replays. Each batch reads the history and updates the
    findings only for the buckets that contain its disks.
    """

    caches_batch = False
    pair = ("serial_number", "vault_id")
    pair_schema = (
        "serial_number string, vault_id bigint, known_vault bigint, kind string"
    )

    @cached_property
    def known(self) -> VersionedTable:
        return self._table(
            "known", "serial_number string, known_vault bigint", key="serial_number"
        )

    @cached_property
    def sightings(self) -> ReportLog:
        schema = f"{self.pair_schema}, date date, report_id bigint, batch_id bigint"
        return self._log("sightings", schema, day="date")

    @cached_property
    def findings(self) -> VersionedTable:
        schema = f"{self.pair_schema}, first_date date, reports bigint"
        return self._table("findings", schema, key="serial_number")

    def begin_with(self, disk_days_df: DataFrame) -> None:
        """Bootstrap each disk's last known vault from the history, unless already initialized."""
        if not self.known.exists():
            last_vault = expr(
                "min(struct(-unix_date(date), vault_id)).vault_id AS known_vault"
            )
            self.known.replace(
                disk_days_df.filter(_HAS_DISK_DAY_AND_VAULT)
                .groupBy("serial_number")
                .agg(last_vault)
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(_HAS_DISK_DAY_AND_VAULT).select(
            "serial_number", "vault_id", "report_id", "date"
        )

    def _summed(self, findings_df: DataFrame) -> DataFrame:
        return findings_df.groupBy(*self.pair, "known_vault", "kind").agg(
            F.min("first_date").alias("first_date"), F.sum("reports").alias("reports")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.findings.updates() > batch_id:
            return
        new_or_moved_df = (
            batch_df.select(*self.pair)
            .distinct()
            .join(
                self.known.read(self.known.parts_of(batch_df)), "serial_number", "left"
            )
            .filter("NOT known_vault <=> vault_id")
            .withColumn("kind", expr("if(known_vault IS NULL, 'new', 'moved')"))
        )
        new_reports_df = self.sightings.first_seen(
            lookup_join(batch_df, new_or_moved_df, self.pair), batch_id
        )
        findings_df = new_reports_df.selectExpr(
            *self.pair, "known_vault", "kind", "date AS first_date", "1L AS reports"
        )
        buckets = self.findings.parts_of(findings_df)
        merged = merge_by_key(
            self.findings.read(buckets), findings_df, self.pair, self._summed
        )
        self.findings.replace(merged.rows, buckets)

    def result(self) -> DataFrame:
        return self.findings.read()


class VaultTemperatures(MergingJob):
    """Maintains daily temperature statistics per vault from raw telemetry.

    The state stores exact integer sums, so results do not depend on batch boundaries.
    """

    input_schema = f"{schemas.RAW_CORE}, temperature_c string"
    output_mode = "update"

    @cached_property
    def statistics(self) -> VersionedTable:
        schema = (
            "date date, vault_id bigint, readings bigint, min_c int, max_c int, "
            "mean_c double, stddev_c double"
        )
        return self._table("statistics", schema, day="date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            get_valid_temperatures(stream_df)
            .groupBy("date", "vault_id")
            .agg(
                count("*").alias("readings"),
                F.min("temperature_c").alias("min_c"),
                F.max("temperature_c").alias("max_c"),
                expr("CAST(sum(temperature_c) AS decimal(18)) AS total"),
                expr(
                    "CAST(sum(temperature_c * temperature_c) AS decimal(18)) AS squares"
                ),
            )
            .withColumn("mean_c", expr("double(total) / readings"))
            .withColumn(
                "stddev_c", expr("sqrt(readings * squares - total * total) / readings")
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.statistics.upsert(batch_df, ["date", "vault_id"])

    def result(self) -> DataFrame:
        return self.statistics.read()
