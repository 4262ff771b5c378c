"""Streaming jobs that ingest telemetry into tables."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter

from platterwatch import schemas
from platterwatch.operators.cleaning import clean_strict
from platterwatch.operators.corrections import (
    HAS_DISK_AND_DAY,
    to_feed_schema,
    upsert_reports,
)
from platterwatch.operators.csv_records import parse_lines
from platterwatch.plans.ingest import CLEAN_TABLE, CORRECTED_TABLE
from platterwatch.sources.csv_files import file_id
from platterwatch.sources.files import Files
from platterwatch.sources.report_log import ReportLog
from platterwatch.sources.versioned_table import VersionedTable
from platterwatch.streaming.job import JobWithHistory, MergingJob, StreamJob

TIMELY_WITHIN_DAYS = 1


def clean_lines(stream_df: DataFrame) -> DataFrame:
    """Parse and clean a stream of CSV lines, tagging each row with its ``file_id``."""
    return clean_strict(
        parse_lines(stream_df.withColumn("file_id", file_id())), "file_id"
    )


class CsvIngestion(StreamJob):
    """Cleans incoming CSV files and appends their rows to the clean table exactly once.

    Batch commands can read that table by using the job's folder as their data folder.
    """

    input_format = "text"
    input_schema = "line string"

    @property
    def table(self) -> str:
        return f"{self.folder}/{CLEAN_TABLE}"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            clean_lines(stream_df)
            .writeStream.format("parquet")
            .option("path", self.table)
        )

    def result(self) -> DataFrame:
        paths = [self.table] if Files(self.spark).exists(self.table) else []
        return self.spark.read.schema(f"file_id bigint, {schemas.DISK_DAY}").parquet(
            *paths
        )


class FeedMerge(JobWithHistory):
    """Upserts new, late and corrected reports into the disk-day table.

    The latest report for a disk and day replaces all existing rows with that key. ``report_id``
    identifies that report, and is null on rows that were never upserted. Batch commands can read
    the merged table by using the job's folder as their data folder.
    """

    caches_batch = False

    @cached_property
    def table(self) -> VersionedTable:
        return self._table(
            CORRECTED_TABLE, schemas.FEED_REPORT, day="date", key="serial_number"
        )

    def begin_with(self, disk_days: DataFrame) -> None:
        """Initialize the target table from ``disk_days`` if it does not exist yet."""
        if not self.table.exists():
            self.table.replace(to_feed_schema(disk_days))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(HAS_DISK_AND_DAY)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self.table.parts_of(batch_df)
        self.table.replace(
            upsert_reports(self.table.read(partitions), batch_df).rows, partitions
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*schemas.CORE_COLUMNS, "report_id")


class ReportRouting(MergingJob):
    """Appends each report exactly once to its route's table: timely, late, early or undated."""

    caches_batch = False

    @cached_property
    def routes(self) -> ReportLog:
        schema = f"{schemas.FEED_REPORT}, delay_days int, route string"
        return self._log("routes", schema, day="received_at", split_by=["route"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "*",
            "datediff(date(received_at), date) AS delay_days",
            f"""CASE WHEN date IS NULL THEN 'undated'
                     WHEN delay_days < 0 THEN 'early'
                     WHEN delay_days <= {TIMELY_WITHIN_DAYS} THEN 'timely'
                     ELSE 'late' END AS route""",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.routes.append(batch_df)

    def result(self) -> DataFrame:
        """Return the report count, total failures and maximum delay per arrival date and route."""
        return (
            self.routes.read()
            .groupBy(expr("date(received_at) AS arrival_date"), "route")
            .agg(
                count("*").alias("reports"),
                expr("sum(coalesce(failure, 0)) AS failures"),
                F.max("delay_days").alias("max_delay_days"),
            )
        )
