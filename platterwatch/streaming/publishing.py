"""Streaming jobs that keep the clean table and the three published results in sync.

The job's folder serves as a data folder for the batch commands, and dashboards read the results
between micro-batches. Each batch writes its rows, updates a small totals table and publishes the
results from it. Every step is idempotent, so a restart between steps cannot lose or duplicate data.
"""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from platterwatch import schemas
from platterwatch.functions.parts import Layout
from platterwatch.operators import reports
from platterwatch.plans import save
from platterwatch.plans.ingest import CLEAN_TABLE
from platterwatch.sources.files import Files
from platterwatch.sources.formats import load
from platterwatch.sources.result_stores import FolderStore, ResultStore
from platterwatch.streaming.ingest import CsvIngestion, FeedMerge, clean_lines
from platterwatch.streaming.job import MergingJob
from platterwatch.streaming.totals import FailureTotals, upsert_and_update_totals


class PublishingJob(MergingJob):
    """Publishes to the ``results`` store, which defaults to JSON files in ``<folder>/results``."""

    caches_batch = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: Layout | None = None,
        results: ResultStore | None = None,
    ):
        super().__init__(spark, folder, layout)
        self.results = results or FolderStore(f"{folder}/results", "json")

    @cached_property
    def totals(self) -> FailureTotals:
        return FailureTotals(
            self.spark, f"{self.folder}/totals", reports.preaggregation_keys()
        )

    def publish(self) -> None:
        save.write_results(
            reports.build_published_results(self.totals.read()),
            self.results,
            "overwrite",
        )

    def saved(self) -> dict[str, DataFrame]:
        """Load the three published results, keyed by name, for dashboard menus and panels."""
        return save.load_saved_results(self.spark, self.results)

    def result(self) -> DataFrame:
        return reports.union_results(self.saved())


class FilePublishing(PublishingJob):
    """Cleans incoming CSV files. Each batch atomically adds one partition to the clean table."""

    input_format = CsvIngestion.input_format
    input_schema = CsvIngestion.input_schema

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Publish empty results for dashboards to read until the first file arrives.
        if not Files(self.spark).exists(f"{self.folder}/{CLEAN_TABLE}"):
            self.publish()
        return super().writer(stream_df)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_lines(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        fs = Files(self.spark)
        table_path = f"{self.folder}/{CLEAN_TABLE}"
        batch_path = f"{table_path}/batch={batch_id}"
        staging_path = f"{table_path}/_draft-{uuid.uuid4().hex}"
        if not fs.exists(batch_path):
            batch_df.write.parquet(staging_path)
            fs.move(staging_path, batch_path)
        self.totals.change(
            batch_id, load(self.spark, batch_path, schemas.DISK_DAY, "parquet")
        )
        self.publish()


class CorrectionPublishing(PublishingJob, FeedMerge):
    """Upserts new, late and corrected reports. The initial load is change 0 of the totals."""

    def begin_with(self, disk_days: DataFrame) -> None:
        super().begin_with(disk_days)
        self.totals.change(0, self.table.read())
        self.publish()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_and_update_totals(self.table, batch_df, self.totals, batch_id + 1)
        self.publish()
