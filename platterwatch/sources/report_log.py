"""An append-only Parquet table that deduplicates reports on write."""

import secrets
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from platterwatch.functions.parts import parts_of
from platterwatch.sources.files import Files

# Hadoop stages committed task output in a directory named after this attempt ID. If all writes
# shared one ID, a write following a crash would also commit the failed write's leftover files.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


class ReportLog:
    """A report log at ``path``, partitioned by the ``split_by`` columns and then by ``part``.

    Duplicate reports are identical in all columns, so they share a partition. Deduplication
    therefore reads only the affected partitions, and executors keep no state of previous IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: Column,
        split_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, part string"
        self._part = part
        self._layout = [*split_by, "part"]
        self._files = Files(spark)
        self._files.make_folder(path)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        return parts_of(df, self._part)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read reports from the given partitions, or from all partitions by default."""
        # Given the root path, Spark would list the files of every partition before pruning.
        paths = [self._path]
        for _ in self._layout if partitions is None else self._layout[:-1]:
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in self._files.names(parent)
            ]
        if partitions is not None:
            candidate_paths = (
                f"{parent}/part={part}" for parent in paths for part in partitions
            )
            paths = list(filter(self._files.exists, candidate_paths))
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).drop("part")

    def append(self, reports_df: DataFrame) -> list[str]:
        """Append reports not already in the log, and return the partitions of all input reports.

        Idempotent: retrying an interrupted append completes it.
        """
        id_ranges = (
            reports_df.groupBy(self._part)
            .agg(F.min("report_id"), F.max("report_id"))
            .collect()
        )
        if not id_ranges:
            return []
        partitions, min_ids, max_ids = zip(*sorted(id_ranges))
        # IDs are roughly time-ordered, so a range filter skips most files in a partition.
        existing_df = self.read(partitions).filter(
            col("report_id").between(min(min_ids), max(max_ids))
        )
        (
            reports_df.dropDuplicates(["report_id"])
            .join(existing_df.select("report_id"), "report_id", "left_anti")
            .withColumn("part", self._part)
            .hint("rebalance", *self._layout)
            .write.partitionBy(*self._layout)
            .option(_ATTEMPT_OPTION, secrets.randbits(31))
            .parquet(self._path, mode="append")
        )
        return list(partitions)

    def first_seen(self, reports_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return the reports not seen in any earlier batch.

        Replaying a batch returns the same reports. The log schema must include ``batch_id``.
        """
        partitions = self.append(
            reports_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        return self.read(partitions).filter(col("batch_id") == batch_id)
