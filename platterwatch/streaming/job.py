"""Base classes for streaming jobs with a file source, a checkpoint and a persisted result.

Reports can arrive weeks late and must still be counted, so no job uses a watermark. To avoid
unbounded streaming state, per-report data is stored in Parquet tables partitioned by period and
disk bucket, and each micro-batch reads only the partitions it affects.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from platterwatch import schemas
from platterwatch.functions.parts import Layout
from platterwatch.session import shuffle_partitions
from platterwatch.sources.files import Files
from platterwatch.sources.report_log import ReportLog
from platterwatch.sources.versioned_table import (
    TableIndex,
    VersionedTable,
    get_or_create_layout,
)


def unused_folders(
    spark: SparkSession, folder: str, retained_versions: int = 2
) -> list[str]:
    """List the folders that a retention job can delete from the tables under ``folder``."""
    fs = Files(spark)
    table_paths = (f"{folder}/{name}" for name in fs.names(folder))
    indexes = (
        TableIndex(fs, path) for path in table_paths if fs.exists(f"{path}/index")
    )
    return [
        unused
        for index in indexes
        for unused in index.unused_folders(retained_versions)
    ]


class StreamJob(ABC):
    """Streams files from an input folder, storing its checkpoint and tables under ``folder``.

    Restarting a job with the same folder resumes from the checkpoint. The partition ``layout`` of
    its tables is fixed on first use.
    """

    input_format = "parquet"
    input_schema = schemas.FEED_REPORT
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, layout: Layout | None = None):
        self.spark = spark
        self.folder = folder
        self.layout = get_or_create_layout(spark, folder, layout)

    @property
    def has_state(self) -> bool:
        """Whether Spark maintains aggregation state for this job across micro-batches."""
        return self.output_mode != "append"

    def _table(self, name: str, schema: str, **partition_by: str) -> VersionedTable:
        partition_expr = self.layout.part(**partition_by) if partition_by else None
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, partition_expr
        )

    def _log(
        self, name: str, schema: str, split_by: Sequence[str] = (), **partition_by: str
    ) -> ReportLog:
        partition_expr = self.layout.part(**partition_by)
        return ReportLog(
            self.spark, f"{self.folder}/{name}", schema, partition_expr, split_by
        )

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that transforms the input stream and sends it to the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self,
        input_path: str,
        every: str | None = None,
        max_batch_bytes: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Poll ``input_path`` at the interval ``every`` (e.g. ``5 minutes``), or once if unset.

        Each micro-batch reads all pending files, up to ``max_batch_bytes``. Smaller batches lose
        less work when interrupted, but rewrite partitions more often when processing a backlog.

        Stateful jobs checkpoint every state partition in each batch. For those, ``state_partitions``
        overrides the session's shuffle partition count. It only takes effect on the first run.
        """
        stream_df = self.spark.readStream.load(
            input_path,
            self.input_format,
            self.input_schema,
            recursiveFileLookup=True,
            # By default Spark ignores files more than a week older than the newest it has seen.
            maxFileAge="36500d",
            **({"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}),
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        # A streaming query snapshots the session config when it starts.
        with shuffle_partitions(
            self.spark, state_partitions if self.has_state else None
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, input_path: str, state_partitions: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_path, state_partitions=state_partitions).awaitTermination()


class MergingJob(StreamJob):
    """A job that merges each micro-batch into its tables using ``foreachBatch``.

    Spark replays an uncommitted batch after a restart, so every :meth:`absorb` implementation must
    be idempotent, even if the previous attempt only partially completed.
    """

    # Caching helps when ``prepare`` returns few rows. A full input batch is faster to re-read.
    caches_batch = True

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations: filters and stateful aggregations."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of :meth:`prepare`'s output. Batch IDs start at 0."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.caches_batch:
                batch_df.persist()
            try:
                self.absorb(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(process_batch)


class JobWithHistory(MergingJob):
    """A job that must be initialized from the clean table before its first micro-batch."""

    @abstractmethod
    def begin_with(self, disk_days: DataFrame) -> None:
        """Initialize the job's tables from ``disk_days``, unless a previous run already did."""
