"""Backfill a streaming job's tables by replaying archived rows.

All rows are written to the job's input folder, split into batches. The job stops after each batch
and resumes from its checkpoint for the next, as it does when run on a schedule.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from platterwatch.sources.csv_files import restore_files
from platterwatch.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 2


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _replay(
    job: StreamJob,
    deliveries: Iterable[DataFrame],
    write_batch: Callable[[DataFrame, str], None],
) -> DataFrame:
    input_path = f"{job.folder}/inbox"
    for batch_df in deliveries:
        write_batch(batch_df, f"{input_path}/{uuid.uuid4().hex}")
        job.catch_up(
            input_path, state_partitions=job.spark.sparkContext.defaultParallelism
        )
    return job.result()


def _split_by_modulo(
    rows: DataFrame, key: str, num_batches: int
) -> Iterator[DataFrame]:
    return (
        rows.filter(f"pmod({key}, {num_batches}) = {index}")
        for index in range(num_batches)
    )


def _split_in_order(feed_df: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    upper_bounds = (
        feed_df.agg(percentile_approx("report_id", quantiles)).first()[0] or []
    )
    for upper_bound in upper_bounds[:-1]:
        yield feed_df.filter(col("report_id") <= upper_bound)
        feed_df = feed_df.filter(col("report_id") > upper_bound)
    yield feed_df


def replay_feed(
    job: StreamJob, feed_df: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the feed in ``report_id`` order and return the job's result.

    This approximates arrival order, so each batch affects only a few of the stored dates.
    """
    return _replay(job, _split_in_order(feed_df, deliveries), _write_parquet)


def replay_rows(
    job: StreamJob, rows: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay arbitrary rows as unordered Parquet batches and return the job's result."""
    return _replay(job, _split_by_modulo(rows, "hash(*)", deliveries), _write_parquet)


def replay_files(
    job: StreamJob, lines_df: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay archived CSV lines as their original files and return the job's result."""
    return _replay(
        job, _split_by_modulo(lines_df, "file_id", deliveries), restore_files
    )
