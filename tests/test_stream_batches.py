"""Test streaming batches for incremental I/O, idempotent retries and extreme date handling."""

import contextlib
import itertools
import uuid
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from platterwatch.functions.parts import Layout
from platterwatch.queries.catalog import QUERIES
from platterwatch.sources.report_log import ReportLog
from platterwatch.sources.versioned_table import VersionedTable
from platterwatch.streaming import fleet, incidents, ingest, publishing, rankings
from platterwatch.streaming.job import JobWithHistory
from tests.support import (
    assert_same_rows,
    make_df,
    make_timestamp,
    make_report,
    rows_of,
    run_sql,
    write_tables,
)

JOBS = {
    "upsert_feed_into_disk_days": ingest.FeedMerge,
    "stream_route_late_reports": ingest.ReportRouting,
    "stream_vault_day_failures": rankings.LiveBursts,
    "stream_top_vaults": rankings.LiveTopVaults,
    "stream_top_models_corrected": rankings.CorrectedTopModels,
    "stream_sliding_vault_ranking": rankings.SlidingVaultRanking,
    "stream_vault_alerts": incidents.VaultAlerts,
    "stream_failure_sessions": incidents.FailureSessions,
    "stream_disk_status": fleet.DiskStatus,
    "stream_new_and_moved_disks": fleet.NewAndMovedDisks,
}
ALL_JOBS = JOBS | {"stream_corrections_to_reports": publishing.CorrectionPublishing}


class JobIOSpy:
    """Track the files a job reads. If ``stops`` is a set, fail once after writing each table."""

    def __init__(self):
        self.files, self.stops = set(), None


@pytest.fixture(scope="module")
def new_job(spark, tmp_path_factory):
    """Yield a factory that returns a job in a new directory and its :class:`JobIOSpy`."""
    root, spies = tmp_path_factory.mktemp("jobs"), {}

    def get_spy(table):
        return spies[Path(table._path).parent]

    def track_reads(read):
        def read_and_record(table, *args):
            df = read(table, *args)
            get_spy(table).files.update(df.inputFiles())
            return df

        return read_and_record

    def inject_failure_after(write):
        def write_and_fail(table, *args, **kwargs):
            result = write(table, *args, **kwargs)
            spy = get_spy(table)
            if spy.stops is not None and table._path not in spy.stops:
                spy.stops.add(table._path)
                raise InterruptedError
            return result

        return write_and_fail

    def make_job(name, layout=None):
        job_dir = root / uuid.uuid4().hex
        spies[job_dir] = JobIOSpy()
        job = ALL_JOBS[name](spark, str(job_dir), layout)
        if isinstance(job, JobWithHistory):
            job.begin_with(make_df(spark, "disk_days", []))
        return job, spies[job_dir]

    with pytest.MonkeyPatch.context() as patch:
        for table_type, write_method in (
            (VersionedTable, "replace"),
            (ReportLog, "append"),
        ):
            patch.setattr(table_type, "read", track_reads(table_type.read))
            patch.setattr(
                table_type,
                write_method,
                inject_failure_after(getattr(table_type, write_method)),
            )
        yield make_job


def process_batch(job, reports, batch_id):
    job.absorb(job.prepare(make_df(job.spark, "disk_feed", reports)), batch_id)


def count_rows(files):
    return sum(
        pq.read_metadata(unquote(urlparse(str(file)).path)).num_rows for file in files
    )


def cast_temporal_to_numeric(table):
    """Return rows with dates and timestamps as integers, as Python only supports years 1-9999."""
    for index, field in enumerate(table.schema):
        if str(field.type).startswith(("date", "timestamp")):
            table = table.set_column(
                index, field.name, table[index].cast(f"int{field.type.bit_width}")
            )
    return rows_of(table)


def assert_job_matches_sql(job, name, reports):
    tables_dir = write_tables(Path(job.folder, "_tables"), disk_feed=reports)
    assert_same_rows(
        cast_temporal_to_numeric(job.result().toArrow()),
        cast_temporal_to_numeric(run_sql(QUERIES[name].sql, tables_dir)),
    )


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_io_is_independent_of_history_size(
    request, side_by_side, new_job, name
):
    def measure_batch_io(name, n_days):
        """Return the number of rows a small batch reads and writes.

        Ten disks in one vault fail daily through day 30, so the vault's only session stays open.
        """
        disk_days = itertools.product(range(31 - n_days, 31), "abcdefghij")
        history = [
            make_report(n, disk, date=day, at=make_timestamp(day, 30))
            for n, (day, disk) in enumerate(disk_days)
        ]
        batch = [
            make_report(1000 + day, "a", date=day, at=make_timestamp(31, 30))
            for day in (29, 31)
        ]
        job, spy = new_job(name)
        process_batch(job, history, 0)
        existing_files = set(Path(job.folder).rglob("*.parquet"))
        spy.files.clear()
        process_batch(job, batch, 1)
        return count_rows(spy.files), count_rows(
            set(Path(job.folder).rglob("*.parquet")) - existing_files
        )

    def check(name):
        assert measure_batch_io(name, 5) == measure_batch_io(name, 20)

    side_by_side(request, check)


def test_single_disk_report_rewrites_only_its_bucket(new_job):
    job, spy = new_job("stream_disk_status", Layout(buckets=16))
    process_batch(job, [make_report(n, f"disk {n}") for n in range(800)], 0)
    process_batch(job, [make_report(900, "disk 7", date=2)], 1)
    assert count_rows(spy.files) < 800 / 8


def test_batch_is_evaluated_once_for_table_and_aggregates(spark, new_job):
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda model: rows_read.add(1) or model)
    reports = [make_report(n, f"disk {n % 7}") for n in range(20)]
    job, _ = new_job("stream_corrections_to_reports")
    batch_df = job.prepare(make_df(spark, "disk_feed", reports))
    job.absorb(batch_df.withColumn("model", counting_udf("model")), 0)

    assert rows_read.value == len(reports)
    assert_job_matches_sql(job, "stream_corrections_to_reports", reports)


@pytest.mark.parametrize("name", ALL_JOBS)
def test_batch_with_extreme_dates_recovers_from_crash_after_each_write(
    request, side_by_side, new_job, name
):
    # The first day of year 1, the last of year 9999, and a day in year 12000.
    extreme_disk_days = itertools.product((-719_162, 2_932_896, 3_663_500), "xy")
    extreme_reports = [
        (100 + n, make_timestamp(9), *disk_day, "M", 1, 3)
        for n, disk_day in enumerate(extreme_disk_days)
    ]
    first_batch = [
        make_report(1, "a", at=make_timestamp(8)),
        make_report(2, "a", date=2, at=make_timestamp(11)),
        *extreme_reports[::2],
    ]
    second_batch = [
        first_batch[0],
        make_report(3, "a", 0),
        make_report(4, "b", at=make_timestamp(8, 36)),
        *extreme_reports,
    ]

    def check(name):
        job, spy = new_job(name)
        process_batch(job, first_batch, 0)
        spy.stops, finished = set(), False
        while not finished:
            with contextlib.suppress(InterruptedError):
                process_batch(job, second_batch, 1)
                finished = True
        assert spy.stops
        assert_job_matches_sql(job, name, first_batch + second_batch)

    side_by_side(request, check)
