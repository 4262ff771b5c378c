"""Test the output that streaming jobs persist after each batch and after crash recovery."""

import itertools
import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from platterwatch.functions.parts import Layout
from platterwatch.plans.ingest import load_clean
from platterwatch.queries.catalog import QUERIES
from platterwatch.session import DEFAULT_SETTINGS, run_concurrently
from platterwatch.sources import tables
from platterwatch.sources.files import Files
from platterwatch.sources.report_log import ReportLog
from platterwatch.sources.versioned_table import VersionedTable
from platterwatch.streaming import fleet, incidents, ingest, publishing, rankings
from platterwatch.streaming.job import JobWithHistory
from tests.support import (
    SAMPLE_CSV,
    SAMPLE_CLEAN_ROWS,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    day,
    make_df,
    make_timestamp,
    make_raw_row,
    make_report,
)


class Inbox:
    """Write input files and restart the job from the same state directory for each batch."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.state = str(base_dir / "state")
        self.path = base_dir / "inbox"
        self.path.mkdir(parents=True)
        self.numbers = itertools.count()

    def job(self, job_type):
        return job_type(self.spark, self.state)

    def deliver(self, table):
        staging_path = self.path / "_draft"
        pq.write_table(table, staging_path)
        staging_path.rename(self.path / f"{next(self.numbers)}.parquet")

    def catch_up(self, job_type):
        job = self.job(job_type)
        job.catch_up(str(self.path))
        return job.result()

    def feed(self, job_type, *reports):
        self.deliver(make_arrow_table("disk_feed", reports))
        return self.catch_up(job_type)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)


def test_each_csv_file_is_ingested_once_regardless_of_age(inbox):
    assert inbox.job(ingest.CsvIngestion).result().isEmpty()
    (inbox.path / "first.csv").write_text(SAMPLE_CSV)
    assert_same_rows(
        inbox.catch_up(ingest.CsvIngestion).drop("file_id"), SAMPLE_CLEAN_ROWS
    )
    assert_same_rows(
        inbox.catch_up(ingest.CsvIngestion).drop("file_id"), SAMPLE_CLEAN_ROWS
    )

    (inbox.path / "again.csv").write_text(SAMPLE_CSV)
    os.utime(inbox.path / "again.csv", (10**9, 10**9))
    ingested_df = inbox.catch_up(ingest.CsvIngestion)
    assert_same_rows(ingested_df.drop("file_id"), SAMPLE_CLEAN_ROWS * 2)
    assert ingested_df.select("file_id").distinct().count() == 2


def test_burst_is_added_and_retracted_without_state_store(spark, inbox):
    job_type = rankings.LiveBursts
    assert_same_rows(inbox.feed(job_type, make_report(1, "a"), make_report(1, "a")), [])
    assert_same_rows(
        inbox.feed(job_type, make_report(1, "a"), make_report(2, "a")), [(day(1), 1, 2)]
    )
    assert_same_rows(
        inbox.feed(job_type, *(make_report(n, "b") for n in (3, 4, 5))), []
    )
    assert not Files(spark).exists(f"{inbox.state}/progress/state")


def test_correction_retracts_failure_from_previous_model(inbox):
    job_type = rankings.CorrectedTopModels
    assert_same_rows(
        inbox.feed(job_type, make_report(2, "a", model="A")), [(1, "A", 1)]
    )
    corrected_df = inbox.feed(
        job_type, make_report(3, "a", None, model="B"), make_report(1, "a", model="C")
    )
    assert_same_rows(corrected_df, [(1, "B", 0)])


def test_late_report_updates_windows_across_weekly_partitions(inbox):
    job_type = rankings.SlidingVaultRanking
    monday = 10
    job_type(inbox.spark, inbox.state, Layout("week"))
    inbox.feed(
        job_type,
        make_report(1, "a", date=monday + 1, vault=2),
        make_report(2, "z", date=30),
    )
    updated_df = inbox.feed(job_type, make_report(3, "b", date=monday - 1)).filter(
        "window_start < '2023-04-20'"
    )
    expected_ranks = [
        (7, 1, 1),
        (8, 1, 1),
        (9, 1, 1),
        (9, 2, 2),
        (10, 1, 2),
        (11, 1, 2),
    ]
    assert_same_rows(
        updated_df,
        [
            (day(start), *rank_and_vault, 1, 1)
            for start, *rank_and_vault in expected_ranks
        ],
    )


def test_alert_fires_on_second_disk_and_is_not_duplicated(inbox):
    job_type = incidents.VaultAlerts
    assert_same_rows(inbox.feed(job_type, make_report(5, "a"), make_report(6, "a")), [])
    assert_same_rows(
        inbox.feed(job_type, make_report(7, "b")),
        [(day(1), 1, "a", "b", 7, make_timestamp(20, 7))],
    )
    assert_same_rows(
        inbox.feed(job_type, make_report(1, "c")),
        [(day(1), 1, "c", "a", 5, make_timestamp(20, 5))],
    )


def test_late_report_merges_two_sessions(inbox):
    job_type, start_day = incidents.FailureSessions, 8
    other_vault_report = make_report(9, "z", vault=2, at=make_timestamp(start_day, 1))
    initial_reports = [
        make_report(1, "a", at=make_timestamp(start_day)),
        make_report(2, "b", at=make_timestamp(start_day, 72)),
        other_vault_report,
    ]
    assert inbox.feed(job_type, *initial_reports).count() == 3

    report_after_gap = make_report(4, "c", at=make_timestamp(start_day, 108.001))
    merged_df = inbox.feed(
        job_type,
        make_report(3, "a", at=make_timestamp(start_day, 36)),
        report_after_gap,
    )
    assert_same_rows(
        merged_df,
        [
            (1, make_timestamp(start_day), make_timestamp(start_day, 72), 3, 2),
            (
                1,
                make_timestamp(start_day, 108.001),
                make_timestamp(start_day, 108.001),
                1,
                1,
            ),
            (2, make_timestamp(start_day, 1), make_timestamp(start_day, 1), 1, 1),
        ],
    )


def test_disk_without_recent_reports_is_marked_silent(inbox):
    job_type = fleet.DiskStatus
    initial_df = inbox.feed(job_type, make_report(1, "a", 0, date=5))
    assert_same_rows(initial_df, [("a", day(5), "M", 1, "reporting")])
    updated_df = inbox.feed(
        job_type, make_report(2, "b", date=8), make_report(3, "b", 0, date=7)
    )
    assert_same_rows(
        updated_df, [("a", day(5), "M", 1, "silent"), ("b", day(8), "M", 1, "failed")]
    )


def test_upsert_ignores_replayed_and_stale_reports(spark, inbox):
    existing_rows = [(day(1), "a", "M", 0, 1)] * 2 + [(day(1), None, "M", 0, 1)] * 2
    inbox.job(ingest.FeedMerge).begin_with(make_df(spark, "disk_days", existing_rows))
    expected = [
        (day(1), "a", "M", 1, 1, 2),
        *((*row, None) for row in existing_rows[2:]),
    ]
    assert_same_rows(inbox.feed(ingest.FeedMerge, make_report(2, "a")), expected)

    inbox.job(ingest.FeedMerge).begin_with(make_df(spark, "disk_days", existing_rows))
    assert_same_rows(inbox.feed(ingest.FeedMerge, make_report(1, "a", 0)), expected)
    assert_same_rows(inbox.feed(ingest.FeedMerge, make_report(2, "a")), expected)


def test_running_job_processes_backlog_in_bounded_batches_and_keeps_polling(inbox):
    job = inbox.job(rankings.LiveBursts)
    for report_id in (1, 2):
        inbox.deliver(make_arrow_table("disk_feed", [make_report(report_id, "a")]))
    query = job.start(str(inbox.path), every="100 milliseconds", max_batch_bytes=1)
    try:
        query.processAllAvailable()
        inbox.deliver(make_arrow_table("disk_feed", [make_report(3, "a")]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [(day(1), 1, 3)])
    assert job.bursts.index.latest_version() == 3


def test_rocksdb_state_store_keeps_its_own_partition_count(spark, inbox, configure):
    for key, value in DEFAULT_SETTINGS.items():
        configure(key, value)
    job_type = fleet.VaultTemperatures
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    inbox.deliver(make_arrow_table("raw_telemetry", [make_raw_row(temperature_c="20")]))
    inbox.job(job_type).catch_up(str(inbox.path), state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions

    inbox.deliver(make_arrow_table("raw_telemetry", [make_raw_row(temperature_c="30")]))
    assert_same_rows(inbox.catch_up(job_type), [(day(1), 1, 2, 20, 30, 25.0, 5.0)])
    assert Files(spark).names(f"{inbox.state}/progress/state/0") == ["0", "1", "2"]


def test_job_keeps_the_layout_of_its_first_run(spark, inbox):
    ingest.FeedMerge(spark, inbox.state, Layout("week", 5))
    assert ingest.FeedMerge(spark, inbox.state).layout == ("week", 5)
    with pytest.raises(ValueError, match="laid out by week in 5 buckets"):
        ingest.FeedMerge(spark, inbox.state, Layout("week", 6))


def test_recovers_from_crash_between_ingestion_and_publishing(inbox, monkeypatch):
    job_type = publishing.FilePublishing
    assert inbox.catch_up(job_type).isEmpty()
    (inbox.path / "first.csv").write_text(SAMPLE_CSV)
    inbox.catch_up(job_type)
    (inbox.path / "second.csv").write_text(SAMPLE_CSV)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(job_type, "publish", lambda _: 1 / 0)
        inbox.catch_up(job_type)

    bursts_df = inbox.catch_up(job_type).filter("result = 'query_1'")
    assert_same_rows(bursts_df.select("date", "vault_id", "failures"), [(day(1), 7, 4)])
    assert_same_rows(load_clean(inbox.spark, inbox.state), SAMPLE_CLEAN_ROWS * 2)


@pytest.mark.parametrize(
    ("job_type", "count"),
    [
        (ingest.ReportRouting, "reports"),
        (rankings.LiveTopVaults, "failures_count"),
        (rankings.SlidingVaultRanking, "failures"),
        (incidents.FailureSessions, "reports"),
        (fleet.NewAndMovedDisks, "reports"),
    ],
)
def test_replayed_report_is_deduplicated_across_batches(
    request, side_by_side, spark, tmp_path, job_type, count
):
    def check(job_type, count):
        inbox = Inbox(spark, tmp_path / job_type.__name__)
        inbox.feed(job_type, make_report(1, "a"))
        result_df = inbox.feed(job_type, make_report(1, "a"), make_report(2, "a"))
        assert {row[count] for row in result_df.collect()} == {2}

    side_by_side(request, check)


JOBS = {
    "upsert_feed_into_disk_days": ingest.FeedMerge,
    "stream_route_late_reports": ingest.ReportRouting,
    "stream_corrections_to_reports": publishing.CorrectionPublishing,
    "stream_vault_day_failures": rankings.LiveBursts,
    "stream_top_vaults": rankings.LiveTopVaults,
    "stream_top_models_corrected": rankings.CorrectedTopModels,
    "stream_sliding_vault_ranking": rankings.SlidingVaultRanking,
    "stream_vault_alerts": incidents.VaultAlerts,
    "stream_failure_sessions": incidents.FailureSessions,
    "stream_disk_status": fleet.DiskStatus,
    "stream_new_and_moved_disks": fleet.NewAndMovedDisks,
    "stream_vault_temperatures": fleet.VaultTemperatures,
}


@pytest.fixture(scope="module")
def stopped(spark, awkward_tables, tmp_path_factory):
    """Crash each job after the first write of its batch and return the inboxes by job name."""
    root = tmp_path_factory.mktemp("stopped")
    inboxes = {name: Inbox(spark, root / name) for name in JOBS}

    def inject_failure_after(write):
        def write_and_fail(*args):
            write(*args)
            raise RuntimeError("stopped for the test")

        return write_and_fail

    def prepare_input(name):
        if issubclass(JOBS[name], JobWithHistory):
            inboxes[name].job(JOBS[name]).begin_with(
                tables.disk_days(spark, awkward_tables)
            )
        source = (
            "raw_telemetry" if JOBS[name] is fleet.VaultTemperatures else "disk_feed"
        )
        inboxes[name].deliver(pq.read_table(f"{awkward_tables}/{source}.parquet"))

    def run_until_failure(name):
        with pytest.raises(StreamingQueryException, match="stopped for"):
            inboxes[name].catch_up(JOBS[name])

    run_concurrently(spark, (partial(prepare_input, name) for name in JOBS))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            VersionedTable, "replace", inject_failure_after(VersionedTable.replace)
        )
        patch.setattr(ReportLog, "append", inject_failure_after(ReportLog.append))
        run_concurrently(spark, (partial(run_until_failure, name) for name in JOBS))
    return inboxes


@pytest.mark.parametrize("name", JOBS)
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    request, side_by_side, stopped, awkward_tables, name
):
    def check(name):
        assert_matches_sql(
            stopped[name].catch_up(JOBS[name]), QUERIES[name].sql, awkward_tables
        )

    side_by_side(request, check)
