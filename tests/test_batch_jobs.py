"""Test batch job outputs, reporting and rerun behavior."""

import json
import logging
from functools import partial
from pathlib import Path

import pytest

from platterwatch.operators import reports
from platterwatch.plans import analysis, check, flow, ingest, refresh, retract, save
from platterwatch.queries.catalog import QUERIES
from platterwatch.session import run_concurrently
from platterwatch.sources import csv_files, formats, tables
from platterwatch.sources.result_stores import FolderStore
from tests.support import (
    SAMPLE_CSV,
    SAMPLE_CLEAN_ROWS,
    assert_matches_sql,
    assert_same_rows,
    day,
    make_df,
    make_timestamp,
    rows_of,
    write_tables,
)


@pytest.fixture
def input_dir(tmp_path):
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "first.csv").write_text(SAMPLE_CSV)
    return str(tmp_path / "input")


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def results(tmp_path):
    return FolderStore(str(tmp_path / "results"), "csv")


def test_ingestion_is_idempotent_in_every_format(spark, input_dir, data_dir):
    ingest.ingest(spark, input_dir, data_dir)
    ingest.ingest(spark, input_dir, data_dir)

    raw_source, *clean_sources = ingest.list_stored_sources(spark, data_dir)
    assert clean_sources == ["filtered.avro", "filtered.csv", "filtered.parquet"]
    for name in clean_sources:
        assert_same_rows(ingest.load_clean(spark, data_dir, name), SAMPLE_CLEAN_ROWS)
    assert_same_rows(
        spark.read.text(f"{data_dir}/{raw_source}").select("value"),
        zip(SAMPLE_CSV.splitlines()),
    )


@pytest.mark.parametrize("data", ["input", "input/data", "input/../input/", "."])
def test_ingestion_rejects_overlapping_input_and_output_paths(
    spark, tmp_path, input_dir, data
):
    with pytest.raises(ValueError, match="must lie apart"):
        ingest.ingest(spark, input_dir, f"file://{tmp_path}/{data}")
    assert Path(input_dir, "first.csv").read_text() == SAMPLE_CSV


@pytest.mark.parametrize("multiline", [False, True])
def test_empty_raw_field_is_null_in_both_read_modes(spark, tmp_path, multiline):
    header = SAMPLE_CSV.splitlines()[0]
    (tmp_path / ingest.RAW_CSV).write_text(f'{header}\n2023-04-01,,"", 1,7,30\n')
    raw_df = ingest.load_raw(spark, str(tmp_path), multiline)
    assert rows_of(raw_df) == [("2023-04-01", None, None, " 1", "7")]


def test_missing_avro_support_is_reported(
    spark, input_dir, data_dir, monkeypatch, caplog
):
    monkeypatch.setattr(formats, "_AVRO_SOURCES", ("no.such.Format",))
    ingest.ingest(spark, input_dir, data_dir)
    assert "filtered.avro" not in ingest.list_stored_sources(spark, data_dir)
    assert "Skipped the avro copy" in caplog.text


def test_sensor_ingestion_uses_first_header_across_file_splits(
    spark, tmp_path, configure
):
    core_header = "date,serial_number,model,failure,vault_id"
    lines = [f"2023-04-01,S{n},M,0,1,{n},30" for n in range(300)]
    lines[::10] = [f"{core_header},temperature_c,power_on_hours"] * 30
    (tmp_path / "a.csv").write_text(
        "\n".join([f"{core_header},power_on_hours,temperature_c", *lines])
    )
    configure("spark.sql.files.maxPartitionBytes", "500")

    sensors_df = ingest.ingest_sensors(
        spark, str(tmp_path / "a.csv"), str(tmp_path / "data")
    )
    expected = [(n, 30, None) for n in range(300) if n % 10]
    assert_same_rows(sensors_df.select(*ingest.DEFAULT_SENSORS), expected)


def test_quarantine_accounts_for_every_row(spark, data_dir):
    rows = [
        ("2023-04-01", "S1", "M", " 1", "07"),
        ("date", "serial_number", "model", "failure", "vault_id"),
        ("2023-04-31", "S1", " ", "1", "7"),
        (None, "S1", "M", "2", "7"),
    ]
    counts = ingest.quarantine_invalid_rows(
        make_df(spark, "raw_telemetry", rows), data_dir
    )
    assert counts == {"bad_date": 2, "bad_failure": 1, "header": 1, "no_model": 1}
    assert_same_rows(
        ingest.load_quarantine(spark, data_dir).drop("reasons", "unparsed"), rows[1:]
    )
    valid_df = ingest.load_clean(spark, data_dir, ingest.VALID_TABLE)
    assert_same_rows(valid_df, [(day(1), "S1", "M", 1, 7)])


def test_quarantine_accounts_for_every_line_except_leading_headers(
    spark, input_dir, data_dir, configure
):
    Path(input_dir, "long.csv").write_text(SAMPLE_CSV * 20)
    Path(input_dir, "headless.csv").write_text(SAMPLE_CSV.partition("\n")[2])
    configure("spark.sql.files.maxPartitionBytes", "2k")
    configure("spark.sql.files.openCostInBytes", "1")
    ingest.ingest(spark, input_dir, data_dir, copy_formats=())
    counts = ingest.quarantine_invalid_rows(
        ingest.load_records(spark, data_dir), data_dir
    )

    lines = SAMPLE_CSV.splitlines()
    rejected_df = ingest.load_quarantine(spark, data_dir)
    valid_df = ingest.load_clean(spark, data_dir, ingest.VALID_TABLE)
    # Of the first headers in the 22 copies of SAMPLE_CSV, two start a file and one is missing.
    assert valid_df.count() + rejected_df.count() == 22 * len(lines) - 3
    assert counts["header"] == 22 * 2 - 3
    assert_same_rows(rejected_df.select("unparsed").dropna(), [(lines[4],)] * 22)


@pytest.mark.parametrize("multiline", [False, True])
def test_check_detects_repeated_header_in_both_read_modes(spark, tmp_path, multiline):
    header = "date,serial_number,model,failure,vault_id\n"
    (tmp_path / ingest.RAW_CSV).write_text(f"{header}2023-04-01,S,M,1,7\n" * 2)
    outcomes_df = check.check(ingest.load_raw(spark, str(tmp_path), multiline))
    assert [row[1:5] for row in rows_of(outcomes_df)] == [
        (1, 1, 0, True),
        *[(1, 2, 1, False)] * 2,
    ]


@pytest.mark.parametrize("lines_per_piece", [2, 10**12])
def test_file_queries_are_independent_of_chunk_size(
    spark, tmp_path, monkeypatch, lines_per_piece
):
    def assert_query_matches_sql(name):
        assert_matches_sql(
            QUERIES[name].run(spark, tables_dir), QUERIES[name].sql, tables_dir
        )

    lines = [
        (file_id, *line)
        for file_id in (1, 2)
        for line in enumerate(SAMPLE_CSV.splitlines(), 1)
    ]
    tables_dir = write_tables(tmp_path, csv_lines=lines)
    monkeypatch.setattr(csv_files, "LINES_PER_PIECE", lines_per_piece)
    names = (
        "ingest_csv_files",
        "ingest_csv_stream",
        "csv_files_to_reports",
        "read_csv_by_header",
    )
    run_concurrently(spark, (partial(assert_query_matches_sql, name) for name in names))


def test_export_concatenates_part_files_in_order(
    spark, tmp_path, awkward_tables, results, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    disk_days_df = tables.disk_days(spark, awkward_tables)
    save.save(make_df(spark, "disk_days", SAMPLE_CLEAN_ROWS), results)
    save.save(disk_days_df, results)
    save.export(spark, results.root, str(tmp_path))

    assert len(list(Path(results.path(reports.VAULT_DAYS)).glob("part-*"))) > 1
    expected = rows_of(reports.vault_day_failures(disk_days_df))
    lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in expected
    ]
    assert (tmp_path / "query_1.csv").read_text().splitlines() == [
        "date,vault_id,count",
        *lines,
    ]
    saved_df = save.load_ordered_results(spark, results.root).filter(
        "result = 'query_1'"
    )
    numbered_rows = [(position, *row) for position, row in enumerate(expected, start=1)]
    assert_same_rows(
        saved_df.select("position", "date", "vault_id", "failures"), numbered_rows
    )


def test_empty_results_export_only_headers(spark, tmp_path, results):
    save.save(make_df(spark, "disk_days", []), results)
    save.export(spark, results.root, str(tmp_path))
    headers = "model,failures_count\nvault_id,failures_count,list_of_models\n"
    assert (tmp_path / "query_2.csv").read_text() == headers


def test_each_result_row_is_one_json_document(spark, tmp_path):
    save.save(
        make_df(spark, "disk_days", SAMPLE_CLEAN_ROWS),
        FolderStore(str(tmp_path), "json"),
    )
    (part_file,) = (tmp_path / reports.VAULT_DAYS).glob("part-*")
    assert json.loads(part_file.read_text()) == {
        "date": "2023-04-01",
        "vault_id": 7,
        "count": 2,
    }


def test_unknown_mode_is_rejected(spark, results):
    with pytest.raises(ValueError, match="Unknown mode"):
        save.save(make_df(spark, "disk_days", []), results, "ignore")


def test_check_reports_every_outcome(spark, caplog):
    rows = [("2023-04-01", "S", "M", "1", vault) for vault in ("1", "1", " 2")]
    with caplog.at_level(logging.INFO, logger="platterwatch"):
        outcomes_df = check.check(make_df(spark, "raw_telemetry", rows))

    assert [row.ok for row in outcomes_df.collect()] == [True, False, False]
    assert caplog.messages == [
        "Check query_1: success",
        "Check query_2_1: 1 keys differ, first "
        '{"model":"M","left":{"failures_count":2},"right":{"failures_count":3}}',
        "Check query_2_2: sizes differ, 1 against 2 rows",
    ]


def test_check_fails_for_store_with_duplicate_or_conflicting_rows(spark, tmp_path):
    def make_store(name, *failure_counts):
        store = FolderStore(str(tmp_path / name), "json")
        for count in failure_counts:
            save.save(
                make_df(spark, "disk_days", [(day(1), "S", "M", 1, 7)] * count),
                store,
                "append",
            )
        return store

    baseline_store = make_store("single", 3)
    for invalid_store in (make_store("doubled", 3, 3), make_store("conflicting", 2, 3)):
        outcomes = rows_of(check.check_saved(spark, invalid_store, baseline_store))
        assert [row[1:5] for row in outcomes] == [(2, 1, 1, False)] * 3


def test_redelivered_file_is_retracted_exactly_once(spark, data_dir, results):
    lines = SAMPLE_CSV.splitlines()
    files = {
        1: enumerate(lines, 1),
        2: enumerate(lines, 50),
        3: enumerate(reversed(lines), 1),
    }
    archive_df = make_df(
        spark,
        "csv_lines",
        [(file_id, *line) for file_id in files for line in files[file_id]],
    )
    clean_table = retract.BucketedCleanTable(spark, data_dir)
    clean_table.store(archive_df)

    expected_changes = [
        (day(1), 7, 6, 4, 6, 4, "insert"),
        (None, 8, 3, 2, None, None, "none"),
    ]
    assert_same_rows(clean_table.retract(archive_df, results), expected_changes)
    updates = clean_table.table.updates()
    assert_same_rows(
        clean_table.retract(archive_df, results).select("change"), [("none",)] * 2
    )
    assert clean_table.table.updates() == updates
    assert rows_of(clean_table.retracted.read()) == [(2, 1)]
    assert_same_rows(ingest.load_clean(spark, data_dir), SAMPLE_CLEAN_ROWS * 2)
    assert rows_of(save.load_saved_results(spark, results)[reports.VAULT_DAYS]) == [
        (day(1), 7, 4)
    ]


def test_analysis_times_each_query_on_its_source(spark, data_dir, monkeypatch):
    scanned_files = []
    monkeypatch.setattr(
        analysis, "materialize", lambda df: scanned_files.append(df.inputFiles()) or df
    )
    ingest.store_clean(
        make_df(spark, "disk_days", SAMPLE_CLEAN_ROWS), data_dir, ["csv"]
    )
    assert (
        len(analysis.analyze(spark, data_dir, ["filtered.csv"]).timings)
        == len(scanned_files)
        == 3
    )
    assert all("filtered.csv" in files[0] for files in scanned_files)


def test_analysis_detects_stale_copy(spark, data_dir):
    names = ingest.store_clean(
        make_df(spark, "disk_days", SAMPLE_CLEAN_ROWS), data_dir, ["avro"]
    )
    stale_df = make_df(spark, "disk_days", SAMPLE_CLEAN_ROWS[1:])
    formats.store(stale_df, f"{data_dir}/filtered.avro", "overwrite")
    with pytest.raises(analysis.FormatMismatchError):
        analysis.analyze(spark, data_dir, names)


def test_analysis_rejects_unknown_extension(spark, data_dir):
    with pytest.raises(ValueError, match="Unknown format"):
        analysis.analyze(spark, data_dir, ["filtered.xlsx"])


class TestFlow:
    @pytest.fixture
    def run(self, spark, input_dir, data_dir, results):
        def run_and_read_bursts():
            flow.run_pipeline(spark, input_dir, data_dir, results.root)
            return rows_of(save.load_saved_results(spark, results)[reports.VAULT_DAYS])

        return run_and_read_bursts

    def test_restart_between_stages_skips_ingestion(self, run, data_dir, monkeypatch):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(flow, "save", lambda *_: 1 / 0)
            run()
        (part_file,) = Path(data_dir, ingest.CLEAN_TABLE).glob("part-*")
        assert run() == [(day(1), 7, 2)]
        assert part_file.exists()

    def test_incomplete_clean_table_is_not_reused(self, spark, run, data_dir):
        ingest.store_clean(
            make_df(spark, "disk_days", SAMPLE_CLEAN_ROWS[:1]), data_dir, []
        )
        assert run() == [(day(1), 7, 2)]

    def test_new_input_file_is_ingested(self, run, input_dir):
        run()
        Path(input_dir, "second.csv").write_text(SAMPLE_CSV)
        assert run() == [(day(1), 7, 4)]


def test_refresh_updates_saved_bursts(spark, tmp_path):
    stored_rows = [
        (day(1), f"{vault}{disk}", "M", 1, vault)
        for vault in (1, 2, 3)
        for disk in "ab"
    ]
    updates = [("1a", 0, 1), ("2c", 1, 2), ("4a", 1, 4), ("4b", 1, 4)]
    feed_rows = [
        (n, make_timestamp(2), day(1), disk, "M", *rest)
        for n, (disk, *rest) in enumerate(updates)
    ]
    disk_days_df = make_df(spark, "disk_days", stored_rows)
    table = refresh.open_burst_table(spark, str(tmp_path))
    table.replace(reports.bursts(disk_days_df))

    changes_df = refresh.refresh_bursts(
        table, disk_days_df, make_df(spark, "disk_feed", feed_rows)
    )
    expected_changes = [(1, "delete"), (2, "update"), (3, "same"), (4, "insert")]
    assert_same_rows(changes_df.select("vault_id", "change"), expected_changes)
    expected_bursts = [(day(1), 2, 3), (day(1), 3, 2), (day(1), 4, 2)]
    assert_same_rows(table.read(), expected_bursts)
    refresh.apply_changes(table, changes_df)
    assert_same_rows(table.read(), expected_bursts)
