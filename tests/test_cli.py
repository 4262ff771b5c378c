"""Test the CLI commands end to end, from input file to exported results."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platterwatch import cli, commands
from platterwatch.queries.catalog import QUERIES
from tests.support import SAMPLE_CSV, make_arrow_table, day, make_timestamp


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``~`` to a temp directory with one CSV file in ``~/in``."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first.csv").write_text(SAMPLE_CSV)
    monkeypatch.setattr(commands, "get_session", lambda _: spark)
    return lambda line: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in line.split()]
    )


def test_ingest_save_check_and_analysis(command, tmp_path, capsys):
    assert command("ingest --input ~/in --data ~/data") == 0

    assert command("save hdfs ~/results --data ~/data --export ~/out") == 0
    assert (
        tmp_path / "out/query_1.csv"
    ).read_text() == "date,vault_id,count\n2023-04-01,7,2\n"
    assert (tmp_path / "out/query_2.csv").read_text().splitlines() == [
        "model,failures_count",
        "A,1",
        '"B, 3.5""",1',
        ",",
        "vault_id,failures_count,list_of_models",
        '7,2,"A,B, 3.5"""',
        '8,,""',
    ]

    assert command("check --data ~/data") == 1

    assert command("analysis --data ~/data") == 0
    header, *timings = capsys.readouterr().out.splitlines()
    assert header == "filename,query,workers,load_seconds,run_seconds"
    assert len({tuple(line.split(",")[:2]) for line in timings}) == 4 * 3


def test_incomplete_ingestion_does_not_overwrite_saved_results(
    command, tmp_path, capsys
):
    command("run --input ~/in --data ~/data --results ~/results")
    saved_files = sorted((tmp_path / "results").rglob("part-*"))
    # Simulate a write killed before it commits, which leaves only a _temporary directory.
    (tmp_path / "crashed/filtered.parquet/_temporary").mkdir(parents=True)

    assert command("save hdfs ~/results --data ~/crashed") == 2
    assert "only partly written" in capsys.readouterr().err
    assert sorted((tmp_path / "results").rglob("part-*")) == saved_files


def test_compare_checks_row_order_but_ignores_model_list_order(command, tmp_path):
    def write_results(name, models, ranking="A,1\nB,1"):
        csv_by_result = {
            "query_1": "date,vault_id,count\n2023-04-01,7,2\n",
            "query_2_1": f"model,failures_count\n{ranking}\n",
            "query_2_2": f'vault_id,failures_count,list_of_models\n7,2,"{models}"\n',
        }
        for result, text in csv_by_result.items():
            (tmp_path / name / result).mkdir(parents=True)
            (tmp_path / name / result / "part-0.csv").write_text(text)

    write_results("sorted", "A,B")
    write_results("unsorted", "B,A")
    write_results("other", "A,C")
    assert command("compare ~/sorted ~/unsorted") == 0
    assert command("compare ~/sorted ~/other") == 1
    write_results("swapped", "A,B", "B,1\nA,1")
    assert command("compare ~/sorted ~/swapped") == 1


def test_run_saves_all_results(command, tmp_path):
    assert command("run --input ~/in --data ~/data --results ~/results") == 0
    result_names = sorted(
        result_dir.name for result_dir in (tmp_path / "results").iterdir()
    )
    assert result_names == ["query_1", "query_2_1", "query_2_2"]


def test_menus_and_panels_query_saved_results(command, tmp_path):
    def read_documents(name):
        part_files = (tmp_path / name).glob("part-*")
        return [
            json.loads(line)
            for path in part_files
            for line in path.read_text().splitlines()
        ]

    command("run --input ~/in --data ~/data --results ~/results")
    assert command("menus hdfs ~/results vaults --output ~/menu.json") == 0
    assert {"dashboard": "query_1", "_id": 7} in read_documents("menu.json")
    assert command("panel hdfs ~/results query_2_1 --model A --output ~/bars.json") == 0
    assert read_documents("bars.json") == [{"model": "A", "failures_count": 1}]
    assert (
        command("panel hdfs ~/results query_1 --since 2023-04-02 --output ~/late.json")
        == 0
    )
    assert read_documents("late.json") == []


def test_quarantine_logs_rejection_reasons(command, caplog):
    command("ingest --input ~/in --data ~/data")
    assert command("quarantine --data ~/data") == 0
    assert "Quarantined for bad_vault: 4 rows" in caplog.messages


def test_train_and_score_on_ingested_sensor_data(command, capsys):
    assert command("sensors --input ~/in --data ~/data") == 0
    common_args = "--readings ~/data/sensors.parquet --model ~/model"
    assert command(f"train {common_args} --before 2023-05-01") == 0
    assert command(f"score {common_args} --since 2023-04-01") == 0
    assert "S2|2023-04-01" in capsys.readouterr().out


def test_unused_lists_stale_stream_directories(command, tmp_path, capsys):
    (tmp_path / "feed").mkdir()
    for number in (1, 2):
        report = (number, make_timestamp(number), day(number), "S1", "M", 0, 1)
        pq.write_table(
            make_arrow_table("disk_feed", [report]), tmp_path / f"feed/{number}.parquet"
        )
        assert command("stream disk-status --input ~/feed --state ~/state") == 0
    capsys.readouterr()

    assert command("unused --state ~/state --keep 1") == 0
    table_dirs = [
        line.partition("/data/0000000001-")[0]
        for line in capsys.readouterr().out.split()
    ]
    assert table_dirs == [f"{tmp_path}/state/status", f"{tmp_path}/state/today"]


def test_stream_processes_available_input_and_prints_table(command, capsys):
    assert command("stream ingest --input ~/in --state ~/state") == 0
    assert 'B, 3.5"' in capsys.readouterr().out


@pytest.mark.parametrize(
    "steps",
    [
        [
            "stream ingest --input ~/in --state ~/state",
            "save json ~/results --data ~/state",
        ],
        ["stream publish-files --input ~/in --state ~/state --results json ~/results"],
    ],
)
def test_panel_updates_when_new_files_arrive(command, tmp_path, capsys, steps):
    def run_and_read_panel():
        assert [command(step) for step in steps] == [0] * len(steps)
        capsys.readouterr()
        assert command("panel json ~/results query_1 --vault 7") == 0
        return capsys.readouterr().out.replace(" ", "")

    assert "|2023-04-0100:00:00|2|" in run_and_read_panel()
    (tmp_path / "in" / "second.csv").write_text(SAMPLE_CSV)
    assert "|2023-04-0100:00:00|4|" in run_and_read_panel()


def test_query_stores_its_result(command, tmp_path, sample_tables):
    assert (
        command(f"query top_models --tables {sample_tables} --output ~/top.json") == 0
    )
    (part_file,) = Path(tmp_path, "top.json").glob("part-*")
    assert len(part_file.read_text().splitlines()) == 10


def test_queries_are_listed(command, capsys):
    assert command("queries") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert command("queries top_models") == 0
    assert "Columns: model, failures_count" in capsys.readouterr().out


def test_unknown_location_is_rejected(command):
    with pytest.raises(SystemExit):
        command("save tape ~/results --data ~/data")


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("save mongo db.invalid --data ~/data", "MONGO_USERNAME"),
        ("save json ~/results --data ~/data --export ~/out", "--export needs"),
        ("stream merge --input ~/in --state ~/state", "--data is needed"),
        (
            "stream bursts --input ~/in --state ~/state --results json ~/out",
            "--results is only",
        ),
        ("stream bursts --input ~/in --state ~/state --buckets 0", "some buckets"),
        (
            "retract json ~/results --tables ~/nothing --data ~/data",
            "Path does not exist",
        ),
        ("query top_models --tables ~ --output ~/top.xlsx", "Unknown format"),
        ("analysis --data ~/nothing", "Nothing to analyze"),
        ("check --data ~/nothing", "Path does not exist"),
    ],
)
def test_invalid_usage_fails_fast_with_error_message(
    command, capsys, monkeypatch, line, message
):
    monkeypatch.delenv("MONGO_USERNAME", raising=False)
    assert command(line) == 2
    assert message in capsys.readouterr().err
