"""Command-line interface. Cluster config comes from ``spark-submit`` or ``spark-defaults.conf``."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException

from platterwatch import commands
from platterwatch.functions.parts import PERIODS, Layout
from platterwatch.models.features import SENSORS
from platterwatch.operators.dashboards import PANEL_FUNCTIONS
from platterwatch.plans.save import MODES
from platterwatch.queries.catalog import QUERIES
from platterwatch.sources.result_stores import STORE_TYPES

# Arguments shared by several commands.
_SHARED_ARGUMENTS = {
    "--input": {"required": True, "help": "folder in which files arrive"},
    "--data": {"required": True, "help": "folder of the clean table and the raw copy"},
    "--state": {"required": True, "help": "folder of the job's progress and tables"},
    "--readings": {
        "required": True,
        "help": "Parquet table of raw or typed sensor readings",
    },
    "--model": {"required": True, "help": "path of the saved model"},
    "--tables": {"required": True, "help": "folder of the fleet's Parquet tables"},
    "--period": {
        "choices": PERIODS,
        "help": f"of new tables; default {Layout().period}",
    },
    "--buckets": {"type": int, "help": f"of new tables; default {Layout().buckets}"},
    "--multiline": {
        "action": "store_true",
        "help": "values of the raw CSV may span lines",
    },
    "--output": {
        "help": "store all rows at this new path, whose extension names the format"
    },
    "location": {"choices": STORE_TYPES, "help": "hdfs is CSV on any file system"},
    "target": {"help": "the results folder, or host:port for mongo"},
    "--option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "an option of the database connector",
    },
}
_RESULT_STORE_ARGS = ("location", "target", "--option")

# Spark error classes that indicate an invalid path argument.
_PATH_ERROR_CLASSES = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")

# Registers a subcommand, given its name, its handler and the names of its shared arguments.
AddCommand = Callable[..., ArgumentParser]


def _add_batch_commands(add_command: AddCommand) -> None:
    add_command("ingest", commands.ingest_files, "--input", "--data")

    sensors = add_command("sensors", commands.ingest_sensors, "--input", "--data")
    sensors.add_argument("--sensors", nargs="+", default=SENSORS, metavar="COLUMN")

    add_command("quarantine", commands.quarantine_rows, "--data", "--multiline")

    save = add_command("save", commands.save_results, *_RESULT_STORE_ARGS, "--data")
    save.add_argument("--mode", choices=MODES, default="overwrite")
    save.add_argument(
        "--export", metavar="FOLDER", help="also write two single CSV files here"
    )

    run = add_command("run", commands.run_flow, "--input", "--data")
    run.add_argument("--results", required=True, help="folder of the CSV results")

    path_args = ("--tables", "--data", "--output")
    add_command(
        "retract", commands.retract_files, *_RESULT_STORE_ARGS, *path_args, "--buckets"
    )

    add_command("check", commands.check_policies, "--data", "--multiline")
    add_command("compare", commands.compare_results).add_argument(
        "folders", nargs=2, metavar="RESULTS"
    )

    analysis = add_command(
        "analysis", commands.analyze_formats, "--data", "--multiline"
    )
    analysis.add_argument("--source", action="append", help="a name in the data folder")


def _add_dashboard_commands(add_command: AddCommand) -> None:
    menus = add_command("menus", commands.fill_menus, *_RESULT_STORE_ARGS, "--output")
    menus.add_argument("entries", choices=("vaults", "models"))

    panel = add_command("panel", commands.fill_panel, *_RESULT_STORE_ARGS, "--output")
    panel.add_argument("dashboard", choices=PANEL_FUNCTIONS)
    panel.add_argument("--vault", action="append", type=int)
    panel.add_argument("--model", action="append")
    panel.add_argument("--since", type=datetime.fromisoformat, metavar="TIME")
    panel.add_argument("--until", type=datetime.fromisoformat, metavar="TIME")


def _add_stream_commands(add_command: AddCommand) -> None:
    path_args = ("--input", "--state", "--output")
    stream = add_command(
        "stream", commands.run_stream, *path_args, "--period", "--buckets", "--option"
    )
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument("--data", help=_SHARED_ARGUMENTS["--data"]["help"])
    stream.add_argument(
        "--results", nargs=2, metavar=("LOCATION", "TARGET"), help="as for save"
    )
    stream.add_argument("--every", metavar="INTERVAL", help="such as '5 minutes'")
    stream.add_argument(
        "--max-batch-bytes", type=int, help="work off a backlog in such batches"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="of a new job; about one per core"
    )

    unused = add_command("unused", commands.list_unused, "--state")
    unused.add_argument(
        "--keep", type=int, default=2, help="number of versions that stay in use"
    )


def _add_model_commands(add_command: AddCommand) -> None:
    date_kwargs = {"required": True, "type": date.fromisoformat, "metavar": "DAY"}
    add_command("train", commands.train_risk, "--readings", "--model").add_argument(
        "--before", **date_kwargs
    )

    score = add_command(
        "score", commands.score_risk, "--readings", "--model", "--output"
    )
    score.add_argument("--since", **date_kwargs)
    score.add_argument("--explain", action="store_true")


def _add_query_commands(add_command: AddCommand) -> None:
    query = add_command("query", commands.run_query, "--tables", "--output")
    query.add_argument("name", choices=QUERIES, metavar="NAME")

    queries = add_command("queries", commands.describe_queries)
    queries.add_argument("name", nargs="?", choices=QUERIES, metavar="NAME")


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The selected command's handler is stored in ``args.run``."""
    parser = ArgumentParser(
        "platterwatch", description="Disk failure analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *shared_args: str) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in shared_args:
            command.add_argument(argument, **_SHARED_ARGUMENTS[argument])
        return command

    _add_batch_commands(add_command)
    _add_dashboard_commands(add_command)
    _add_stream_commands(add_command)
    _add_model_commands(add_command)
    _add_query_commands(add_command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 for a failed check and 2 for invalid arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("platterwatch").setLevel(logging.INFO)
    try:
        return args.run(args) or 0
    except (ValueError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in _PATH_ERROR_CLASSES
        ):
            raise
        print(f"platterwatch {args.command}: {error}", file=sys.stderr)
        return 2
