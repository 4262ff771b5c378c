"""CLI command handlers. Each takes the parsed arguments declared in ``cli``.

A handler returns an exit status, or ``None`` on success, and raises ``ValueError`` for invalid
arguments. Its docstring is used as the command's help text.
"""

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platterwatch.functions.parts import Layout
from platterwatch.models import failure_risk
from platterwatch.operators import dashboards
from platterwatch.plans import analysis, check, flow, ingest, retract, save
from platterwatch.queries.catalog import QUERIES
from platterwatch.session import get_session
from platterwatch.sources import tables
from platterwatch.sources.formats import infer_format, load, store
from platterwatch.sources.result_stores import ResultStore, open_store
from platterwatch.streaming import fleet, incidents, publishing, rankings
from platterwatch.streaming.ingest import CsvIngestion, FeedMerge, ReportRouting
from platterwatch.streaming.job import JobWithHistory, unused_folders

STREAM_JOBS = {
    "ingest": CsvIngestion,
    "merge": FeedMerge,
    "publish-files": publishing.FilePublishing,
    "publish-feed": publishing.CorrectionPublishing,
    "routes": ReportRouting,
    "bursts": rankings.LiveBursts,
    "top-models": rankings.CorrectedTopModels,
    "top-vaults": rankings.LiveTopVaults,
    "sliding-ranking": rankings.SlidingVaultRanking,
    "alerts": incidents.VaultAlerts,
    "sessions": incidents.FailureSessions,
    "disk-status": fleet.DiskStatus,
    "moved-disks": fleet.NewAndMovedDisks,
    "temperatures": fleet.VaultTemperatures,
}


def _spark(args: Namespace) -> SparkSession:
    return get_session(f"platterwatch {args.command}")


def _open_result_store(args: Namespace) -> ResultStore:
    return open_store(args.location, args.target, dict(args.option))


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=100)


def _create_sink(args: Namespace) -> Callable[[DataFrame], None]:
    """Return a sink that writes to ``--output`` or shows a preview. Fail fast on a bad format."""
    if args.output is None:
        return _show
    return partial(store, path=args.output, file_format=infer_format(args.output))


def _read_telemetry(args: Namespace) -> DataFrame:
    """Read ``--readings`` with all columns as strings, so raw and typed input are handled alike."""
    df = load(_spark(args), args.readings)
    return df.withColumns({name: df[name].cast("string") for name in df.columns})


def _layout(args: Namespace) -> Layout | None:
    overrides = {
        name: value
        for name in Layout._fields
        if (value := vars(args).get(name)) is not None
    }
    return Layout(**overrides) if overrides else None


def _exit_status(check_results: DataFrame) -> int:
    return 0 if check_results.filter("NOT ok").isEmpty() else 1


def ingest_files(args: Namespace) -> None:
    """Clean the input CSV files and write the clean table in every format."""
    ingest.ingest(_spark(args), args.input, args.data)


def ingest_sensors(args: Namespace) -> None:
    """Ingest sensor readings from the input CSV files into one typed table."""
    ingest.ingest_sensors(_spark(args), args.input, args.data, args.sensors)


def quarantine_rows(args: Namespace) -> None:
    """Split the raw rows into valid and quarantine tables, and report the rejection reasons."""
    ingest.quarantine_invalid_rows(
        ingest.load_records(_spark(args), args.data, args.multiline), args.data
    )


def save_results(args: Namespace) -> None:
    """Compute the three published results and save them."""
    if args.export and (args.location, args.mode) != ("hdfs", "overwrite"):
        raise ValueError("--export needs the location hdfs and the mode overwrite")
    target = _open_result_store(args)
    spark = _spark(args)
    save.save(ingest.load_clean(spark, args.data), target, args.mode)
    if args.export:
        save.export(spark, args.target, args.export)


def run_flow(args: Namespace) -> None:
    """Run the pipeline from input CSV files to saved CSV results, resuming if interrupted."""
    flow.run_pipeline(_spark(args), args.input, args.data, args.results)


def check_policies(args: Namespace) -> int:
    """Compare the results under strict and permissive cleaning; exit with 1 if they differ."""
    return _exit_status(
        check.check(ingest.load_raw(_spark(args), args.data, args.multiline))
    )


def compare_results(args: Namespace) -> int:
    """Compare two folders of saved CSV results row by row; exit with 1 if they differ."""
    return _exit_status(check.check_row_order(_spark(args), *args.folders))


def retract_files(args: Namespace) -> None:
    """Remove duplicate file deliveries from the clean table, and save the results."""
    sink = _create_sink(args)
    target = _open_result_store(args)
    spark = _spark(args)
    lines = tables.csv_lines(spark, args.tables)
    clean_table = retract.BucketedCleanTable(spark, args.data, _layout(args))
    if not clean_table.table.exists():
        clean_table.store(lines)
    sink(clean_table.retract(lines, target).filter("change != 'none'"))


def analyze_formats(args: Namespace) -> None:
    """Run the queries on every stored format, and print their timings as CSV."""
    spark = _spark(args)
    sources = args.source or ingest.list_stored_sources(spark, args.data)
    print(
        analysis.analyze(spark, args.data, sources, args.multiline).timings_csv(),
        end="",
    )


def fill_menus(args: Namespace) -> None:
    """List the vaults or models available as dashboard filters."""
    sink = _create_sink(args)
    source = _open_result_store(args)
    build_menus = (
        dashboards.vault_menus if args.entries == "vaults" else dashboards.model_menus
    )
    sink(build_menus(save.load_saved_results(_spark(args), source)))


def fill_panel(args: Namespace) -> None:
    """Query the saved results for one dashboard. An omitted filter matches all values."""
    sink = _create_sink(args)
    source = _open_result_store(args)
    spark = _spark(args)
    filters = (args.vault, args.model, args.since, args.until)
    view = dashboards.single_view(spark, args.dashboard, *filters)
    sink(
        dashboards.PANEL_FUNCTIONS[args.dashboard](
            save.load_saved_results(spark, source), view
        ).drop("view_id")
    )


def run_stream(args: Namespace) -> None:
    """Run a streaming job until it has caught up, or indefinitely with --every."""
    job_type = STREAM_JOBS[args.job]
    if issubclass(job_type, JobWithHistory) != bool(args.data):
        raise ValueError(
            "--data is needed by merge, publish-feed and moved-disks, and by no other"
        )
    if args.every and args.output:
        raise ValueError("--output needs a job that ends, so leave out --every")
    if args.results and not issubclass(job_type, publishing.PublishingJob):
        raise ValueError(
            "--results is only for the jobs publish-files and publish-feed"
        )
    sink = _create_sink(args)
    job_kwargs = (
        {"results": open_store(*args.results, dict(args.option))}
        if args.results
        else {}
    )
    job = job_type(_spark(args), args.state, _layout(args), **job_kwargs)
    if args.data:
        job.begin_with(ingest.load_clean(job.spark, args.data))
    query = job.start(
        args.input, args.every, args.max_batch_bytes, args.state_partitions
    )
    query.awaitTermination()
    sink(job.result())


def list_unused(args: Namespace) -> None:
    """List a streaming job's folders that are referenced only by outdated table versions."""
    for folder in unused_folders(_spark(args), args.state, args.keep):
        print(folder)


def train_risk(args: Namespace) -> None:
    """Train and save a model that predicts disk failure within a week from sensor readings."""
    failure_risk.train(_read_telemetry(args), args.before, args.model)


def score_risk(args: Namespace) -> None:
    """Score each disk-day's failure risk with a saved model, or explain high-risk predictions."""
    sink = _create_sink(args)
    apply_model = failure_risk.explain if args.explain else failure_risk.score
    sink(apply_model(_read_telemetry(args), args.since, args.model))


def run_query(args: Namespace) -> None:
    """Run a built-in query."""
    sink = _create_sink(args)
    sink(QUERIES[args.name].run(_spark(args), args.tables))


def describe_queries(args: Namespace) -> None:
    """List the built-in queries, or describe one of them."""
    if args.name:
        print(QUERIES[args.name].description)
        return
    for name, query in QUERIES.items():
        print(f"{name:30}{query.description.splitlines()[0]}")
