"""The save job: compute the three published results and write them to a result store."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from platterwatch.operators import reports
from platterwatch.operators.ordering import with_running_total
from platterwatch.scratch import materialize
from platterwatch.session import run_concurrently
from platterwatch.sources.files import Files
from platterwatch.sources.result_stores import FolderStore, ResultStore

MODES = ("overwrite", "append")

# Maps each downloadable export file to the results it contains.
EXPORT_FILES = {
    "query_1.csv": (reports.VAULT_DAYS,),
    "query_2.csv": (reports.TOP_MODELS, reports.TOP_VAULTS),
}


def compute_results(disk_days: DataFrame) -> dict[str, DataFrame]:
    """Compute the three results, keyed by name, from a single scan of ``disk_days``."""
    return reports.build_published_results(materialize(reports.preaggregate(disk_days)))


def write_results(
    results: Mapping[str, DataFrame], target: ResultStore, mode: str
) -> None:
    """Write the results to ``target`` concurrently, in overwrite or append mode."""
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; expected one of {', '.join(MODES)}")
    write_tasks = (
        partial(target.write, df, name, mode) for name, df in results.items()
    )
    run_concurrently(results[reports.VAULT_DAYS].sparkSession, write_tasks)


def save(disk_days: DataFrame, target: ResultStore, mode: str = "overwrite") -> None:
    """Compute the results from the clean table and write them to ``target``."""
    write_results(compute_results(disk_days), target, mode)


def load_saved_results(
    spark: SparkSession, source: ResultStore
) -> dict[str, DataFrame]:
    """Load the three saved results, keyed by name."""
    return {
        name: source.read(spark, name, layout.schema)
        for name, layout in reports.RESULT_LAYOUTS.items()
    }


def load_ordered_results(spark: SparkSession, results_dir: str) -> DataFrame:
    """Union the saved CSV results, adding each row's 1-based ``position`` within its result."""
    # Each CSV file is read by a single task, so the generated ids follow its row order.
    order_columns = {
        "file": col("_metadata.file_name"),
        "row": monotonically_increasing_id(),
    }
    saved_results = load_saved_results(spark, FolderStore(results_dir, "csv"))
    indexed_results = {
        name: df.withColumns(order_columns) for name, df in saved_results.items()
    }
    combined_df = reports.union_results(indexed_results, *order_columns)
    numbered_df = with_running_total(
        combined_df, "position", lit(1), ["result"], col("file"), "row"
    )
    return numbered_df.selectExpr(
        "result", "position", "* EXCEPT (result, position, file, row)"
    )


def export(spark: SparkSession, results_dir: str, export_dir: str) -> None:
    """Concatenate the saved CSV part files into ``EXPORT_FILES``, keeping one header per result.

    The part files are already sorted, so their bytes are streamed sequentially.
    """
    fs = Files(spark)
    for file_name, result_names in EXPORT_FILES.items():
        parts = []
        for result_name in result_names:
            header = (
                ",".join(
                    StructType.fromDDL(reports.RESULT_LAYOUTS[result_name].schema).names
                )
                + "\n"
            )
            for index, part_file in enumerate(fs.names(f"{results_dir}/{result_name}")):
                parts.append(
                    (
                        f"{results_dir}/{result_name}/{part_file}",
                        len(header) if index else 0,
                    )
                )
        fs.concatenate(parts, f"{export_dir}/{file_name}")
