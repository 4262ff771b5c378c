"""End-to-end pipeline: ingest the input CSV files, write the clean table and save the results."""

import logging

from pyspark.sql import SparkSession

from platterwatch.operators.cleaning import clean_strict
from platterwatch.operators.csv_records import parse_lines
from platterwatch.plans.ingest import (
    CLEAN_TABLE,
    load_clean,
    validate_no_path_overlap,
    store_clean,
)
from platterwatch.plans.save import save
from platterwatch.sources.csv_files import compute_listing_digest, read_lines
from platterwatch.sources.files import Files
from platterwatch.sources.result_stores import FolderStore

log = logging.getLogger(__name__)

# Written last, inside the clean table's directory, so overwriting the table also removes it.
COMPLETION_MARKER = "_INGESTED"


def run_pipeline(
    spark: SparkSession, input_dir: str, data_dir: str, results_dir: str
) -> None:
    """Refresh the CSV results from the input directory. Safe to rerun after any interruption.

    Ingestion is skipped if the clean table was fully written from exactly the current input files.
    """
    validate_no_path_overlap(spark, input_dir, data_dir, results_dir)
    fs = Files(spark)
    clean_table_path = f"{data_dir}/{CLEAN_TABLE}"
    marker_path = f"{clean_table_path}/{COMPLETION_MARKER}"
    input_digest = compute_listing_digest(spark, input_dir)
    if fs.exists(marker_path) and fs.read_text(marker_path) == input_digest:
        log.info("The clean table is up to date with %s", input_dir)
    else:
        clean_df = clean_strict(parse_lines(read_lines(spark, input_dir)))
        store_clean(clean_df, data_dir, copy_formats=())
        fs.publish_text(marker_path, input_digest)
    save(load_clean(spark, data_dir), FolderStore(results_dir, "csv"))
