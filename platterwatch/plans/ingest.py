"""Ingestion jobs: load input CSV files into tables in the data directory."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from platterwatch import schemas
from platterwatch.operators.cleaning import clean_strict, empty_as_null, validate
from platterwatch.operators.csv_records import (
    parse_lines,
    read_sensors_by_header,
    parse_records,
)
from platterwatch.session import run_concurrently
from platterwatch.sources.csv_files import copy_lines, read_lines
from platterwatch.sources.files import Files
from platterwatch.sources.formats import is_available, load, is_multiline_csv, store
from platterwatch.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

# Dataset names within a data directory.
RAW_CSV = "dataset.csv"
CLEAN_NAME = "filtered"
CLEAN_TABLE = f"{CLEAN_NAME}.parquet"
# Used instead of the clean table when reports are corrected or retracted.
CORRECTED_TABLE = "disk_days"
SENSOR_TABLE = "sensors.parquet"
VALID_TABLE = "sound.parquet"
QUARANTINE_TABLE = "quarantine.parquet"

COPY_FORMATS = ("csv", "avro")
DEFAULT_SENSORS = ("power_on_hours", "temperature_c", "pending_sectors")


def validate_no_path_overlap(
    spark: SparkSession, input_dir: str, *output_dirs: str
) -> None:
    """Reject paths that would make a job overwrite its input or read its own output."""
    for output_dir in output_dirs:
        if Files(spark).overlap(input_dir, output_dir):
            raise ValueError(
                f"The input {input_dir} and the output {output_dir} must lie apart"
            )


def _require_complete_write(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise on a running or interrupted write, which would read as empty."""
    if Files(spark).exists(f"{path}/_temporary"):
        raise ValueError(
            f"{path} is only partly written; let ingestion finish or run it again"
        )
    return path


def load_clean(
    spark: SparkSession, data_dir: str, name: str = CLEAN_TABLE
) -> DataFrame:
    """Load the clean table, or one of its copies, from a data directory.

    ``data_dir`` may also be the directory of a streaming job that ingests or merges reports.
    """
    corrected_table = VersionedTable(
        spark, f"{data_dir}/{CORRECTED_TABLE}", schemas.DISK_DAY
    )
    if name == CLEAN_TABLE and corrected_table.exists():
        return corrected_table.read()
    df = load(
        spark, _require_complete_write(spark, f"{data_dir}/{name}"), schemas.DISK_DAY
    )
    return df.select(*schemas.CORE_COLUMNS)


def list_stored_sources(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of the raw CSV and the clean table copies present in a data directory."""
    names = Files(spark).names(data_dir)
    return [
        name for name in names if name == RAW_CSV or name.startswith(f"{CLEAN_NAME}.")
    ]


def load_records(
    spark: SparkSession, data_dir: str, multiline: bool = False
) -> DataFrame:
    """Load the raw CSV as strings, skipping each file's leading header. Empty values become null.

    By default ``csv_records.parse_records`` parses each line as one record, so large files are read
    in parallel and an unclosed quote corrupts only one line. Use ``multiline`` for well-formed
    files whose values may contain line breaks.
    """
    path = _require_complete_write(spark, f"{data_dir}/{RAW_CSV}")
    if multiline or is_multiline_csv(spark, path):
        return empty_as_null(load(spark, path, schemas.RAW_CORE, multiline=True))
    return parse_records(read_lines(spark, path))


def load_raw(spark: SparkSession, data_dir: str, multiline: bool = False) -> DataFrame:
    """Return the five core columns of :func:`load_records`."""
    return load_records(spark, data_dir, multiline).select(*schemas.CORE_COLUMNS)


def _replace(rows: DataFrame, data_dir: str, name: str) -> None:
    store(rows, f"{data_dir}/{name}", "overwrite")


def store_clean(
    clean: DataFrame, data_dir: str, copy_formats: Sequence[str] = COPY_FORMATS
) -> list[str]:
    """Write the clean table as Parquet, copy it to other formats and return the names written."""
    spark = clean.sparkSession
    _replace(clean, data_dir, CLEAN_TABLE)
    copy_names = []
    for file_format in copy_formats:
        if is_available(spark, file_format):
            copy_names.append(f"{CLEAN_NAME}.{file_format}")
        else:
            log.warning("Skipped the %s copy: this Spark lacks the format", file_format)
    stored_df = load_clean(spark, data_dir)
    run_concurrently(
        spark, (partial(_replace, stored_df, data_dir, name) for name in copy_names)
    )
    return [CLEAN_TABLE, *copy_names]


def ingest(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    copy_formats: Sequence[str] = COPY_FORMATS,
) -> None:
    """Overwrite the clean table, its copies and the verbatim raw lines in the data directory."""
    validate_no_path_overlap(spark, input_dir, data_dir)
    lines = read_lines(spark, input_dir)
    write_raw = partial(copy_lines, lines, f"{data_dir}/{RAW_CSV}")
    write_clean = partial(
        store_clean, clean_strict(parse_lines(lines)), data_dir, copy_formats
    )
    run_concurrently(spark, [write_clean, write_raw])


def ingest_sensors(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    sensors: Sequence[str] = DEFAULT_SENSORS,
) -> DataFrame:
    """Write and return one typed table of sensor readings from files with different schemas."""
    validate_no_path_overlap(spark, input_dir, data_dir)
    sensor_df = read_sensors_by_header(read_lines(spark, input_dir), sensors)
    _replace(sensor_df, data_dir, SENSOR_TABLE)
    return load(spark, f"{data_dir}/{SENSOR_TABLE}", sensor_df.schema.toDDL())


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows rejected by :func:`quarantine_invalid_rows`, with their rejection reasons."""
    schema = f"{schemas.RAW_CORE}, reasons array<string>, unparsed string"
    return load(spark, f"{data_dir}/{QUARANTINE_TABLE}", schema)


def quarantine_invalid_rows(raw_df: DataFrame, data_dir: str) -> dict[str, int]:
    """Write valid rows to a typed table, quarantine the rest and return row counts by reason."""
    spark = raw_df.sparkSession
    outputs = zip(validate(raw_df), (VALID_TABLE, QUARANTINE_TABLE))
    run_concurrently(
        spark, (partial(_replace, df, data_dir, name) for df, name in outputs)
    )
    reasons = load_quarantine(spark, data_dir).select(
        explode("reasons").alias("reason")
    )
    counts = dict(sorted(reasons.groupBy("reason").count().collect()))
    for reason, row_count in counts.items():
        log.info("Quarantined for %s: %d rows", reason, row_count)
    return counts
