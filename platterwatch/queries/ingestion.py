"""Queries that ingest delivered files and raw rows into clean tables."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators import cleaning, column_types, csv_records, reports
from platterwatch.plans import flow, ingest, save
from platterwatch.queries import sql_parts as sql
from platterwatch.scratch import new_folder
from platterwatch.sources import tables
from platterwatch.sources.csv_files import restore_files
from platterwatch.sources.result_stores import FolderStore
from platterwatch.streaming.ingest import CsvIngestion
from platterwatch.streaming.replay import replay_files


def _restore_input_dir(spark: SparkSession, folder: str) -> str:
    """Restore the archived CSV files to a new input directory and return its path."""
    input_dir = new_folder(spark, "input")
    restore_files(tables.csv_lines(spark, folder), input_dir)
    return input_dir


def ingest_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered CSV files into every storage format and return the Parquet table.

    All reports are derived from this table. Headers, malformed rows and incorrectly quoted lines
    are filtered out, but remain in the raw copy.

    Columns: date, serial_number, model, failure, vault_id
    """
    data_dir = new_folder(spark, "data")
    ingest.ingest(spark, _restore_input_dir(spark, folder), data_dir)
    return ingest.load_clean(spark, data_dir)


INGEST_CSV_FILES_SQL = f"SELECT * EXCLUDE (file_id) FROM {sql.INGESTED}"


def ingest_csv_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the CSV files as a stream, across a stop and restart, and return the clean table.

    Each file is processed exactly once, so the table stays current without rereading old files.

    Columns: file_id, date, serial_number, model, failure, vault_id
    """
    job = CsvIngestion(spark, new_folder(spark, "ingestion"))
    return replay_files(job, tables.csv_lines(spark, folder))


INGEST_CSV_STREAM_SQL = f"SELECT * FROM {sql.INGESTED}"


def csv_files_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the CSV files and read back the saved results.

    Schedule this single idempotent job when only the published results are needed.

    Columns: result, date, vault_id, model, failures, list_of_models
    """
    work_dir = new_folder(spark, "flow")
    flow.run_pipeline(
        spark,
        _restore_input_dir(spark, folder),
        f"{work_dir}/data",
        f"{work_dir}/results",
    )
    return reports.union_results(
        save.load_saved_results(spark, FolderStore(f"{work_dir}/results", "csv"))
    )


CSV_FILES_TO_REPORTS_SQL = (
    f"SELECT * EXCLUDE (position) FROM ({sql.stacked_results(sql.INGESTED)})"
)


def read_csv_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Load three sensor columns into one table from CSV files with differing schemas.

    Columns and their order vary by collector, so they are resolved from each file's header. A
    sensor missing from a file is null.

    Columns: file_id, date, serial_number, vault_id, power_on_hours, temperature_c, pending_sectors
    """
    sensors_df = ingest.ingest_sensors(
        spark, _restore_input_dir(spark, folder), new_folder(spark, "data")
    )
    return sensors_df.drop("model", "failure")


READ_CSV_BY_HEADER_SQL = f"""
    SELECT file_id, {sql.parse_date()} AS date, serial_number, {sql.parse_vault_id()} AS vault_id,
           {sql.parse_reading("fields[list_position(header, 'power_on_hours')]")} AS power_on_hours,
           {sql.parse_reading("fields[list_position(header, 'temperature_c')]")} AS temperature_c,
           {sql.parse_reading("fields[list_position(header, 'pending_sectors')]")} AS pending_sectors
    FROM (SELECT *, first_value(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header
          FROM {sql.CSV_RECORDS}) AS records
    WHERE {sql.parse_vault_id("records.vault_id")} IS NOT NULL"""


def audit_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count the header, kept and dropped lines in each file, and flag redelivered files.

    Ingestion drops lines silently and double-counts redelivered files; this shows which collector
    is responsible. ``copy_of`` is the lowest file id with identical content.

    Columns: file_id, n_lines, n_headers, n_kept, n_dropped, first_date, last_date, copy_of
    """
    return csv_records.audit_files(tables.csv_lines(spark, folder))


AUDIT_CSV_FILES_SQL = f"""
    WITH files AS (
        SELECT file_id, count(*) AS n_lines,
               count(*) FILTER (vault_id = 'vault_id') AS n_headers,
               count({sql.parse_vault_id()}) AS n_kept,
               min({sql.parse_date()}) FILTER ({sql.parse_vault_id()} IS NOT NULL) AS first_date,
               max({sql.parse_date()}) FILTER ({sql.parse_vault_id()} IS NOT NULL) AS last_date,
               string_agg(line, chr(10) ORDER BY line_no) AS content
        FROM {sql.CSV_RECORDS} GROUP BY file_id)
    SELECT file_id, n_lines, n_headers, n_kept, n_lines - n_headers - n_kept AS n_dropped,
           first_date, last_date,
           nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
    FROM files"""


def clean_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows with a digits-only vault id, cast to the clean schema.

    This is the policy ingestion uses: the vault id alone separates reports from headers and
    malformed rows.

    Columns: date, serial_number, model, failure, vault_id
    """
    return cleaning.clean_strict(tables.raw_telemetry(spark, folder))


CLEAN_STRICT_SQL = f"SELECT * FROM {sql.STRICT}"


def clean_permissive(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw rows cast to the clean schema, with nulls for unparseable values.

    Use this when every failure must be retained, even those without a valid vault id.

    Columns: date, serial_number, model, failure, vault_id
    """
    return cleaning.clean_permissive(tables.raw_telemetry(spark, folder))


CLEAN_PERMISSIVE_SQL = f"SELECT * FROM {sql.PERMISSIVE}"


def quarantine_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store the valid raw rows, then return the quarantined rows with all rejection reasons.

    Rejected rows keep their original text so that they can be traced and repaired.

    Columns: date, serial_number, model, failure, vault_id, reasons
    """
    data_dir = new_folder(spark, "data")
    ingest.quarantine_invalid_rows(tables.raw_telemetry(spark, folder), data_dir)
    return ingest.load_quarantine(spark, data_dir).drop("unparsed")


QUARANTINE_RAW_ROWS_SQL = f"""
    SELECT date, serial_number, model, failure, vault_id,
           CASE WHEN vault_id = 'vault_id' THEN ['header'] ELSE [reason FOR reason IN [
               CASE WHEN {sql.parse_date()} IS NULL THEN 'bad_date' END,
               CASE WHEN coalesce(trim(serial_number, ' '), '') = '' THEN 'no_serial' END,
               CASE WHEN coalesce(trim(model, ' '), '') = '' THEN 'no_model' END,
               CASE WHEN coalesce(trim(failure, ' '), '') NOT IN ('0', '1') THEN 'bad_failure' END,
               CASE WHEN {sql.parse_vault_id()} IS NULL THEN 'bad_vault' END
           ] IF reason IS NOT NULL] END AS reasons
    FROM raw_telemetry WHERE len(reasons) > 0"""


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest type for each raw column and count its values by type.

    A single ``n/a`` widens a column to string. The counts distinguish a few malformed values from
    a true string column.

    Columns: column_name, n_null, n_integer, n_decimal, n_date, n_other, inferred_type
    """
    return column_types.infer_column_types(tables.raw_telemetry(spark, folder))


INFER_COLUMN_TYPES_SQL = f"""
    WITH kinds AS (
        SELECT column_name, try_cast(value AS INTEGER) IS NOT NULL AS fits_int,
               CASE WHEN coalesce(value, '') = '' THEN 'null'
                    WHEN regexp_full_match(value, '[+-]?[0-9]+')
                         AND try_cast(value AS BIGINT) IS NOT NULL THEN 'integer'
                    WHEN regexp_full_match(value, '[+-]?[0-9]+([.][0-9]+)?') THEN 'decimal'
                    WHEN {sql.parse_date("value")} IS NOT NULL THEN 'date'
                    ELSE 'other' END AS kind
        FROM (SELECT * FROM raw_telemetry WHERE vault_id IS DISTINCT FROM 'vault_id')
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    SELECT column_name,
           count(*) FILTER (kind = 'null') AS n_null,
           count(*) FILTER (kind = 'integer') AS n_integer,
           count(*) FILTER (kind = 'decimal') AS n_decimal,
           count(*) FILTER (kind = 'date') AS n_date,
           count(*) FILTER (kind = 'other') AS n_other,
           CASE WHEN count(kind) = n_null THEN 'string'
                WHEN bool_and(kind = 'null' OR kind = 'integer' AND fits_int) THEN 'int'
                WHEN bool_and(kind IN ('null', 'integer')) THEN 'bigint'
                WHEN bool_and(kind IN ('null', 'integer', 'decimal')) THEN 'double'
                WHEN bool_and(kind IN ('null', 'date')) THEN 'date'
                ELSE 'string' END AS inferred_type
    FROM (SELECT column_name FROM (DESCRIBE raw_telemetry)) LEFT JOIN kinds USING (column_name)
    GROUP BY column_name"""
