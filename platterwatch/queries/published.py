"""Queries for the published results and the jobs that save them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from platterwatch.operators import cleaning, reports
from platterwatch.plans import save
from platterwatch.queries import sql_parts as sql
from platterwatch.scratch import new_folder
from platterwatch.sources import tables
from platterwatch.sources.result_stores import open_store


def vault_day_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure bursts: vault-days with 2, 3 or 4 failures.

    Concurrent failures reduce a vault's redundancy. Rows are sorted by descending failure count.

    Columns: date, vault_id, count
    """
    return reports.vault_day_failures(tables.disk_days(spark, folder))


VAULT_DAY_FAILURES_SQL = f"""
    {sql.bursts("disk_days")} ORDER BY count DESC, date NULLS FIRST, vault_id NULLS FIRST"""


def top_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten models with the most failures.

    Shows which models cause the most replacements. Raw counts are higher for widely deployed
    models; see ``model_failure_rates`` for normalized rates.

    Columns: model, failures_count
    """
    return reports.top_models(tables.disk_days(spark, folder))


TOP_MODELS_SQL = sql.top_models("disk_days")


def top_vaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten vaults with the most failures, each with its failed models.

    Shows where to send technicians and which spares they should bring. Models are returned as a
    sorted, comma-separated string.

    Columns: vault_id, failures_count, list_of_models
    """
    return reports.top_vaults(tables.disk_days(spark, folder))


TOP_VAULTS_SQL = sql.top_vaults("disk_days")


def top_failing_vaults_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top vaults directly from raw telemetry, excluding vaults with no failures.

    Can run before ingestion. Models are returned as an array so that names containing commas stay
    intact.

    Columns: vault_id, failures_count, list_of_models
    """
    clean_df = cleaning.clean_strict(tables.raw_telemetry(spark, folder))
    return reports.top_vaults(clean_df, failing_only=True, as_array=True)


TOP_FAILING_VAULTS_FROM_RAW_SQL = sql.top_vault_arrays(
    sql.STRICT, having="max(failure) > 0"
)


def save_results_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Save the results as CSV folders, export them as two files, and read the folders back.

    This is the user-facing output. ``position`` is the row number within each saved result.
    Columns that do not apply to a result are null.

    Columns: result, position, date, vault_id, model, failures, list_of_models
    """
    work_dir = new_folder(spark, "save")
    save.save(
        tables.disk_days(spark, folder), open_store("hdfs", f"{work_dir}/results")
    )
    save.export(spark, f"{work_dir}/results", f"{work_dir}/export")
    return save.load_ordered_results(spark, f"{work_dir}/results")


SAVE_RESULTS_CSV_SQL = sql.stacked_results("disk_days")


def save_results_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the results to the document store and count the copies of each document.

    The document store backs the dashboards. Results are written twice in overwrite mode and once
    in append mode, so each document has exactly two copies if both modes work correctly.

    Columns: collection, date, vault_id, model, failures, list_of_models, copies
    """
    store = open_store("json", new_folder(spark, "documents"))
    results = save.compute_results(tables.disk_days(spark, folder))
    for mode in ("overwrite", "overwrite", "append"):
        save.write_results(results, store, mode)
    documents_df = reports.union_results(save.load_saved_results(spark, store))
    copy_counts_df = documents_df.groupBy(*documents_df.columns).agg(
        count("*").alias("copies")
    )
    return copy_counts_df.withColumnRenamed("result", "collection")


SAVE_RESULTS_DOCUMENTS_SQL = f"""
    SELECT result AS collection, * EXCLUDE (result, position), 2::BIGINT AS copies
    FROM ({sql.stacked_results("disk_days")})"""
