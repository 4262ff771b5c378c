"""Queries that compare the published results across cleaning policies and file formats."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators import cleaning, policy_diffs
from platterwatch.plans import analysis, check, ingest, save
from platterwatch.queries import sql_parts as sql
from platterwatch.schemas import CORE_COLUMNS
from platterwatch.scratch import new_folder
from platterwatch.session import run_concurrently
from platterwatch.sources import tables
from platterwatch.sources.files import Files
from platterwatch.sources.formats import store
from platterwatch.sources.result_stores import open_store


def _full_outer_join_sql(strict: str, permissive: str, *join_keys: str) -> str:
    """Build a null-safe full outer join of ``l`` and ``r``; ``here`` is null on a missing side."""
    join_condition = " AND ".join(
        f"l.{key} IS NOT DISTINCT FROM r.{key}" for key in join_keys
    )
    return f"""(SELECT *, true AS here FROM ({strict})) AS l
        FULL JOIN (SELECT *, true AS here FROM ({permissive})) AS r ON {join_condition}"""


_BURSTS = _full_outer_join_sql(
    sql.bursts(sql.STRICT), sql.bursts(sql.PERMISSIVE), "date", "vault_id"
)
_FAILING = "max(failure) > 0"

# An empty model in a raw CSV file is read as null.
_STRICT_CSV, _PERMISSIVE_CSV = (
    f"(SELECT * REPLACE (nullif(model, '') AS model) FROM {source})"
    for source in (sql.STRICT, sql.PERMISSIVE)
)


def check_results(spark: SparkSession, folder: str) -> DataFrame:
    """Run the check job on a CSV copy of the raw rows to compare strict and permissive cleaning.

    A mismatch means malformed rows affect the published results; the ``diff_`` queries show where.
    Left is strict and right is permissive.

    Columns: check, n_left, n_right, n_mismatch, ok
    """
    data_dir = new_folder(spark, "data")
    raw_df = tables.raw_telemetry(spark, folder).select(*CORE_COLUMNS)
    store(raw_df, f"{data_dir}/{ingest.RAW_CSV}")
    return check.check(ingest.load_raw(spark, data_dir)).drop("first_mismatch")


CHECK_RESULTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS "check", count(l.here) AS n_left, count(r.here) AS n_right,
               count(*) FILTER (l IS DISTINCT FROM r) AS n_mismatch, n_mismatch = 0 AS ok
        FROM {join_sql}"""
    for name, join_sql in {
        "query_1": _BURSTS,
        "query_2_1": _full_outer_join_sql(
            sql.top_models(_STRICT_CSV), sql.top_models(_PERMISSIVE_CSV), "model"
        ),
        "query_2_2": _full_outer_join_sql(
            sql.top_vault_arrays(_STRICT_CSV, _FAILING),
            sql.top_vault_arrays(_PERMISSIVE_CSV),
            "vault_id",
        ),
    }.items()
)


def check_saved_results(spark: SparkSession, folder: str) -> DataFrame:
    """Save the results as CSV and as JSON documents, and check that the two stores match.

    Users read the CSV files and dashboards read the documents, so both must preserve every value.
    Left is CSV and right is documents.

    Columns: check, n_left, n_right, n_mismatch, ok
    """
    results = save.compute_results(tables.disk_days(spark, folder))
    stores = [
        open_store(location, new_folder(spark, "results"))
        for location in ("hdfs", "json")
    ]
    for target in stores:
        save.write_results(results, target, "overwrite")
    return check.check_saved(spark, *stores).drop("first_mismatch")


CHECK_SAVED_RESULTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS "check", count(*) AS n_left, count(*) AS n_right,
               0::BIGINT AS n_mismatch, true AS ok
        FROM ({build_sql("disk_days")})"""
    for name, build_sql in {
        "query_1": sql.bursts,
        "query_2_1": sql.top_models,
        "query_2_2": sql.top_vaults,
    }.items()
)


def analyze_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw rows as CSV and the clean rows in every format, then query each copy.

    The Avro results are verified but not returned, since not every Spark installation can write
    Avro.

    Columns: source, result, date, vault_id, model, failures, list_of_models
    """
    data_dir = new_folder(spark, "data")
    raw_df = tables.raw_telemetry(spark, folder)
    clean_df = cleaning.clean_strict(cleaning.empty_as_null(raw_df))
    write_raw = partial(store, raw_df, f"{data_dir}/{ingest.RAW_CSV}")
    write_clean = partial(ingest.store_clean, clean_df, data_dir)
    _, clean_sources = run_concurrently(spark, [write_raw, write_clean])
    format_analysis = analysis.analyze(
        spark, data_dir, [*clean_sources, ingest.RAW_CSV]
    )
    Files(spark).write_text(f"{data_dir}/timings.csv", format_analysis.timings_csv())
    return format_analysis.results.filter("NOT endswith(source, '.avro')")


ANALYZE_FORMATS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source, * EXCLUDE (position) FROM ({sql.stacked_results(source)})"
    for name, source in {
        "dataset.csv": _PERMISSIVE_CSV,
        "filtered.csv": _STRICT_CSV,
        "filtered.parquet": _STRICT_CSV,
    }.items()
)


def diff_vault_day_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vault-days whose bursts differ between strict and permissive cleaning.

    These are the bursts that malformed vault ids create, hide or resize. Left is strict and right
    is permissive.

    Columns: date, vault_id, left_count, right_count, kind
    """
    return policy_diffs.diff_bursts(tables.raw_telemetry(spark, folder))


DIFF_VAULT_DAY_RESULTS_SQL = f"""
    SELECT coalesce(l.date, r.date) AS date, coalesce(l.vault_id, r.vault_id) AS vault_id,
           l.count AS left_count, r.count AS right_count,
           CASE WHEN r.here IS NULL THEN 'left_only' WHEN l.here IS NULL THEN 'right_only'
                ELSE 'different' END AS kind
    FROM {_BURSTS} WHERE l.count IS DISTINCT FROM r.count"""


def diff_model_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the strict and permissive model rankings by position.

    Shows whether the rows that ingestion drops would change the order. Left is strict and right is
    permissive.

    Columns: position, left_model, left_count, right_model, right_count, same
    """
    return policy_diffs.diff_model_rankings(tables.raw_telemetry(spark, folder))


def _ranked_models_sql(source: str) -> str:
    return f"""SELECT *, row_number() OVER ({sql.ranking_order("model")})::INTEGER AS position
        FROM ({sql.top_models(source)})"""


DIFF_MODEL_RANKINGS_SQL = f"""
    SELECT coalesce(l.position, r.position) AS position,
           l.model AS left_model, l.failures_count AS left_count,
           r.model AS right_model, r.failures_count AS right_count,
           l IS NOT DISTINCT FROM r AS same
    FROM {_full_outer_join_sql(*map(_ranked_models_sql, (sql.STRICT, sql.PERMISSIVE)), "position")}"""


def diff_vault_model_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all vaults whose failure totals or failed models differ between cleaning policies.

    Not limited to the top ten, so it also finds failures that ingestion drops from lower-ranked
    vaults. Left is strict and right is permissive.

    Columns: vault_id, kind, left_count, right_count, extra_models
    """
    return policy_diffs.diff_vault_model_sets(tables.raw_telemetry(spark, folder))


DIFF_VAULT_MODEL_SETS_SQL = f"""
    SELECT r.vault_id, if(l.here IS NULL, 'right_only', 'different') AS kind,
           l.failures_count AS left_count, r.failures_count AS right_count,
           [model FOR model IN r.list_of_models
            IF NOT coalesce(list_contains(l.list_of_models, model), false)] AS extra_models
    FROM {_full_outer_join_sql(sql.vault_failures(sql.STRICT, _FAILING), sql.vault_failures(sql.PERMISSIVE), "vault_id")}
    WHERE l IS DISTINCT FROM r"""
