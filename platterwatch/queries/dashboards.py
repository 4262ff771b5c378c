"""Queries that return dashboard data for all saved views at once."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators import dashboards
from platterwatch.plans import save
from platterwatch.queries import sql_parts as sql
from platterwatch.scratch import new_folder
from platterwatch.sources import tables
from platterwatch.sources.result_stores import open_store
from platterwatch.streaming.publishing import FilePublishing
from platterwatch.streaming.replay import replay_files

_CHOSEN_VAULT = "(vaults IS NULL OR list_contains(vaults, vault_id))"
_CHOSEN_MODEL = "(models IS NULL OR list_contains(models, model))"
_CHOSEN_TIME = (
    "(time_from IS NULL OR date >= time_from) AND (time_to IS NULL OR date <= time_to)"
)


def _save_and_load_collections(
    spark: SparkSession, folder: str
) -> dict[str, DataFrame]:
    """Save the published results as document collections and read them back."""
    store = open_store("json", new_folder(spark, "documents"))
    save.save(tables.disk_days(spark, folder), store)
    return save.load_saved_results(spark, store)


def dashboard_vault_menus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct vaults in the saved results, per dashboard.

    A menu should list only vaults that have data in its panel.

    Columns: dashboard, _id
    """
    return dashboards.vault_menus(_save_and_load_collections(spark, folder))


DASHBOARD_VAULT_MENUS_SQL = f"""
    SELECT 'query_1' AS dashboard, vault_id AS _id FROM ({sql.bursts("disk_days")})
    UNION SELECT 'query_2_2', vault_id FROM ({sql.top_vaults("disk_days")})"""


def dashboard_model_menus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top models and the distinct entries in the top vaults' model lists.

    Lists are split on every comma, as in the vault panel, so each entry can be used as a filter
    there.

    Columns: dashboard, _id
    """
    return dashboards.model_menus(_save_and_load_collections(spark, folder))


DASHBOARD_MODEL_MENUS_SQL = f"""
    SELECT 'query_2_1' AS dashboard, model AS _id FROM ({sql.top_models("disk_days")})
    UNION SELECT 'query_2_2', unnest(string_split(list_of_models, ','))
    FROM ({sql.top_vaults("disk_days")})"""


def dashboard_vault_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved bursts, filtered by each view's vaults and time range.

    These are the points of the time series. Two vaults with the same burst size on the same day
    produce duplicate rows.

    Columns: view_id, date, count
    """
    views_df = tables.dashboard_views(spark, folder)
    return dashboards.vault_series(_save_and_load_collections(spark, folder), views_df)


DASHBOARD_VAULT_SERIES_SQL = f"""
    SELECT view_id, date::TIMESTAMP AS date, count
    FROM dashboard_views JOIN ({sql.bursts("disk_days")}) ON {_CHOSEN_VAULT} AND {_CHOSEN_TIME}
    WHERE dashboard = 'query_1'"""


def dashboard_model_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved top ten models, filtered by each view's models.

    These are the bars of the model chart. The filter applies after ranking, so models outside the
    top ten never appear.

    Columns: view_id, model, failures_count
    """
    return dashboards.model_bars(
        _save_and_load_collections(spark, folder), tables.dashboard_views(spark, folder)
    )


DASHBOARD_MODEL_BARS_SQL = f"""
    SELECT view_id, model, failures_count
    FROM dashboard_views JOIN ({sql.top_models("disk_days")}) ON {_CHOSEN_MODEL}
    WHERE dashboard = 'query_2_1'"""


def dashboard_vault_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved top ten vaults, filtered by each view's vaults and models.

    These are the bars of the vault chart. A vault passes the model filter if any selected model
    failed in it, and keeps its full model list.

    Columns: view_id, vault_id, failures_count, list_of_models
    """
    return dashboards.vault_bars(
        _save_and_load_collections(spark, folder), tables.dashboard_views(spark, folder)
    )


DASHBOARD_VAULT_BARS_SQL = f"""
    WITH bars AS (
        SELECT * REPLACE (string_split(list_of_models, ',') AS list_of_models)
        FROM ({sql.top_vaults("disk_days")}))
    SELECT view_id, bars.*
    FROM dashboard_views
    JOIN bars ON {_CHOSEN_VAULT} AND (models IS NULL OR list_has_any(models, list_of_models))
    WHERE dashboard = 'query_2_2'"""


def stream_csv_to_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the CSV files through the full pipeline and return the panel data for every view.

    Each micro-batch updates the clean table and the saved results, and therefore all panels.

    Columns: view_id, dashboard, date, vault_id, model, failures, list_of_models
    """
    job = FilePublishing(spark, new_folder(spark, "job"))
    replay_files(job, tables.csv_lines(spark, folder))
    return dashboards.get_all_panel_data(
        job.saved(), tables.dashboard_views(spark, folder)
    )


STREAM_CSV_TO_DASHBOARDS_SQL = f"""
    SELECT view_id, dashboard, date, vault_id, model, failures, list_of_models
    FROM dashboard_views JOIN ({sql.stacked_results(sql.INGESTED)}) ON dashboard = result
    WHERE CASE result
        WHEN 'query_1' THEN {_CHOSEN_VAULT} AND {_CHOSEN_TIME}
        WHEN 'query_2_1' THEN {_CHOSEN_MODEL}
        ELSE {_CHOSEN_VAULT}
             AND (models IS NULL OR list_has_any(models, string_split(list_of_models, ','))) END"""


def dashboard_live_model_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the model ranking for each view's vaults, models and time range.

    The model with the most failures in a subset of vaults or days may be missing from the saved top
    ten, so this reads ``disk_days`` directly.

    Columns: view_id, position, model, failures_count
    """
    views_df = tables.dashboard_views(spark, folder)
    return dashboards.rank_models_per_view(tables.disk_days(spark, folder), views_df)


DASHBOARD_LIVE_MODEL_RANKING_SQL = f"""
    WITH totals AS (
        SELECT view_id, model, sum(failure)::BIGINT AS failures_count
        FROM dashboard_views
        JOIN disk_days ON {_CHOSEN_VAULT} AND {_CHOSEN_MODEL} AND {_CHOSEN_TIME}
        WHERE failure > 0 GROUP BY ALL)
    SELECT view_id,
           row_number() OVER (PARTITION BY view_id {sql.ranking_order("model")})::INTEGER AS position,
           model, failures_count
    FROM totals QUALIFY position <= 10"""
