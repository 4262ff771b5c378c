"""Filter options and panel queries for the three dashboards.

Each panel query evaluates a whole table of views at once (see ``schemas.DASHBOARD_VIEW``). In a
view, a null list means "All", an empty list selects nothing, and null or duplicate elements are
ignored.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    split,
    struct,
    transform,
)

from platterwatch import schemas
from platterwatch.operators.ordering import top_k_per_group
from platterwatch.operators.reports import (
    MODEL_SEPARATOR,
    RANKING_SIZE,
    TOP_MODELS,
    TOP_VAULTS,
    VAULT_DAYS,
    union_results,
    ranking_order,
)

# Dates are compared as midnight timestamps. A null date matches only a fully unbounded time range.
_IN_TIME_WINDOW = """(time_from IS NULL OR CAST(date AS timestamp_ntz) >= time_from)
                 AND (time_to IS NULL OR CAST(date AS timestamp_ntz) <= time_to)"""
# Per-dashboard predicates, applied in addition to the vault or model selection.
_DASHBOARD_FILTERS = {
    VAULT_DAYS: _IN_TIME_WINDOW,
    TOP_MODELS: "true",
    TOP_VAULTS: f"""models IS NULL
                 OR arrays_overlap(models, split(list_of_models, '{MODEL_SEPARATOR}'))""",
}


def single_view(
    spark: SparkSession,
    dashboard: str,
    vaults: Sequence[int] | None = None,
    models: Sequence[str] | None = None,
    time_from: datetime.datetime | None = None,
    time_to: datetime.datetime | None = None,
) -> DataFrame:
    """Build a single-row views DataFrame from one user's filter selections."""
    view = (1, dashboard, vaults, models, time_from, time_to)
    return spark.createDataFrame([view], schemas.DASHBOARD_VIEW)


def _filter_options(
    saved: Mapping[str, DataFrame], dashboard: str, option: Column
) -> DataFrame:
    options = saved[dashboard].select(
        lit(dashboard).alias("dashboard"), option.alias("_id")
    )
    return options.distinct()


def vault_menus(saved: Mapping[str, DataFrame]) -> DataFrame:
    """Return the vault filter options for the time series and vault dashboards."""
    vault = col("vault_id")
    return _filter_options(saved, VAULT_DAYS, vault).union(
        _filter_options(saved, TOP_VAULTS, vault)
    )


def model_menus(saved: Mapping[str, DataFrame]) -> DataFrame:
    """Return the model filter options: ranked models and those listed for the top vaults."""
    vault_model = explode(split("list_of_models", MODEL_SEPARATOR))
    return _filter_options(saved, TOP_MODELS, col("model")).union(
        _filter_options(saved, TOP_VAULTS, vault_model)
    )


def _join_on_choices(
    df: DataFrame, key_col: str, views: DataFrame, filter_col: str
) -> DataFrame:
    """Join each row to the views whose ``filter_col`` list contains its ``key_col`` or is "All".

    This is an equi-join, so its cost scales with the output size. Each row has two join keys: its
    value and one of the wildcard buckets that represent "All" (one per shuffle partition). Each
    view joins on either its selected values or every bucket.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    typed_null = lit(None).cast(df.schema[key_col].dataType)

    def value_key(value: Column) -> Column:
        return struct(lit(-1).alias("lane"), value.alias("value"))

    def bucket_key(bucket: Column) -> Column:
        return struct(bucket.alias("lane"), typed_null.alias("value"))

    row_keys = array(
        value_key(col(key_col)), bucket_key(expr(f"pmod(hash(*), {num_buckets})"))
    )
    view_keys = coalesce(
        transform(array_distinct(array_compact(filter_col)), value_key),
        transform(expr(f"sequence(0, {num_buckets - 1})"), bucket_key),
    )
    return (
        df.withColumn("choice", explode(row_keys))
        .join(views.withColumn("choice", explode(view_keys)).drop(filter_col), "choice")
        .drop("choice")
    )


def _select_view_rows(
    saved: Mapping[str, DataFrame], views: DataFrame, dashboard: str
) -> DataFrame:
    """Return the saved rows matching each view of a dashboard, tagged with its ``view_id``."""
    df = saved[dashboard]
    views = views.filter(col("dashboard") == dashboard)
    key_col, filter_col = (
        ("model", "models") if dashboard == TOP_MODELS else ("vault_id", "vaults")
    )
    selected = _join_on_choices(df, key_col, views, filter_col).filter(
        _DASHBOARD_FILTERS[dashboard]
    )
    return selected.select("view_id", *df.columns)


def vault_series(saved: Mapping[str, DataFrame], views: DataFrame) -> DataFrame:
    """Return each view's time series points. Its vaults share one series and are not summed."""
    points = _select_view_rows(saved, views, VAULT_DAYS)
    return points.selectExpr("view_id", "CAST(date AS timestamp_ntz) AS date", "count")


def model_bars(saved: Mapping[str, DataFrame], views: DataFrame) -> DataFrame:
    """Return the saved model ranking, filtered to each view's models."""
    return _select_view_rows(saved, views, TOP_MODELS)


def vault_bars(saved: Mapping[str, DataFrame], views: DataFrame) -> DataFrame:
    """Return the ranked vaults selected by each view in which any of its models failed."""
    bars = _select_view_rows(saved, views, TOP_VAULTS)
    return bars.withColumn("list_of_models", split("list_of_models", MODEL_SEPARATOR))


def get_all_panel_data(saved: Mapping[str, DataFrame], views: DataFrame) -> DataFrame:
    """Return the rows each view selects on its dashboard, as saved, in ``union_results`` format."""
    combined = union_results(
        {name: _select_view_rows(saved, views, name) for name in saved}, "view_id"
    )
    return combined.selectExpr(
        "view_id", "result AS dashboard", "* EXCEPT (view_id, result)"
    )


# Each dashboard is named after the saved result that it shows.
PANEL_FUNCTIONS = {
    VAULT_DAYS: vault_series,
    TOP_MODELS: model_bars,
    TOP_VAULTS: vault_bars,
}


def rank_models_per_view(
    disk_days: DataFrame, views: DataFrame, k: int = RANKING_SIZE
) -> DataFrame:
    """Rank models within each view's vault, model and time filters.

    These rankings cannot be derived from the saved top ten.
    """
    failures = (
        disk_days.filter("failure > 0")
        .groupBy("date", "vault_id", "model")
        .agg(F.sum("failure").alias("failures"))
    )
    totals = (
        _join_on_choices(failures, "vault_id", views, "vaults")
        .filter(
            f"(models IS NULL OR array_contains(models, model)) AND {_IN_TIME_WINDOW}"
        )
        .groupBy("view_id", "model")
        .agg(F.sum("failures").alias("failures_count"))
    )
    ranking = top_k_per_group(totals, ["view_id"], ranking_order("model"), k)
    return ranking.select("view_id", "position", "model", "failures_count")
