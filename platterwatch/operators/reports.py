"""The three published results: failure bursts, and the top models and vaults by failure count.

All three sum ``failure`` as stored. Rows are not deduplicated, null failures are ignored, null
keys form their own group, and strings are compared exactly.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    sort_array,
)

BURST_SIZES = (2, 3, 4)
RANKING_SIZE = 10
MODEL_SEPARATOR = ","

# Output table names. The dashboards query the results by these names.
VAULT_DAYS = "query_1"
TOP_MODELS = "query_2_1"
TOP_VAULTS = "query_2_2"


class Layout(NamedTuple):
    """Schema and key columns of a saved result."""

    schema: str
    keys: tuple[str, ...]


RESULT_LAYOUTS = {
    VAULT_DAYS: Layout(
        "date date, vault_id bigint, count bigint", ("date", "vault_id")
    ),
    TOP_MODELS: Layout("model string, failures_count bigint", ("model",)),
    TOP_VAULTS: Layout(
        "vault_id bigint, failures_count bigint, list_of_models string", ("vault_id",)
    ),
}


def ranking_order(key: str) -> list[Column]:
    """Return the sort order for all rankings: failures descending, ties broken by ``key``."""
    return [desc_nulls_last("failures_count"), asc_nulls_first(key)]


def bursts(disk_days: DataFrame, sizes: Collection[int] = BURST_SIZES) -> DataFrame:
    """Return the vault-days whose failure ``count`` is in ``sizes``."""
    if 0 not in sizes:
        # Nearly all rows are healthy and cannot affect the sum; this filter is pushed down.
        disk_days = disk_days.filter("failure != 0")
    return (
        disk_days.groupBy("date", "vault_id")
        .agg(F.sum("failure").alias("count"))
        .filter(col("count").isin(*sizes))
    )


def vault_day_failures(
    disk_days: DataFrame, sizes: Collection[int] = BURST_SIZES
) -> DataFrame:
    """Return :func:`bursts` sorted by count descending, then by date and vault."""
    return bursts(disk_days, sizes).orderBy(desc("count"), "date", "vault_id")


def count_failures_by_model(disk_days: DataFrame) -> DataFrame:
    """Sum failures per model as ``failures_count``."""
    return disk_days.groupBy("model").agg(F.sum("failure").alias("failures_count"))


def top_models(disk_days: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the ``k`` models with the most failures."""
    return count_failures_by_model(disk_days).orderBy(*ranking_order("model")).limit(k)


def get_top_models_with_rank(disk_days: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return :func:`top_models` with a 1-based ``position`` column."""
    position = row_number().over(Window.orderBy(*ranking_order("model")))
    return top_models(disk_days, k).withColumn("position", position)


def failed_model_expr() -> Column:
    """Return ``model`` for failure rows that have a vault, and null otherwise."""
    return expr("if(failure > 0 AND vault_id IS NOT NULL, model, null)")


def aggregate_vault_failures(
    disk_days: DataFrame, failing_only: bool = False
) -> DataFrame:
    """Compute each vault's ``failures_count`` and a sorted array of its failed models.

    ``failing_only`` excludes vaults with no failure rows. Rows are pre-aggregated by vault and
    failed model, because collecting lists from all rows would make Spark sort the entire input.
    """
    vault_failures = (
        disk_days.groupBy("vault_id", failed_model_expr().alias("model"))
        .agg(F.sum("failure").alias("failures"), F.max("failure").alias("worst"))
        .groupBy("vault_id")
        .agg(
            F.sum("failures").alias("failures_count"),
            sort_array(collect_list("model")).alias("list_of_models"),
            F.max("worst").alias("worst"),
        )
    )
    return (
        vault_failures.filter("worst > 0") if failing_only else vault_failures
    ).drop("worst")


def rank_vaults(
    vault_failures: DataFrame, k: int = RANKING_SIZE, as_array: bool = False
) -> DataFrame:
    """Return the top ``k`` rows of :func:`aggregate_vault_failures`, with models comma-separated.

    Model names may contain commas; use ``as_array`` to keep the list unambiguous.
    """
    top_vaults = vault_failures.orderBy(*ranking_order("vault_id")).limit(k)
    if as_array:
        return top_vaults
    return top_vaults.withColumn(
        "list_of_models", array_join("list_of_models", MODEL_SEPARATOR)
    )


def top_vaults(
    disk_days: DataFrame,
    k: int = RANKING_SIZE,
    failing_only: bool = False,
    as_array: bool = False,
) -> DataFrame:
    """Return the ``k`` vaults with the most failures, each with its distinct failed models."""
    return rank_vaults(aggregate_vault_failures(disk_days, failing_only), k, as_array)


def preaggregation_keys() -> list[Column | str]:
    """Return the grouping keys used by :func:`preaggregate`."""
    failure_date = expr("if(failure != 0, date, null) AS date")
    return [failure_date, "vault_id", "model", expr("failure > 0 AS failing")]


def preaggregate(disk_days: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate disk-days so that all three results can be computed from a single scan.

    Failure rows are summed by date, vault and model. Healthy rows get a null date, which reduces
    them to one row per vault and model. ``keys`` are additional grouping columns.
    """
    return (
        disk_days.groupBy(*keys, *preaggregation_keys())
        .agg(F.sum("failure").alias("failure"))
        .drop("failing")
    )


def build_published_results(
    disk_days: DataFrame, **vault_options: bool
) -> dict[str, DataFrame]:
    """Build the three results by name, passing ``vault_options`` to :func:`top_vaults`."""
    return {
        VAULT_DAYS: vault_day_failures(disk_days),
        TOP_MODELS: top_models(disk_days),
        TOP_VAULTS: top_vaults(disk_days, **vault_options),
    }


def union_results(results: Mapping[str, DataFrame], *extra_cols: str) -> DataFrame:
    """Union the three results, with the name in ``result`` and the total in ``failures``."""
    column_renames = {"count": "failures", "failures_count": "failures"}
    labeled_dfs = (
        df.withColumnsRenamed(column_renames).withColumn("result", lit(name))
        for name, df in results.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
    value_cols = ["date", "vault_id", "model", "failures", "list_of_models"]
    return combined_df.select("result", *extra_cols, *value_cols)
