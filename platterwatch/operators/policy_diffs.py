"""Compare the results of strict cleaning (left) and permissive cleaning (right)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_except, coalesce, col, sort_array

from platterwatch.operators import reports
from platterwatch.operators.cleaning import clean_permissive, passes_strict
from platterwatch.operators.compare import differences, match_rows
from platterwatch.scratch import materialize


def preaggregate_by_policy(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pre-aggregate reports under strict and permissive cleaning in a single scan.

    Both policies cast values identically, so the strict result is a subset of the permissive one.
    """
    cleaned = clean_permissive(raw, passes_strict().alias("strict"))
    aggregated = materialize(reports.preaggregate(cleaned, "strict"))
    return aggregated.filter("strict").drop("strict"), aggregated.drop("strict")


def diff_bursts(raw: DataFrame) -> DataFrame:
    """Return vault-days that are a burst under only one policy or whose burst counts differ."""
    # Filter early: nearly every row has the literal value '0', which cannot affect a burst.
    left, right = map(
        reports.bursts, preaggregate_by_policy(raw.filter("failure != '0'"))
    )
    return differences(left, right, ["date", "vault_id"]).selectExpr(
        "date",
        "vault_id",
        "left.count AS left_count",
        "right.count AS right_count",
        "kind",
    )


def diff_model_rankings(raw: DataFrame, k: int = reports.RANKING_SIZE) -> DataFrame:
    """Compare the strict and permissive model rankings by position."""
    left, right = (
        reports.get_top_models_with_rank(df, k) for df in preaggregate_by_policy(raw)
    )
    return match_rows(left, right, ["position"]).selectExpr(
        "position",
        "left.model AS left_model",
        "left.failures_count AS left_count",
        "right.model AS right_model",
        "right.failures_count AS right_count",
        "kind = 'same' AS same",
    )


def diff_vault_model_sets(raw: DataFrame) -> DataFrame:
    """Return vaults whose totals or sets of failed models differ, with the permissive-only models.

    The strict side includes only vaults with failures, so any other vault shows as ``right_only``.
    """
    strict, permissive = preaggregate_by_policy(raw)
    left = reports.aggregate_vault_failures(strict, failing_only=True)
    left_models = coalesce("left.list_of_models", array())
    extra_models = array_except("right.list_of_models", left_models)
    return differences(
        left, reports.aggregate_vault_failures(permissive), ["vault_id"]
    ).select(
        "vault_id",
        "kind",
        col("left.failures_count").alias("left_count"),
        col("right.failures_count").alias("right_count"),
        sort_array(extra_models).alias("extra_models"),
    )
