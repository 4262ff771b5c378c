"""Key-based comparison of two DataFrames, without collecting either to the driver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, expr, lit, sort_array, split, struct

from platterwatch.operators.reports import MODEL_SEPARATOR


def normalize_model_list(models_col: str) -> Column:
    """Split a comma-separated list of models into a sorted, deduplicated array."""
    return sort_array(array_distinct(split(models_col, MODEL_SEPARATOR)))


def match_rows(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match the rows of two DataFrames that have the same columns and at most one row per key.

    Returns the keys, each side's other columns as the structs ``left`` and ``right``, and ``kind``:
    ``same``, ``different``, ``left_only`` or ``right_only``. All comparisons are null-safe.
    """
    values = struct(*(name for name in left.columns if name not in keys))
    kind = expr("""CASE WHEN right IS NULL THEN 'left_only'
                WHEN left IS NULL THEN 'right_only'
                WHEN left <=> right THEN 'same'
                ELSE 'different' END""")
    return (
        left.select(*keys, values.alias("left"))
        .unionByName(
            right.select(*keys, values.alias("right")), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(F.max("left").alias("left"), F.max("right").alias("right"))
        .withColumn("kind", kind)
    )


def differences(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return only the mismatched rows from :func:`match_rows`."""
    return match_rows(left, right, keys).filter("kind != 'same'")


def summarize(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row: both row counts, the mismatched key count, ``ok`` and the first mismatch.

    Duplicate keys are allowed. A key matches only if each of its rows occurs equally often on both
    sides. ``first_mismatch`` holds the smallest mismatched key and, for each side, a row that occurs
    more often there than on the other side.
    """
    values = struct(*(name for name in left.columns if name not in keys)).alias(
        "values"
    )
    is_mismatch = "left IS NOT NULL OR right IS NOT NULL"
    mismatch = f"if({is_mismatch}, struct({', '.join(keys)}, left, right), null)"
    return (
        left.select(*keys, values, lit(True).alias("is_left"))
        .union(right.select(*keys, values, lit(False)))
        .groupBy(*keys, "values")
        .agg(
            expr("count_if(is_left) AS n_left"),
            expr("count_if(NOT is_left) AS n_right"),
        )
        .groupBy(*keys)
        .agg(
            expr("max(if(n_left > n_right, values, null)) AS left"),
            expr("max(if(n_right > n_left, values, null)) AS right"),
            F.sum("n_left").alias("n_left"),
            F.sum("n_right").alias("n_right"),
        )
        .selectExpr(
            "zeroifnull(sum(n_left)) AS n_left",
            "zeroifnull(sum(n_right)) AS n_right",
            f"count_if({is_mismatch}) AS n_mismatch",
            f"count_if({is_mismatch}) = 0 AS ok",
            f"to_json(min({mismatch}), map('ignoreNullFields', 'false')) AS first_mismatch",
        )
    )
