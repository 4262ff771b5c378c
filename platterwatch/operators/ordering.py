"""Rankings and running totals that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number


def preceding_rows_window(keys: Sequence[str], order_by: Column | str) -> WindowSpec:
    """Return a window over all rows before the current one. Use only for groups of bounded size."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based ``position``.

    Spark limits each partition to ``k`` rows per group before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {k}")


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    keys: Sequence[str],
    block: Column,
    order_by: str,
) -> DataFrame:
    """Add a running total of ``amount`` per non-null ``keys``, ordered by ``block, order_by``.

    ``block`` splits each group into consecutive blocks of bounded size. Each block is summed
    independently, and only the block subtotals are combined in a single task.
    """
    block_keys = [*keys, "block"]
    df = df.withColumn("block", block)
    prior_blocks_window = preceding_rows_window(keys, "block")
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_offsets = (
        df.groupBy(*block_keys)
        .agg(F.sum(amount).alias("subtotal"))
        .select(
            *block_keys,
            coalesce(F.sum("subtotal").over(prior_blocks_window), lit(0)).alias(
                "carried"
            ),
        )
    )
    return (
        df.join(block_offsets, block_keys)
        .withColumn(output_col, col("carried") + F.sum(amount).over(block_window))
        .drop("block", "carried")
    )
