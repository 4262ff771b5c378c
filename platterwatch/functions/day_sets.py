"""Sets of calendar days encoded as bitmaps.

The calendar is divided into 60-day blocks. A set of days within a block is a bigint bitmap whose
bit ``i`` represents day ``i`` of the block. ``bit_or`` unions bitmaps and ignores duplicates, so
one partial aggregation reduces a disk's daily rows to one row per block.

Functions take column names and expect the block's start date in a column named ``block``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Leaves the high bits unused so that bitmap arithmetic never overflows.
BLOCK_DAYS = 60


def block_start_date(date_col: str) -> Column:
    """Return the start date of the block containing ``date_col``."""
    return expr(f"date_sub({date_col}, pmod(unix_date({date_col}), {BLOCK_DAYS}))")


def collect_days(date_col: str, condition: str = "true") -> Column:
    """Aggregate dates of rows matching ``condition`` into a bitmap. Requires grouping by block."""
    day_mask = f"shiftleft(1L, pmod(unix_date({date_col}), {BLOCK_DAYS}))"
    return expr(f"bit_or(if({condition}, {day_mask}, 0L))")


def first_day(bitmap_col: str) -> Column:
    """Return the earliest date in the bitmap, or null if it is empty."""
    trailing_zeros = f"bit_count(({bitmap_col} & -{bitmap_col}) - 1)"
    return expr(f"if({bitmap_col} = 0, null, date_add(block, {trailing_zeros}))")


def last_day(bitmap_col: str) -> Column:
    """Return the latest date in the bitmap, or null if it is empty."""
    highest_bit = f"length(bin({bitmap_col})) - 1"
    return expr(f"if({bitmap_col} = 0, null, date_add(block, {highest_bit}))")


def _explode_bits(df: DataFrame, bitmap_expr: str) -> DataFrame:
    offsets = expr(f"explode(sequence(0, {BLOCK_DAYS - 1}))")
    return df.withColumn("bit", offsets).filter(f"bit_get({bitmap_expr}, bit) = 1")


def explode_days(df: DataFrame, bitmap_col: str) -> DataFrame:
    """Explode each bitmap into one row per day, adding a ``date`` column."""
    return (
        _explode_bits(df, bitmap_col)
        .withColumn("date", expr("date_add(block, bit)"))
        .drop("bit")
    )


def explode_day_ranges(df: DataFrame, bitmap_col: str) -> DataFrame:
    """Explode each bitmap into one row per contiguous range, from ``first_day`` to ``last_day``."""
    range_starts = f"{bitmap_col} & ~shiftleft({bitmap_col}, 1)"
    shifted = f"shiftright({bitmap_col}, bit)"
    trailing_ones = f"bit_count({shifted} & ~({shifted} + 1))"
    return (
        _explode_bits(df, range_starts)
        .selectExpr(
            "*",
            "date_add(block, bit) AS first_day",
            f"date_add(block, bit + {trailing_ones} - 1) AS last_day",
        )
        .drop("bit")
    )
