"""Partition layout of stored tables: one directory per calendar period, hash bucket or both.

Partitions are identified only by names computed in Spark. Dates are never converted to Python
objects, so dates before year 1 or after year 9999 are supported.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, pmod, trunc, xxhash64

PERIODS = ("day", "week", "month")
LONGEST_PERIOD_DAYS = 31
# Sentinel period for rows with a null date.
UNDATED = "0001-01-01"


class Layout(NamedTuple):
    """Partition granularity. A batch reads and rewrites only the partitions it affects.

    About one bucket per million disks keeps each partition to tens of megabytes.
    """

    period: str = "day"
    buckets: int = 2

    def checked(self) -> "Layout":
        if self.period not in PERIODS or self.buckets < 1:
            raise ValueError(
                f"Expected a {' or '.join(PERIODS)} and some buckets, not {self}"
            )
        return self

    def part(self, day: str | None = None, key: str | None = None) -> Column:
        """Build the partition name from date or timestamp column ``day`` and a hash of ``key``."""
        components = []
        if day:
            date = col(day).cast("date")
            period_start = date if self.period == "day" else trunc(date, self.period)
            components.append(coalesce(period_start.cast("string"), lit(UNDATED)))
        if key:
            components.append(pmod(xxhash64(key), lit(self.buckets)))
        return concat_ws("_", *components)


def calendar_order(period: str) -> tuple[int, ...]:
    """Return a chronological sort key for a date partition name."""
    return tuple(map(int, period.rsplit("-", 2)))


def parts_of(df: DataFrame, partition_col: Column) -> list[str]:
    """Collect the distinct partition names in ``df``. The calendar and layout bound their count."""
    return sorted(name for (name,) in df.select(partition_col).distinct().collect())
