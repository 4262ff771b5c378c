"""The cleaned table, partitioned by month so that date-range queries can prune partitions."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, trunc, xxhash64

from platterwatch import schemas

# Salt the month: Spark cannot split a map task's output for one key, and a task may read one month.
_SLICES_PER_MONTH = 64


def overwrite_month_partitions(disk_days_df: DataFrame, path: str) -> None:
    """Overwrite only the month partitions present in ``disk_days_df``.

    Null dates go to the default partition. Each task sorts its output, and a compressed input split
    can expand to gigabytes, so the rows are first rebalanced into evenly sized partitions.
    """
    (
        disk_days_df.withColumn("month", trunc("date", "month"))
        .withColumn(
            "month_slice", pmod(xxhash64("serial_number"), lit(_SLICES_PER_MONTH))
        )
        .hint("rebalance", "month", "month_slice")
        .drop("month_slice")
        .write.partitionBy("month")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite")
    )


def read_date_range(
    spark: SparkSession, path: str, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Read the rows from ``start_date`` to ``end_date``, inclusive."""
    partition_filter = col("month").between(start_date.replace(day=1), end_date)
    return (
        spark.read.schema(f"{schemas.DISK_DAY}, month date")
        .parquet(path)
        .filter(partition_filter & col("date").between(start_date, end_date))
        .drop("month")
    )
