"""Readers for the fleet tables, each a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch import schemas
from platterwatch.sources.formats import load


def raw_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide table of raw CSV fields. All columns are strings; sensor columns may vary."""
    return load(spark, f"{data_dir}/raw_telemetry.parquet")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of input CSV files, with one row per line."""
    return load(spark, f"{data_dir}/csv_lines.parquet", schemas.CSV_LINE)


def disk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed daily disk reports."""
    return load(spark, f"{data_dir}/disk_days.parquet", schemas.DISK_DAY)


def disk_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new, late and corrected reports as received."""
    return load(spark, f"{data_dir}/disk_feed.parquet", schemas.FEED_REPORT)


def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users' dashboard menu selections."""
    return load(spark, f"{data_dir}/dashboard_views.parquet", schemas.DASHBOARD_VIEW)
