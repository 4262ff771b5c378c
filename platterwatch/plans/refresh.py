"""Refresh the saved burst table from new and corrected reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch.functions.parts import Layout
from platterwatch.operators import reports
from platterwatch.operators.compare import match_rows
from platterwatch.operators.corrections import DISK_DAY_KEY, latest_reports
from platterwatch.operators.joins import lookup_join
from platterwatch.scratch import materialize
from platterwatch.sources.versioned_table import VersionedTable

BURSTS_LAYOUT = reports.RESULT_LAYOUTS[reports.VAULT_DAYS]


def open_burst_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the burst table, partitioned by month so that only changed partitions are rewritten."""
    return VersionedTable(
        spark, path, BURSTS_LAYOUT.schema, Layout("month").part("date")
    )


def compute_burst_changes(
    saved_bursts: DataFrame, disk_days: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return each saved or new burst with its ``change`` after merging ``feed`` into ``disk_days``.

    Only disk-days with a failure in the stored data or the feed can affect a burst, so only those
    few are merged.
    """
    stored_failures = materialize(
        disk_days.filter("failure != 0")
        .groupBy(*DISK_DAY_KEY, "vault_id")
        .agg(F.sum("failure").alias("failure"))
    )
    feed_failures = feed.filter("failure != 0")
    candidate_keys = (
        stored_failures.select(*DISK_DAY_KEY)
        .union(feed_failures.select(*DISK_DAY_KEY))
        .distinct()
    )
    latest_df = materialize(
        latest_reports(lookup_join(feed, candidate_keys, DISK_DAY_KEY))
    )
    unchanged_df = stored_failures.join(latest_df, DISK_DAY_KEY, "left_anti")
    merged_df = unchanged_df.unionByName(latest_df.select(*stored_failures.columns))
    return match_rows(
        saved_bursts, reports.bursts(merged_df), BURSTS_LAYOUT.keys
    ).selectExpr(
        *BURSTS_LAYOUT.keys,
        "left.count AS old_count",
        "right.count AS new_count",
        """CASE kind WHEN 'right_only' THEN 'insert' WHEN 'left_only' THEN 'delete'
                     WHEN 'different' THEN 'update' ELSE 'same' END AS change""",
    )


def apply_changes(table: VersionedTable, changes: DataFrame) -> None:
    """Apply inserts, updates and deletes to the burst table. This operation is idempotent."""
    changed_df = changes.filter("change != 'same'").selectExpr(
        *BURSTS_LAYOUT.keys, "new_count AS count"
    )
    table.upsert(changed_df, BURSTS_LAYOUT.keys, keep="count IS NOT NULL")


def refresh_bursts(
    table: VersionedTable, disk_days: DataFrame, feed: DataFrame
) -> DataFrame:
    """Apply the changes from :func:`compute_burst_changes` to the burst table and return them."""
    changes = materialize(compute_burst_changes(table.read(), disk_days, feed))
    apply_changes(table, changes)
    return changes
