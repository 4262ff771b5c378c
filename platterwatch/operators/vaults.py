"""Per-vault time series. Rows are reduced to one per vault-day before window functions run."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    expr,
    lead,
    row_number,
    sort_array,
    trunc,
    try_divide,
    unix_date,
)

from platterwatch.functions import day_sets
from platterwatch.functions.parsing import with_pushdown_barrier, parse_bytes
from platterwatch.operators.cleaning import clean_strict
from platterwatch.operators.components import connected_components
from platterwatch.operators.disks import build_disk_calendars
from platterwatch.operators.joins import salted_join
from platterwatch.scratch import materialize

DAYS_PER_WEEK = 7
BYTES_PER_TB = 10**12


def _vault_date_window() -> WindowSpec:
    return Window.partitionBy("vault_id").orderBy(unix_date("date"))


def find_reporting_outages(disk_days: DataFrame) -> DataFrame:
    """Find days when a vault's count of reporting disks was below half its prior 7-day peak."""
    calendars = build_disk_calendars(
        disk_days.filter("vault_id IS NOT NULL"), "vault_id"
    )
    daily_counts = (
        day_sets.explode_days(calendars, "reported")
        .groupBy("vault_id", "date")
        .agg(count("*").alias("disks"))
    )
    # The baseline drops to zero after a week without reports, so gap filling can stop there.
    gap_days = f"least(coalesce(datediff(next_date, date) - 1, 0), {DAYS_PER_WEEK})"
    prior_week_window = _vault_date_window().rangeBetween(-DAYS_PER_WEEK, -1)
    return (
        daily_counts.withColumn("next_date", lead("date").over(_vault_date_window()))
        .withColumn("later", expr(f"explode(sequence(0, {gap_days}))"))
        .selectExpr(
            "vault_id",
            "date_add(date, later) AS date",
            "if(later = 0, disks, 0) AS disks",
        )
        .withColumn("usual_disks", F.max("disks").over(prior_week_window))
        .filter("2 * disks < usual_disks")
    )


def compute_rolling_failures(disk_days: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and cumulative failures per vault and reported day."""
    rolling_window = _vault_date_window().rangeBetween(1 - DAYS_PER_WEEK, 0)
    return (
        disk_days.filter("vault_id IS NOT NULL AND date IS NOT NULL")
        .groupBy("vault_id", "date")
        .agg(expr("sum(coalesce(failure, 0)) AS failures"), count("*").alias("reports"))
        .select(
            "vault_id",
            "date",
            "failures",
            F.sum("failures").over(rolling_window).alias("failures_7d"),
            F.sum("reports").over(rolling_window).alias("reports_7d"),
            F.sum("failures").over(_vault_date_window()).alias("failures_to_date"),
        )
    )


def find_failure_streaks(disk_days: DataFrame) -> DataFrame:
    """Find each vault's streaks of consecutive failure days, with the disks and models involved."""
    failures = materialize(
        disk_days.filter("failure > 0 AND vault_id IS NOT NULL AND date IS NOT NULL")
        .groupBy("vault_id", "date", "serial_number", "model")
        .agg(F.sum("failure").alias("failures"))
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = unix_date("date") - row_number().over(_vault_date_window())
    streaks = (
        failures.select("vault_id", "date").distinct().withColumn("streak", streak_id)
    )
    return (
        salted_join(failures, streaks, ["vault_id", "date"])
        .groupBy("vault_id", "streak")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            expr("datediff(max(date), min(date)) + 1 AS days"),
            F.sum("failures").alias("failures"),
            count_distinct("serial_number").alias("disks"),
            sort_array(collect_set("model")).alias("models"),
        )
        .drop("streak")
    )


def compute_capacity_losses(raw_df: DataFrame) -> DataFrame:
    """Compute installed and failed disk counts and capacity in TB per vault and month.

    Each disk is counted once per vault and month, at its maximum reported capacity.
    ``unsized_disks`` counts disks with no reported capacity, which are excluded from the TB totals.
    """
    clean_df = clean_strict(raw_df, parse_bytes("capacity_bytes").alias("bytes"))
    return (
        clean_df.withColumn("month", with_pushdown_barrier(trunc("date", "month")))
        .filter("month IS NOT NULL AND serial_number IS NOT NULL")
        .groupBy("vault_id", "month", "serial_number")
        .agg(
            expr(f"max(bytes) / {BYTES_PER_TB} AS tb"),
            expr("max(failure) > 0 AS failed"),
        )
        .groupBy("vault_id", "month")
        .agg(
            expr("count(*) AS disks"),
            expr("count_if(tb IS NULL) AS unsized_disks"),
            expr("count_if(failed) AS failed_disks"),
            expr("zeroifnull(sum(tb)) AS installed_tb"),
            expr("zeroifnull(sum(tb) FILTER (WHERE failed)) AS lost_tb"),
        )
        .withColumn("lost_share", try_divide("lost_tb", "installed_tb"))
    )


def _build_vault_edges(disk_vaults: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` from each of a moved disk's vaults to its lowest vault ID.

    This avoids creating an edge for every pair of vaults.
    """
    moved_disks = (
        disk_vaults.groupBy("serial_number")
        .agg(F.min("vault_id").alias("b"), count("*").alias("vaults"))
        .filter("vaults > 1")
    )
    return salted_join(disk_vaults, moved_disks, ["serial_number"]).selectExpr(
        "vault_id AS a", "b"
    )


def find_connected_vault_groups(disk_days: DataFrame) -> DataFrame:
    """Return each vault's connected component, with the component's size and failure total.

    Two vaults are connected if a disk moved between them.
    """
    disk_vaults = materialize(
        disk_days.filter("vault_id IS NOT NULL")
        .groupBy("serial_number", "vault_id")
        .agg(expr("sum(coalesce(failure, 0)) AS failures"))
    )
    components = connected_components(
        _build_vault_edges(disk_vaults.filter("serial_number IS NOT NULL"))
    )
    vaults = materialize(
        disk_vaults.groupBy("vault_id")
        .agg(F.sum("failures").alias("failures"))
        .join(components.toDF("vault_id", "root"), "vault_id", "left")
        .selectExpr("vault_id", "coalesce(root, vault_id) AS group_id", "failures")
    )
    group_totals = vaults.groupBy("group_id").agg(
        count("*").alias("group_vaults"), F.sum("failures").alias("group_failures")
    )
    return salted_join(vaults, group_totals, ["group_id"]).drop("failures")
