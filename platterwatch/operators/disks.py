"""Disk lifecycle: reporting history, vault assignments and final status.

Disks are identified by exact serial number. Each operator scans and shuffles the daily rows once,
mostly in :func:`build_disk_calendars`; per-disk windows then process only a few rows per year of
service.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    date_add,
    datediff,
    desc,
    expr,
    lag,
    when,
)

from platterwatch.functions import day_sets
from platterwatch.operators.corrections import HAS_DISK_AND_DAY
from platterwatch.operators.joins import salted_join
from platterwatch.operators.ordering import preceding_rows_window
from platterwatch.scratch import materialize

ACTIVE_WITHIN_DAYS = 7
SILENT_AFTER_DAYS = 3


def build_disk_calendars(disk_days: DataFrame, *keys: str) -> DataFrame:
    """Build ``reported`` and ``failed`` day bitmaps and ``n_rows`` per disk, ``keys`` and block."""
    return (
        disk_days.filter(HAS_DISK_AND_DAY)
        .groupBy(
            "serial_number", *keys, day_sets.block_start_date("date").alias("block")
        )
        .agg(
            day_sets.collect_days("date").alias("reported"),
            day_sets.collect_days("date", "failure > 0").alias("failed"),
            count("*").alias("n_rows"),
        )
    )


def build_vault_history(disk_days: DataFrame) -> DataFrame:
    """Build each disk's vault assignments (SCD Type 2), valid from their first day until the next.

    If a disk reports from several vaults on one day, the lowest vault id takes precedence.
    Reporting gaps do not end an assignment.
    """
    lower_vaults_window = preceding_rows_window(["serial_number", "block"], "vault_id")
    assigned_days = (
        build_disk_calendars(disk_days.filter("vault_id IS NOT NULL"), "vault_id")
        .withColumn("taken", bit_or("reported").over(lower_vaults_window))
        .withColumn("own", expr("reported & ~coalesce(taken, 0L)"))
    )
    disk_window = Window.partitionBy("serial_number").orderBy("first_day")
    vault_changed = ~col("vault_id").eqNullSafe(lag("vault_id").over(disk_window))
    valid_to = "lead(valid_from) OVER (PARTITION BY serial_number ORDER BY valid_from) AS valid_to"
    return (
        day_sets.explode_day_ranges(assigned_days, "own")
        .withColumn("arrival", when(vault_changed, col("first_day")))
        .withColumn("valid_from", F.max("arrival").over(disk_window))
        .groupBy("serial_number", "valid_from", "vault_id")
        .agg(expr("sum(datediff(last_day, first_day) + 1) AS days_reported"))
        .selectExpr(
            "serial_number", "valid_from", valid_to, "vault_id", "days_reported"
        )
    )


def find_reporting_gaps(disk_days: DataFrame) -> DataFrame:
    """Find each disk's reporting gaps and whether it failed on the day reporting resumed."""
    disk_window = Window.partitionBy("serial_number").orderBy("first_day")
    return (
        day_sets.explode_day_ranges(build_disk_calendars(disk_days), "reported")
        .withColumn("gap_start", date_add(lag("last_day").over(disk_window), 1))
        .filter("gap_start < first_day")
        .selectExpr(
            "serial_number",
            "gap_start",
            "date_sub(first_day, 1) AS gap_end",
            "datediff(first_day, gap_start) AS missing_days",
            "bit_get(failed, datediff(first_day, block)) = 1 AS failed_on_return",
        )
    )


def build_disk_inventory(disk_days: DataFrame) -> DataFrame:
    """Return one row per disk with its most frequent model, service period and first failure."""
    # Grouping sets aggregate days per block and row counts per model in a single pass.
    block_keys = ["serial_number", "block"]
    model_keys = ["serial_number", "model"]
    subtotals = (
        build_disk_calendars(disk_days, "model")
        .groupingSets([block_keys, model_keys], "serial_number", "block", "model")
        .agg(
            bit_or("reported").alias("reported"),
            bit_or("failed").alias("failed"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    return subtotals.groupBy("serial_number").agg(
        expr(
            "min_by(model, struct(-n_rows, model)) FILTER (WHERE model IS NOT NULL) AS model"
        ),
        count("model").alias("n_models"),
        F.min(day_sets.first_day("reported")).alias("first_date"),
        F.max(day_sets.last_day("reported")).alias("last_date"),
        expr(
            "sum(bit_count(reported)) FILTER (WHERE block IS NOT NULL) AS days_reported"
        ),
        F.min(day_sets.first_day("failed")).alias("failure_date"),
    )


def compute_disk_lifetimes(disk_days: DataFrame) -> DataFrame:
    """Extend :func:`build_disk_inventory` with ``status`` as of the latest date in the data."""
    disks = materialize(build_disk_inventory(disk_days))
    latest_date = disks.agg(F.max("last_date")).scalar()
    status = (
        when(expr("failure_date = last_date"), "failed")
        .when(expr("failure_date < last_date"), "reported_after_failure")
        .when(datediff(latest_date, "last_date") <= ACTIVE_WITHIN_DAYS, "active")
        .otherwise("retired")
    )
    return disks.withColumn("status", status)


def daily_fleet_summary(disk_days: DataFrame) -> DataFrame:
    """Count reporting, new, failed and retired disks per day, along with cumulative failures.

    Only a disk's first failure counts. No disk is marked retired on the latest date, since there is
    no data for the following day.
    """
    disk_window = Window.partitionBy("serial_number")
    lifecycles = build_disk_calendars(disk_days).withColumns(
        {
            "first_date": F.min(day_sets.first_day("reported")).over(disk_window),
            "last_date": F.max(day_sets.last_day("reported")).over(disk_window),
            "failure_date": F.min(day_sets.first_day("failed")).over(disk_window),
        }
    )
    daily_counts = (
        day_sets.explode_days(lifecycles, "reported")
        .groupBy("date")
        .agg(
            expr("count(*) AS disks"),
            expr("count_if(date = first_date) AS new_disks"),
            expr("count_if(date = failure_date) AS failed_disks"),
            expr("count_if(date = last_date AND failure_date IS NULL) AS last_seen"),
        )
    )
    # Only one row per date remains, so a single-partition window is safe.
    return daily_counts.selectExpr(
        "* EXCEPT (last_seen)",
        "if(lead(date) OVER (ORDER BY date) IS NULL, 0, last_seen) AS retired_disks",
        "sum(failed_disks) OVER (ORDER BY date) AS failed_to_date",
    )


def replacement_waits(disk_days: DataFrame) -> DataFrame:
    """For each failed disk, find the next disk to arrive in its vault and the wait in days.

    The window runs over one row per vault and date with an arrival or failure, rather than one row
    per disk.
    """
    assignments = materialize(
        disk_days.filter(f"{HAS_DISK_AND_DAY} AND vault_id IS NOT NULL")
        .groupBy("vault_id", "serial_number")
        .agg(
            F.min("date").alias("arrival_date"),
            expr("min(date) FILTER (WHERE failure > 0) AS failure_date"),
        )
    )
    arrivals = assignments.selectExpr(
        "vault_id", "arrival_date AS date", "serial_number AS arriving"
    )
    failures = assignments.selectExpr(
        "vault_id", "failure_date AS date", "serial_number"
    ).dropna()
    failure_days = failures.selectExpr("vault_id", "date", "true AS failing")
    later_days_window = preceding_rows_window(["vault_id"], desc("date"))
    arrival = expr("if(arriving IS NULL, null, struct(date, arriving))")
    next_arrivals = (
        arrivals.unionByName(failure_days, allowMissingColumns=True)
        .groupBy("vault_id", "date")
        .agg(F.min("arriving").alias("arriving"), bool_or("failing").alias("failing"))
        .withColumn("next", F.min(arrival).over(later_days_window))
        .filter("failing")
        .select("vault_id", "date", "next")
    )
    return salted_join(failures, next_arrivals, ["vault_id", "date"]).selectExpr(
        "vault_id",
        "serial_number",
        "date AS failure_date",
        "next.arriving AS next_serial",
        "datediff(next.date, date) AS wait_days",
    )
