"""Drill-downs into the published results: by disk, by vault, by week and as a full cube."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lag,
    lower,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    trim,
    trunc,
)

from platterwatch.operators.joins import null_safe_join, prefilter_by_keys, salted_join
from platterwatch.operators.ordering import top_k_per_group
from platterwatch.operators.reports import RANKING_SIZE, bursts, ranking_order
from platterwatch.scratch import materialize

VAULT_DAY_KEYS = ["date", "vault_id"]


def compute_vault_day_totals(disk_days: DataFrame) -> DataFrame:
    """Count reports and failures per day and vault."""
    return disk_days.groupBy(*VAULT_DAY_KEYS).agg(
        count("*").alias("reports"), F.sum("failure").alias("failures")
    )


def burst_day_disks(disk_days: DataFrame) -> DataFrame:
    """Return the disks that failed in each burst, with the vault's disk count for that day.

    ``failing_reports`` reveals bursts caused only by duplicate reports of a single disk.
    """
    failures = materialize(
        disk_days.filter("failure != 0")
        .groupBy(*VAULT_DAY_KEYS, "serial_number", "model")
        .agg(
            F.sum("failure").alias("failure"),
            expr("count_if(failure > 0) AS failing_reports"),
        )
    )
    disk_counts = (
        prefilter_by_keys(disk_days, bursts(failures), VAULT_DAY_KEYS)
        .groupBy(*VAULT_DAY_KEYS)
        .agg(count_distinct("serial_number").alias("vault_disks"))
    )
    enriched_bursts = null_safe_join(bursts(failures), disk_counts, VAULT_DAY_KEYS)
    return salted_join(
        failures.filter("failing_reports > 0"), enriched_bursts, VAULT_DAY_KEYS
    ).select(
        *VAULT_DAY_KEYS,
        "serial_number",
        "model",
        "count",
        "failing_reports",
        "vault_disks",
    )


def top_models_per_vault(disk_days: DataFrame, k: int = 3) -> DataFrame:
    """Return each vault's top ``k`` models by failures, with their ``share`` of the vault total."""
    vault_total = F.sum("failures_count").over(Window.partitionBy("vault_id"))
    shares = (
        disk_days.filter("failure > 0 AND vault_id IS NOT NULL")
        .groupBy("vault_id", "model")
        .agg(F.sum("failure").alias("failures_count"))
        .withColumn("share", col("failures_count") / vault_total)
    )
    ranking = top_k_per_group(shares, ["vault_id"], ranking_order("model"), k)
    return ranking.select("vault_id", "position", "model", "failures_count", "share")


def get_top_normalized_models(disk_days: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Rank models after normalizing case and whitespace in their names.

    Each model is listed under its most frequent spelling. ``misspelled_failures`` counts failures
    under its other spellings, which the published ranking does not attribute to it.
    """
    normalized_name = lower(trim(regexp_replace("model", r"[\t\n\r\p{Z}]+", " ")))
    return (
        disk_days.filter("model IS NOT NULL")
        .groupBy("model")
        .agg(count("*").alias("reports"), expr("sum(coalesce(failure, 0)) AS failures"))
        .groupBy(normalized_name)
        .agg(
            expr("min(struct(-reports, model, failures)) AS usual"),
            F.sum("failures").alias("failures_count"),
            count("*").alias("spellings"),
        )
        .selectExpr(
            "usual.model",
            "failures_count",
            "spellings",
            "failures_count - usual.failures AS misspelled_failures",
        )
        .orderBy(*ranking_order("model"))
        .limit(k)
    )


def weekly_model_ranking(disk_days: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return each week's top ``k`` models by failures, with their overall rank the week before."""
    week_window = Window.partitionBy("week_start").orderBy(*ranking_order("model"))
    model_window = Window.partitionBy("model").orderBy("week_start")
    previous_stats = lag(struct("week_start", "position", "failures_count")).over(
        model_window
    )
    is_previous_week = "earlier.week_start = date_sub(week_start, 7)"
    return (
        disk_days.filter("failure > 0 AND date IS NOT NULL")
        .groupBy(trunc("date", "week").alias("week_start"), "model")
        .agg(F.sum("failure").alias("failures_count"))
        .withColumn("position", row_number().over(week_window))
        .withColumn("earlier", previous_stats)
        .filter(f"position <= {k}")
        .selectExpr(
            "week_start",
            "position",
            "model",
            "failures_count",
            f"if({is_previous_week}, earlier.position, null) AS previous_position",
            f"if({is_previous_week}, earlier.failures_count, null) AS previous_failures",
        )
    )


def failure_cube(disk_days: DataFrame) -> DataFrame:
    """Count reports, distinct disks and failures for every subset of month, vault and model.

    The ``by_`` flags distinguish subtotals from nulls in the data. Rows are pre-aggregated per disk
    and month before the cube expands them eightfold.
    """
    flags = {"by_month": "month", "by_vault": "vault_id", "by_model": "model"}
    dimensions = list(flags.values())
    return (
        disk_days.withColumn("month", trunc("date", "month"))
        .groupBy(*dimensions, "serial_number")
        .agg(count("*").alias("reports"), F.sum("failure").alias("failures"))
        .cube(*dimensions)
        .agg(
            *(expr(f"grouping({name}) = 0 AS {flag}") for flag, name in flags.items()),
            F.sum("reports").alias("reports"),
            count_distinct("serial_number").alias("disks"),
            F.sum("failures").alias("failures"),
        )
        .select(*flags, *dimensions, "reports", "disks", "failures")
    )


def model_cofailure_pairs(disk_days: DataFrame) -> DataFrame:
    """Find pairs of models that failed in the same vault on the same day, with their ``lift``.

    To avoid a self-join on reports, incidents are reduced to model sets and identical sets are
    merged, so only pairs that appear in the output are generated. Set members are repartitioned
    before pairing so that a large set does not cause a straggler task.
    """
    model_sets = materialize(
        disk_days.filter("failure > 0")
        .select(*VAULT_DAY_KEYS, "model")
        .dropna()
        .groupBy(*VAULT_DAY_KEYS)
        .agg(sort_array(collect_set("model")).alias("models"))
        .groupBy("models")
        .agg(count("*").alias("incidents"))
    )
    members = model_sets.select("*", posexplode("models").alias("place", "model"))
    pairs = (
        members.selectExpr(
            "model", "slice(models, place + 2, size(models)) AS later", "incidents"
        )
        .filter("size(later) > 0")
        .repartition("model", "later")
        .selectExpr("model AS model_a", "explode(later) AS model_b", "incidents")
        .groupBy("model_a", "model_b")
        .agg(F.sum("incidents").alias("together"))
    )
    model_totals = members.groupBy("model").agg(F.sum("incidents"))
    total_incidents = model_sets.agg(F.sum("incidents")).scalar()
    return (
        pairs.join(model_totals.toDF("model_a", "incidents_a"), "model_a")
        .join(model_totals.toDF("model_b", "incidents_b"), "model_b")
        .withColumn(
            "lift", expr("together / incidents_a / incidents_b") * total_incidents
        )
        .select("model_a", "model_b", "together", "incidents_a", "incidents_b", "lift")
    )
