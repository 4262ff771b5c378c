"""Approximate aggregations using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from platterwatch.operators.corrections import HAS_DISK_AND_DAY
from platterwatch.operators.sensors import readings

DISK_SKETCH_SCHEMA = "model string, month date, reports bigint, sketch binary"
# A HyperLogLog with 2^14 registers takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILE_SENSORS = ("power_on_hours", "temperature_c", "read_error_rate")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The maximum rank error of a quantile is the number of readings divided by this value.
QUANTILE_ACCURACY = 1000

HOT_SPOT_MIN_SHARE = 0.002


def build_disk_sketches(disk_days: DataFrame) -> DataFrame:
    """Build a report count and a HyperLogLog sketch of serial numbers per model and month."""
    return (
        disk_days.filter(HAS_DISK_AND_DAY)
        .selectExpr(
            "model", "trunc(date, 'month') AS month", "xxhash64(serial_number) AS disk"
        )
        .groupBy("model", "month")
        .agg(
            count("*").alias("reports"),
            hll_sketch_agg("disk", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_disks(sketches: DataFrame) -> DataFrame:
    """Estimate distinct disks per model and month. Rows with a null month cover all months."""
    return sketches.groupingSets([["model", "month"], ["model"]], "model", "month").agg(
        F.sum("reports").alias("reports"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_disks"),
    )


def estimate_sensor_quantiles(
    raw_df: DataFrame, sensors: Sequence[str] = QUANTILE_SENSORS
) -> DataFrame:
    """Compute the reading count and approximate p50, p90 and p99 per model and sensor."""
    sensor_stats = (
        struct(
            lit(name).alias("sensor"),
            count(name).alias("readings"),
            percentile_approx(name, [*QUANTILES.values()], QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in sensors
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return (
        readings(raw_df, sensors)
        .groupBy("model")
        .agg(inline(array(*sensor_stats)))
        .filter("readings > 0")
        .selectExpr("model", "sensor", "readings", *quantile_exprs)
    )


def find_failure_hot_spots(
    disk_days: DataFrame, min_share: float = HOT_SPOT_MIN_SHARE
) -> DataFrame:
    """Find the (vault, model) pairs that account for at least ``min_share`` of failure rows.

    Failure rows are rare and the scan skips the rest, so an exact count costs no more than a
    sketch. ``approx_failures`` is therefore exact, but callers should not rely on that.
    """
    failed_df = disk_days.filter(
        "failure > 0 AND vault_id IS NOT NULL AND model IS NOT NULL"
    )
    pair_counts = failed_df.groupBy("vault_id", "model").agg(
        count("*").alias("approx_failures")
    )
    total_failures = pair_counts.agg(F.sum("approx_failures")).scalar()
    meets_threshold = f"approx_failures >= {min_share} * total_failures"
    return pair_counts.withColumn("total_failures", total_failures).filter(
        meets_threshold
    )
