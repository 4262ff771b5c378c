"""Analysis of disk sensor readings: age, temperature and error counters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    last,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from platterwatch.functions.parsing import (
    with_pushdown_barrier,
    parse_date,
    parse_reading,
    parse_vault_id,
)
from platterwatch.operators.corrections import DISK_DAY_KEY, HAS_DISK_AND_DAY
from platterwatch.operators.joins import prefilter_by_keys, salted_join
from platterwatch.operators.ordering import preceding_rows_window, with_running_total
from platterwatch.schemas import ERROR_COUNTERS
from platterwatch.scratch import materialize

# Higher readings are treated as sensor faults.
MAX_TEMPERATURE_C = 100
OVERHEATING_MARGIN_C = 10
WARNING_DAYS = 7

_QUARTILES = {"p25": 1, "p50": 2, "p75": 3}
# Readings have at most nine digits, so this bounds both the block size and the number of blocks.
_HOURS_PER_BLOCK = 1 << 15


def readings(
    raw_df: DataFrame, sensors: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Select ``extra_cols``, serial number, model, a ``failed`` flag and the parsed ``sensors``."""
    return raw_df.select(
        *extra_cols,
        "serial_number",
        "model",
        expr("trim(failure) <=> '1' AS failed"),
        *(parse_reading(name).alias(name) for name in sensors),
    )


def get_dated_readings(raw_df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Return :func:`readings` with a parsed ``date``, for rows with a serial number and date."""
    date = with_pushdown_barrier(parse_date("date")).alias("date")
    return readings(raw_df, sensors, date).filter(HAS_DISK_AND_DAY)


def _aggregate_max_readings(
    df: DataFrame, keys: Sequence[str], sensors: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in ("failed", *sensors))
    )


def get_daily_max_readings(raw_df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Return each sensor's maximum reading and the ``failed`` flag per disk-day."""
    return _aggregate_max_readings(
        get_dated_readings(raw_df, sensors), DISK_DAY_KEY, sensors
    )


def get_peak_readings(raw_df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Return each disk's maximum reading per sensor and whether it ever ``failed``.

    Disks with no readings are excluded.
    """
    disk_readings = readings(raw_df, sensors).filter("serial_number IS NOT NULL")
    return _aggregate_max_readings(disk_readings, ["serial_number"], sensors).dropna(
        "all", subset=list(sensors)
    )


def get_valid_temperatures(raw_df: DataFrame) -> DataFrame:
    """Return rows with a valid date, a vault ID and an in-range ``temperature_c``."""
    return raw_df.select(
        with_pushdown_barrier(parse_date("date")).alias("date"),
        with_pushdown_barrier(parse_vault_id("vault_id")).alias("vault_id"),
        "serial_number",
        with_pushdown_barrier(parse_reading("temperature_c").cast("int")).alias(
            "temperature_c"
        ),
    ).filter(
        f"date IS NOT NULL AND vault_id IS NOT NULL AND temperature_c <= {MAX_TEMPERATURE_C}"
    )


def power_on_hours_quartiles(raw_df: DataFrame) -> DataFrame:
    """Compute exact quartiles of power-on hours, separately for failed and surviving disks.

    The quartiles are derived from a histogram to avoid sorting the disks.
    """
    histogram = materialize(
        get_peak_readings(raw_df, ["power_on_hours"])
        .groupBy("failed", col("power_on_hours").alias("hours"))
        .count()
    )
    disk_counts = histogram.groupBy("failed").agg(F.sum("count").alias("disks"))
    block_id = expr(f"hours div {_HOURS_PER_BLOCK}")
    return (
        with_running_total(
            histogram, "so_far", col("count"), ["failed"], block_id, "hours"
        )
        .join(disk_counts, "failed")
        .groupBy("failed", "disks")
        .agg(
            F.min("hours").alias("min_hours"),
            *(
                expr(
                    f"min(hours) FILTER (WHERE 4 * so_far >= {quartile} * disks) AS {name}"
                )
                for name, quartile in _QUARTILES.items()
            ),
            F.max("hours").alias("max_hours"),
        )
    )


def overheating_disks(
    raw_df: DataFrame, margin_c: int = OVERHEATING_MARGIN_C
) -> DataFrame:
    """Find disks at least ``margin_c`` above their vault's exact daily median temperature.

    Medians come from a histogram with one-degree bins, which stays small regardless of vault size.
    Only rows in the few bins that reach the threshold are aggregated by disk a second time.
    """
    vault_day_keys = ["date", "vault_id"]
    bin_keys = [*vault_day_keys, "temperature_c"]

    def get_max_per_disk(df: DataFrame) -> DataFrame:
        max_temperature = F.max("temperature_c").alias("temperature_c")
        return df.groupBy(*vault_day_keys, "serial_number").agg(max_temperature)

    temperatures = get_valid_temperatures(raw_df).filter("serial_number IS NOT NULL")
    running_window = Window.partitionBy(*vault_day_keys).orderBy("temperature_c")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    disk_count = F.sum("count")
    hot_bins = materialize(
        get_max_per_disk(temperatures)
        .groupBy(*bin_keys)
        .count()
        .withColumn(
            "reaches_half",
            2 * disk_count.over(running_window) >= disk_count.over(full_window),
        )
        .filter("reaches_half")
        .select(
            *bin_keys, F.min("temperature_c").over(full_window).alias("vault_median")
        )
        .filter(f"temperature_c >= vault_median + {margin_c}")
    )
    hot_disks = salted_join(
        materialize(
            get_max_per_disk(prefilter_by_keys(temperatures, hot_bins, bin_keys))
        ),
        hot_bins,
        bin_keys,
    )
    return hot_disks.select(
        *vault_day_keys, "serial_number", "temperature_c", "vault_median"
    )


def _current_and_previous_reading(counter: str) -> Column:
    """Build a struct of a disk's current and previous non-null ``counter`` readings, with dates."""
    reading = col(counter)
    preceding_window = preceding_rows_window(["serial_number"], "date")
    reading_date = when(reading.isNotNull(), col("date"))
    return struct(
        lit(counter).alias("counter"),
        "date",
        reading.alias("reading"),
        F.max(reading_date).over(preceding_window).alias("previous_date"),
        last(reading, ignorenulls=True)
        .over(preceding_window)
        .alias("previous_reading"),
    )


def error_counter_increases(raw_df: DataFrame) -> DataFrame:
    """Find every increase in an error counter since the disk's previous reading.

    Most disks only ever report zeros, so they are filtered out before the window sort.
    """
    has_errors = " OR ".join(f"{name} != '0'" for name in ERROR_COUNTERS)
    return (
        get_daily_max_readings(
            prefilter_by_keys(raw_df, raw_df.filter(has_errors), ["serial_number"]),
            ERROR_COUNTERS,
        )
        .withColumn(
            "counters", array(*map(_current_and_previous_reading, ERROR_COUNTERS))
        )
        .select("serial_number", inline("counters"))
        .filter("reading > previous_reading")
    )


def _warning_counts(counter: str) -> Column:
    """Aggregate a counter's total, warned, pre-failure and true-positive disk-days.

    Input rows are pre-aggregated, so each is weighted by its ``count``.
    """

    def count_disk_days(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    has_warning = col(counter)
    will_fail = col("doomed")
    return struct(
        lit(counter).alias("counter"),
        count_disk_days(has_warning.isNotNull()).alias("n_disk_days"),
        count_disk_days(has_warning).alias("warned"),
        count_disk_days(will_fail & has_warning.isNotNull()).alias("doomed"),
        count_disk_days(will_fail & has_warning).alias("hits"),
    )


def evaluate_warning_signals(
    raw_df: DataFrame, horizon_days: int = WARNING_DAYS
) -> DataFrame:
    """Evaluate each non-zero error counter as a predictor of failure within ``horizon_days``.

    The most recent days are excluded because their outcome is not yet known.
    """
    # Explode each failure row to label the preceding days, avoiding a second shuffle for lookahead.
    labeled_df = (
        get_dated_readings(raw_df, ERROR_COUNTERS)
        .withColumn(
            "back",
            expr(f"explode(if(failed, sequence(0, {horizon_days - 1}), array(0)))"),
        )
        .groupBy("serial_number", expr("date_sub(date, back) AS date"))
        .agg(
            F.max("failed").alias("doomed"),
            *(
                expr(f"max(if(back = 0, {name} > 0, null)) AS {name}")
                for name in ERROR_COUNTERS
            ),
        )
    )
    # Only a few dozen rows per date remain, so a single-partition window can find the latest date.
    return (
        labeled_df.groupBy("date", "doomed", *ERROR_COUNTERS)
        .count()
        .withColumn("days_known", expr("datediff(max(date) OVER (), date) + 1"))
        .filter(f"days_known >= {horizon_days}")
        .agg(inline(array(*map(_warning_counts, ERROR_COUNTERS))))
        .withColumn("hit_rate", try_divide("hits", "warned"))
        .withColumn("recall", try_divide("hits", "doomed"))
    )
