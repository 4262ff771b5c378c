"""Failure rate and survival analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators import rates
from platterwatch.queries import sql_parts as sql
from platterwatch.sources import tables


def model_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's annualized failure rate (AFR) with a 95% confidence interval.

    Widely deployed models have higher raw failure counts, so purchasing decisions should compare
    failures per year of service instead.

    Columns: model, disks, n_disk_days, failures, afr_pct, afr_low, afr_high
    """
    return rates.model_failure_rates(tables.disk_days(spark, folder))


MODEL_FAILURE_RATES_SQL = f"""
    SELECT model, count(DISTINCT serial_number) AS disks,
           count(DISTINCT (serial_number, date)) AS n_disk_days,
           count(DISTINCT (serial_number, date)) FILTER (failure > 0) AS failures,
           36500 * failures / n_disk_days AS afr_pct,
           sign(failures) * 36500 * pow(sqrt(failures + 0.9604) - 0.98, 2) / n_disk_days AS afr_low,
           36500 * pow(sqrt(failures + 0.9604) + 0.98, 2) / n_disk_days AS afr_high
    FROM {sql.KEYED_DISK_DAYS} GROUP BY model"""


def vault_excess_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each vault's observed failures with the count expected from its model mix.

    A ``ratio`` well above 1 indicates a problem with the vault rather than its disks.

    Columns: vault_id, reports, failures, expected, ratio
    """
    return rates.vault_excess_failures(tables.disk_days(spark, folder))


VAULT_EXCESS_FAILURES_SQL = """
    SELECT vault_id, count(*) AS reports, count(*) FILTER (failure > 0) AS failures,
           fsum(rate) AS expected, failures / nullif(expected, 0) AS ratio
    FROM (SELECT *, avg(if(failure > 0, 1, 0)) OVER (PARTITION BY model) AS rate
          FROM disk_days WHERE vault_id IS NOT NULL)
    GROUP BY vault_id"""


def model_survival_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's Kaplan-Meier survival curve over observed days.

    Retired and still-running disks are right-censored at their last report, which avoids
    overestimating the survival of newer models.

    Columns: model, days, at_risk, failed, censored, survival
    """
    return rates.model_survival_curves(tables.disk_days(spark, folder))


MODEL_SURVIVAL_CURVES_SQL = f"""
    WITH with_model AS (SELECT * FROM {sql.KEYED_DISK_DAYS} WHERE model IS NOT NULL),
    disks AS (
        SELECT model, (coalesce(failure_date, last_date) - first_date + 1)::INTEGER AS days,
               count(*) OVER (PARTITION BY model ORDER BY days DESC) AS at_risk, failure_date
        FROM ({sql.disk_inventory("with_model")})),
    steps AS (
        SELECT model, days, at_risk, count(failure_date) AS failed, count(*) - failed AS censored
        FROM disks GROUP BY model, days, at_risk)
    SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY model ORDER BY days) AS survival
    FROM steps"""


def failure_rate_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's annualized failure rate by disk age in power-on years.

    Helps determine the replacement age for each model.

    Columns: model, age_years, reports, failures, afr_pct
    """
    return rates.failure_rate_by_age(tables.raw_telemetry(spark, folder))


FAILURE_RATE_BY_AGE_SQL = f"""
    SELECT model, ({sql.parse_reading("power_on_hours")} // 8760)::INTEGER AS age_years,
           count(*) AS reports, count(*) FILTER (trim(failure, ' ') = '1') AS failures,
           36500 * failures / reports AS afr_pct
    FROM raw_telemetry WHERE age_years IS NOT NULL AND trim(failure, ' ') IN ('0', '1')
    GROUP BY model, age_years"""
