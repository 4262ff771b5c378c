"""Drill-down queries for the published results."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.operators import drilldowns
from platterwatch.queries import sql_parts as sql
from platterwatch.sources import tables


def burst_day_disks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the disks that failed on each vault-day with 2 to 4 failures.

    Distinguishes a real burst from duplicate reports of one disk, and includes the vault size for
    context.

    Columns: date, vault_id, serial_number, model, count, failing_reports, vault_disks
    """
    return drilldowns.burst_day_disks(tables.disk_days(spark, folder))


BURST_DAY_DISKS_SQL = """
    SELECT date, vault_id, serial_number, model, count, count(*) AS failing_reports, vault_disks
    FROM (SELECT *, (sum(failure) OVER day)::BIGINT AS count,
                 count(DISTINCT serial_number) OVER day AS vault_disks
          FROM disk_days WINDOW day AS (PARTITION BY date, vault_id))
    WHERE count IN (2, 3, 4) AND failure > 0 GROUP BY ALL"""


def top_models_per_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vault's top three models by failure count, with their share of its failures.

    One dominant model suggests a model problem; even shares suggest a vault problem.

    Columns: vault_id, position, model, failures_count, share
    """
    return drilldowns.top_models_per_vault(tables.disk_days(spark, folder))


TOP_MODELS_PER_VAULT_SQL = f"""
    SELECT vault_id,
           row_number() OVER (PARTITION BY vault_id {sql.ranking_order("model")})::INT AS position,
           model, failures_count,
           failures_count / sum(failures_count) OVER (PARTITION BY vault_id) AS share
    FROM (SELECT vault_id, model, sum(failure)::BIGINT AS failures_count
          FROM disk_days WHERE failure > 0 AND vault_id IS NOT NULL GROUP BY ALL)
    QUALIFY position <= 3"""


def top_models_merged_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten models after merging names that differ only in case or whitespace.

    Shows how many failures the published ranking misses because collectors spell model names
    inconsistently.

    Columns: model, failures_count, spellings, misspelled_failures
    """
    return drilldowns.get_top_normalized_models(tables.disk_days(spark, folder))


TOP_MODELS_MERGED_SPELLINGS_SQL = r"""
    WITH named AS (
        SELECT *, first_value(spelling) OVER (
            PARTITION BY lower(trim(regexp_replace(spelling, '[\t\n\r\pZ]+', ' ', 'g'), ' '))
            ORDER BY reports DESC, spelling) AS model
        FROM (SELECT model AS spelling, coalesce(failure, 0) AS failure,
                     count(*) OVER (PARTITION BY model) AS reports
              FROM disk_days WHERE model IS NOT NULL))
    SELECT model, sum(failure)::BIGINT AS failures_count, count(DISTINCT spelling) AS spellings,
           sum(if(spelling = model, 0, failure))::BIGINT AS misspelled_failures
    FROM named GROUP BY model ORDER BY failures_count DESC, model LIMIT 10"""


def weekly_model_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's top ten models, with their rank in the previous week.

    Rising failure counts show up here long before they affect the all-time ranking. Weeks start on
    Monday.

    Columns: week_start, position, model, failures_count, previous_position, previous_failures
    """
    return drilldowns.weekly_model_ranking(tables.disk_days(spark, folder))


WEEKLY_MODEL_RANKING_SQL = f"""
    WITH ranked AS (
        SELECT week_start,
               row_number() OVER (
                   PARTITION BY week_start {sql.ranking_order("model")})::INTEGER AS position,
               model, failures_count
        FROM (SELECT date_trunc('week', date)::DATE AS week_start, model,
                     sum(failure)::BIGINT AS failures_count
              FROM disk_days WHERE failure > 0 AND date IS NOT NULL GROUP BY ALL))
    SELECT this.*, earlier.position AS previous_position,
           earlier.failures_count AS previous_failures
    FROM ranked AS this LEFT JOIN ranked AS earlier
      ON earlier.week_start = this.week_start - 7 AND earlier.model IS NOT DISTINCT FROM this.model
    WHERE this.position <= 10"""


def failure_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate reports, disks and failures by month, vault and model, with all subtotals.

    Distinct disk counts are not additive, so a pivot table needs every subtotal precomputed. The
    ``by_*`` flags identify each row's grouping set.

    Columns: by_month, by_vault, by_model, month, vault_id, model, reports, disks, failures
    """
    return drilldowns.failure_cube(tables.disk_days(spark, folder))


FAILURE_CUBE_SQL = """
    SELECT grouping(month) = 0 AS by_month, grouping(vault_id) = 0 AS by_vault,
           grouping(model) = 0 AS by_model, month, vault_id, model, count(*) AS reports,
           count(DISTINCT serial_number) AS disks, sum(failure)::BIGINT AS failures
    FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM disk_days)
    GROUP BY CUBE (month, vault_id, model) HAVING reports > 0"""


def model_cofailure_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return model pairs that fail in the same vault on the same day, with their lift over chance.

    A ``lift`` well above 1 suggests a shared cause, such as heat or power.

    Columns: model_a, model_b, together, incidents_a, incidents_b, lift
    """
    return drilldowns.model_cofailure_pairs(tables.disk_days(spark, folder))


MODEL_COFAILURE_PAIRS_SQL = """
    WITH failed AS (
        SELECT *, count(*) OVER (PARTITION BY model) AS incidents
        FROM (SELECT DISTINCT date, vault_id, model FROM disk_days WHERE failure > 0)
        WHERE date IS NOT NULL AND vault_id IS NOT NULL AND model IS NOT NULL),
    pairs AS (
        SELECT a.model AS model_a, b.model AS model_b, count(*) AS together,
               a.incidents AS incidents_a, b.incidents AS incidents_b
        FROM failed AS a JOIN failed AS b USING (date, vault_id)
        WHERE a.model < b.model GROUP BY ALL)
    SELECT *, together * (SELECT count(DISTINCT (date, vault_id)) FROM failed)
              / (incidents_a * incidents_b) AS lift
    FROM pairs"""
