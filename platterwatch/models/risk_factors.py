"""Decomposition of failure risk into disk model and vault factors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from platterwatch.operators.joins import fits_broadcast, find_hot_keys, salted_join
from platterwatch.operators.rates import compute_exposure
from platterwatch.scratch import materialize

ITERATIONS = 20
ITERATIONS_PER_CHECKPOINT = 5
CELLS_PER_TASK = 100_000


def _vault_factor(failures: Column, expected: Column) -> Column:
    """Return observed / expected failures. Add-one smoothing keeps low-exposure vaults near 1."""
    return (failures + 1) / (expected + 1)


def _with_model_factors(exposure: DataFrame, iterations: int) -> DataFrame:
    """Return ``exposure`` with the ``model_factor`` from the final iteration."""
    crude_rate = expr("sum(failures) / sum(reports) AS model_factor")
    model_factors = materialize(exposure.groupBy("model").agg(crude_rate))
    # The set of models is the same in every iteration, so choose the join strategy once.
    can_broadcast = fits_broadcast(model_factors)
    hot_keys = {} if can_broadcast else find_hot_keys(exposure, ["model"])

    def join_factors(factors: DataFrame) -> DataFrame:
        if can_broadcast:
            return exposure.join(broadcast(factors), "model")
        return salted_join(exposure, factors, ["model"], hot=hot_keys)

    vault_window = Window.partitionBy("vault_id")
    vault_factor = _vault_factor(
        F.sum("failures").over(vault_window),
        expr("sum(reports * model_factor)").over(vault_window),
    )
    model_factor = expr("sum(failures) / sum(reports * vault_factor) AS model_factor")
    for iteration in range(2, iterations + 1):
        adjusted = join_factors(model_factors).withColumn("vault_factor", vault_factor)
        model_factors = adjusted.groupBy("model").agg(model_factor)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            model_factors = materialize(model_factors)
    return join_factors(model_factors)


def _summarize_factors(fitted: DataFrame) -> DataFrame:
    def aggregate_by(kind: str, key: str, factor: Column) -> DataFrame:
        return fitted.groupBy(lit(kind).alias("kind"), key).agg(
            F.sum("reports").alias("reports"),
            F.sum("failures").alias("failures"),
            factor.alias("factor"),
        )

    vault_factor = _vault_factor(F.sum("failures"), expr("sum(reports * model_factor)"))
    return (
        aggregate_by("model", "model", F.max("model_factor"))
        .unionByName(
            aggregate_by("vault", "vault_id", vault_factor), allowMissingColumns=True
        )
        .select("kind", "model", "vault_id", "reports", "failures", "factor")
    )


def model_vault_risk_factors(
    disk_days: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Fit failures per report as a model factor times a vault factor, using alternating updates.

    The iterations run over one row per vault and model, cached and partitioned by vault, so each
    iteration shuffles only the model factors.
    """
    valid_rows = disk_days.filter("model IS NOT NULL AND vault_id IS NOT NULL")
    exposure = materialize(compute_exposure(valid_rows, "vault_id", "model"))
    # Spark does not coalesce small partitions of a cached table, so set the partition count here.
    exposure = exposure.repartition(
        exposure.count() // CELLS_PER_TASK + 1, "vault_id"
    ).persist()
    try:
        return materialize(
            _summarize_factors(_with_model_factors(exposure, iterations))
        )
    finally:
        exposure.unpersist()
