"""Unsupervised clustering and anomaly scoring of disks from their sensor readings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, expr, lit, log1p

from platterwatch.operators.sensors import (
    MAX_TEMPERATURE_C,
    get_peak_readings,
    readings,
)
from platterwatch.schemas import ERROR_COUNTERS
from platterwatch.scratch import materialize

N_PROFILES = 4
MAX_ITERATIONS = 100

# Per-disk aggregate for each sensor. Counters span orders of magnitude, so they are log-scaled.
DISK_FEATURES = {
    "power_on_hours": "max(power_on_hours)",
    "temperature_c": f"max(temperature_c) FILTER (WHERE temperature_c <= {MAX_TEMPERATURE_C})",
    **{name: f"log1p(max({name}))" for name in ERROR_COUNTERS},
}


def cluster_disks(raw: DataFrame, n_clusters: int = N_PROFILES) -> DataFrame:
    """Return each disk's peak error counters and its k-means ``cluster`` on their logarithms.

    Most disks have duplicate feature vectors, so the fit uses distinct vectors weighted by count.
    """
    disks = materialize(get_peak_readings(raw, ERROR_COUNTERS).drop("failed").fillna(0))
    features = array_to_vector(array(*map(log1p, ERROR_COUNTERS)))
    examples = materialize(disks.groupBy(*ERROR_COUNTERS).count()).withColumn(
        "features", features
    )
    if examples.count() < 2:
        return disks.withColumn("cluster", lit(0))
    estimator = KMeans(
        k=n_clusters,
        weightCol="count",
        predictionCol="cluster",
        maxIter=MAX_ITERATIONS,
        seed=0,
    )
    return (
        estimator.fit(examples)
        .transform(disks.withColumn("features", features))
        .drop("features")
    )


def anomaly_scores(raw: DataFrame) -> DataFrame:
    """Score each disk by the Euclidean norm of its feature z-scores relative to the fleet.

    Missing features are treated as the mean. ``failed`` is included only to evaluate the scores.
    """
    disks = materialize(
        readings(raw, list(DISK_FEATURES))
        .filter("serial_number IS NOT NULL")
        .groupBy("serial_number")
        .agg(
            F.max("failed").alias("failed"),
            count(coalesce(*DISK_FEATURES)).alias("measured"),
            *(expr(agg_expr).alias(name) for name, agg_expr in DISK_FEATURES.items()),
        )
        .filter("measured > 0")
    )
    fleet_stats = ", ".join(
        f"struct(avg({name}) AS mean, var_pop({name}) AS variance) AS {name}"
        for name in DISK_FEATURES
    )
    squared_distance = " + ".join(
        f"coalesce(try_divide(pow({name} - fleet.{name}.mean, 2), fleet.{name}.variance), 0)"
        for name in DISK_FEATURES
    )
    return disks.withColumn(
        "fleet", disks.selectExpr(f"struct({fleet_stats})").scalar()
    ).selectExpr("serial_number", "failed", f"sqrt({squared_distance}) AS score")
