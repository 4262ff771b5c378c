"""Poisson bootstrap of the disk model ranking, to measure its stability at low failure counts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr, pandas_udf, posexplode, xxhash64

from platterwatch.operators.ordering import top_k_per_group
from platterwatch.operators.reports import RANKING_SIZE

# Keeps the standard error of every share below 0.012.
RESAMPLES = 2000


def model_ranking_stability(
    disk_days: DataFrame, resamples: int = RESAMPLES
) -> DataFrame:
    """Return the share of resamples in which each model with failures ranks top ten, and first.

    A resample gives each failure row a Poisson weight of mean 1. The sum of n such weights is one
    Poisson draw of mean n, so resampling cost is independent of the row count. Draws are seeded by
    model name for reproducibility.
    """

    @pandas_udf("array<bigint>")
    def sample_totals(failures: pd.Series, seed: pd.Series) -> pd.Series:
        generators = map(np.random.default_rng, seed.to_numpy().view(np.uint64))
        draws = [
            rng.poisson(mean, resamples) for rng, mean in zip(generators, failures)
        ]
        return pd.Series(draws, dtype=object)

    failure_rows = disk_days.where("failure > 0 AND model IS NOT NULL")
    model_counts = failure_rows.groupBy("model").agg(count("*").alias("failures"))
    samples = sample_totals("failures", xxhash64("model"))
    totals = model_counts.select(
        "model", posexplode(samples).alias("resample", "total")
    )
    shares = (
        top_k_per_group(totals, ["resample"], [desc("total"), "model"], RANKING_SIZE)
        .groupBy("model")
        .agg(
            expr(f"count(*) / {resamples} AS top_ten_share"),
            expr(f"count_if(position = 1) / {resamples} AS first_share"),
        )
    )
    return model_counts.join(shares, "model", "left").fillna(
        0.0, ["top_ten_share", "first_share"]
    )
