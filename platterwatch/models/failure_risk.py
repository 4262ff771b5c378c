"""Logistic regression for the risk of disk failure within a week, with per-sensor explanations."""

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, desc, expr, lead, when

from platterwatch.models import features
from platterwatch.operators.disks import SILENT_AFTER_DAYS
from platterwatch.operators.ordering import top_k_per_group
from platterwatch.operators.sensors import WARNING_DAYS
from platterwatch.scratch import materialize

HIGH_RISK_THRESHOLD = 0.25
REGULARIZATION = 1e-4


def _fails_within_week() -> Column:
    return F.max("failed").over(
        features.disk_window().rangeBetween(0, WARNING_DAYS - 1)
    )


def train(raw: DataFrame, cutoff: datetime.date, model_path: str) -> None:
    """Train on data before ``cutoff`` and save the model to ``model_path``, which must not exist.

    The last days before the cutoff are excluded because their one-week label window is incomplete.
    """
    examples = (
        features.features_before(raw, cutoff)
        .withColumn("label", _fails_within_week())
        .filter(date_add("date", WARNING_DAYS) <= cutoff)
    )
    estimator = LogisticRegression(weightCol="weight", regParam=REGULARIZATION)
    estimator.fit(features.training_set(examples, 1)).save(model_path)


def _with_risk(
    raw: DataFrame, cutoff: datetime.date, model: LogisticRegressionModel
) -> DataFrame:
    log_odds = features.linear_prediction(model.intercept, list(model.coefficients))
    risk = expr(f"1 / (1 + exp(-({log_odds})))")
    return features.features_from(raw, cutoff).withColumn("risk", risk)


def score(raw: DataFrame, cutoff: datetime.date, model_path: str) -> DataFrame:
    """Return the saved model's ``risk`` and the actual outcome per disk-day from ``cutoff`` on."""
    scored = _with_risk(raw, cutoff, LogisticRegressionModel.load(model_path))
    outcome = _fails_within_week().alias("fails_within_week")
    return scored.select("serial_number", "date", outcome, "risk")


def explain(
    raw: DataFrame,
    cutoff: datetime.date,
    model_path: str,
    min_risk: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Rank the sensors that raise the risk of each disk that is high-risk on its latest day.

    Disks still ``in_service`` on the latest date in the data sort first, by descending risk. The
    others have ``status`` ``failed`` or, after three days without a report, ``silent``. Each disk's
    sensors are sorted by descending ``odds_factor``.

    ``level`` is aggregated over the last four days: the maximum for a counter, or the mean for
    temperature. ``rise`` is a counter's increase in that window, or the temperature's increase over
    its monthly mean. ``odds_factor`` is the sensor's odds ratio for failure, relative to no errors
    and no temperature increase.
    """
    model = LogisticRegressionModel.load(model_path)
    terms = features.contributions(list(model.coefficients))
    stack_args = ", ".join(
        f"'{name}', double({name}_level), double({name}_rise), exp({term})"
        for name, term in terms.items()
    )
    latest_scores = materialize(
        _with_risk(raw, cutoff, model)
        .withColumn("next_day", lead("day").over(features.disk_window()))
        .filter("next_day IS NULL")
    )
    days_stale = datediff(latest_scores.agg(F.max("date")).scalar(), "date")
    status = when(col("failed"), "failed").when(
        days_stale >= SILENT_AFTER_DAYS, "silent"
    )
    factors = (
        latest_scores.filter(col("risk") >= min_risk)
        .withColumn("status", status.otherwise("in_service"))
        .selectExpr(
            "serial_number",
            "date",
            "risk",
            "status",
            f"stack({len(terms)}, {stack_args}) AS (sensor, level, rise, odds_factor)",
        )
        .filter("odds_factor > 1")
    )
    ranked = top_k_per_group(
        factors, ["serial_number"], [desc("odds_factor"), "sensor"], len(terms)
    )
    out_of_service = col("status") != "in_service"
    return ranked.orderBy(out_of_service, desc("risk"), "serial_number", "position")
