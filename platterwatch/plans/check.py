"""Check job: reconcile two versions of the published results."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession

from platterwatch.operators import reports
from platterwatch.operators.compare import normalize_model_list, summarize
from platterwatch.operators.policy_diffs import preaggregate_by_policy
from platterwatch.plans.save import load_saved_results, load_ordered_results
from platterwatch.scratch import materialize
from platterwatch.sources.result_stores import ResultStore

log = logging.getLogger(__name__)


def format_check_outcome(outcome: Row) -> str:
    """Format a check as one line: success, the differing row counts, or the first mismatch."""
    if outcome.ok:
        message = "success"
    elif outcome.n_left != outcome.n_right:
        message = f"sizes differ, {outcome.n_left} against {outcome.n_right} rows"
    else:
        message = f"{outcome.n_mismatch} keys differ, first {outcome.first_mismatch}"
    return f"Check {outcome.check}: {message}"


def _run_checks(
    left: Mapping[str, DataFrame],
    right: Mapping[str, DataFrame],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compare each pair of results on ``keys``, defaulting to that result's key columns."""
    checks = (
        summarize(left[name], right[name], keys or default_keys).selectExpr(
            f"'{name}' AS check", "*"
        )
        for name, (_, default_keys) in reports.RESULT_LAYOUTS.items()
    )
    outcomes = materialize(reduce(DataFrame.union, checks))
    for outcome in outcomes.collect():
        log.log(
            logging.INFO if outcome.ok else logging.WARNING,
            format_check_outcome(outcome),
        )
    return outcomes


def check(raw_df: DataFrame) -> DataFrame:
    """Compare the results under strict (left) and permissive (right) cleaning.

    A mismatch means that dirty rows affect the published results. Logs and returns one
    ``compare.summarize`` row per result; a failed check does not stop the others.
    """
    strict_df, permissive_df = preaggregate_by_policy(raw_df)
    return _run_checks(
        reports.build_published_results(strict_df, as_array=True, failing_only=True),
        reports.build_published_results(permissive_df, as_array=True),
    )


def check_saved(
    spark: SparkSession, left: ResultStore, right: ResultStore
) -> DataFrame:
    """Compare two result stores, reporting as in :func:`check`. Model lists compare as sets."""

    def load_normalized(store: ResultStore) -> dict[str, DataFrame]:
        saved_results = load_saved_results(spark, store)
        normalized_models = normalize_model_list("list_of_models")
        top_vaults = saved_results[reports.TOP_VAULTS].withColumn(
            "list_of_models", normalized_models
        )
        return saved_results | {reports.TOP_VAULTS: top_vaults}

    return _run_checks(load_normalized(left), load_normalized(right))


def check_row_order(spark: SparkSession, left_dir: str, right_dir: str) -> DataFrame:
    """Compare two directories of CSV results by 0-based row index (``place``).

    Like :func:`check_saved`, but row order must also match because users read these files top-down.
    """

    def load_normalized(results_dir: str) -> dict[str, DataFrame]:
        df = materialize(
            load_ordered_results(spark, results_dir)
            .withColumn("list_of_models", normalize_model_list("list_of_models"))
            .selectExpr("position - 1 AS place", "* EXCEPT (position)")
        )
        return {
            name: df.filter(df["result"] == name).drop("result")
            for name in reports.RESULT_LAYOUTS
        }

    return _run_checks(load_normalized(left_dir), load_normalized(right_dir), ["place"])
