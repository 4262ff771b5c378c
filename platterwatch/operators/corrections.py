"""Deduplication and upserts of reports for the same disk and day."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from platterwatch.operators.joins import lookup_join, prefilter_by_keys
from platterwatch.schemas import CORE_COLUMNS

# Spark sorts fastest with the high-cardinality key first.
DISK_DAY_KEY = ["serial_number", "date"]
HAS_DISK_AND_DAY = "date IS NOT NULL AND serial_number IS NOT NULL"


def dedupe_disk_days(disk_days: DataFrame) -> DataFrame:
    """Deduplicate to one row per disk and day, with counts of source rows and distinct versions.

    A version that reports a failure takes priority, so no failure is lost. Ties are broken by
    ascending vault id, then ascending model, with nulls last in each case.
    """
    # Bitwise NOT reverses the sort order like negation, but cannot overflow.
    sort_key = """struct(failure IS NULL, ~failure, vault_id IS NULL, vault_id,
                           model IS NULL, model, failure)"""
    return (
        disk_days.filter(HAS_DISK_AND_DAY)
        .groupBy(*DISK_DAY_KEY, "model", "failure", "vault_id")
        .count()
        .groupBy(*DISK_DAY_KEY)
        .agg(
            expr(f"min({sort_key}) AS best"),
            F.sum("count").alias("n_rows"),
            count("*").alias("n_versions"),
        )
        .withColumns(
            {name: col("best")[name] for name in ("model", "failure", "vault_id")}
        )
        .select(*CORE_COLUMNS, "n_rows", "n_versions")
    )


def latest_reports(feed: DataFrame) -> DataFrame:
    """Return the last report received per disk and day, breaking ties by highest ``report_id``."""
    return (
        feed.filter(HAS_DISK_AND_DAY)
        .groupBy(*DISK_DAY_KEY)
        .agg(
            expr(
                "max(struct(received_at, report_id, model, failure, vault_id)) AS latest"
            )
        )
        .select(*DISK_DAY_KEY, "latest.*")
    )


class MergeResult(NamedTuple):
    """The unmatched target rows, the matched target rows, and the resolved rows to upsert."""

    untouched: DataFrame
    contested: DataFrame
    winners: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.untouched.unionByName(self.winners)


def _shared_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys on both sides. Most other target keys are filtered at scan time."""
    candidates = prefilter_by_keys(target.select(*keys), batch, keys).withColumn(
        "is_stored", lit(True)
    )
    return (
        candidates.union(batch.select(*keys, lit(False)))
        .groupBy(*keys)
        .agg(expr("min(is_stored) != max(is_stored) AS is_shared"))
        .filter("is_shared")
        .select(*keys)
    )


def merge_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    resolve_conflicts: Callable[[DataFrame], DataFrame],
) -> MergeResult:
    """Merge by applying ``resolve_conflicts`` to the batch and only the target rows it matches.

    The lookup joins against only the keys present on both sides, so new keys never force a shuffle
    of the target, however many there are. Key types must match on both sides.
    """
    matched_keys = _shared_keys(target, batch, keys).withColumn("in_batch", lit(True))
    flagged = lookup_join(target, matched_keys, keys, "left")
    unmatched, matched = (
        flagged.filter(condition).drop("in_batch")
        for condition in ("in_batch IS NULL", "in_batch")
    )
    return MergeResult(
        unmatched, matched, resolve_conflicts(matched.unionByName(batch))
    )


def upsert_reports(target: DataFrame, feed: DataFrame) -> MergeResult:
    """Upsert the latest report for each disk and day, replacing all target rows with that key.

    ``target`` has the feed's schema, with a null ``report_id`` on rows that no report has replaced
    yet. Previously merged reports are compared again, so merging batches is idempotent and
    order-independent.
    """
    return merge_by_key(
        target, feed.filter(HAS_DISK_AND_DAY), DISK_DAY_KEY, latest_reports
    )


def to_feed_schema(disk_days: DataFrame) -> DataFrame:
    """Convert stored rows to the schema that :func:`upsert_reports` expects."""
    return disk_days.selectExpr(
        "CAST(null AS bigint) AS report_id",
        "CAST(null AS timestamp_ntz) AS received_at",
        "*",
    )


def correction_summary(feed: DataFrame) -> DataFrame:
    """Summarize, per report date, how each disk's latest report differs from its first.

    ``resent`` counts disks with more than one report, and ``corrected`` counts those whose latest
    report has different values. The last two columns count the failures added or withdrawn.
    """
    report = "struct(received_at, report_id, struct(model, failure, vault_id) AS says)"
    return (
        feed.filter(HAS_DISK_AND_DAY)
        .groupBy(*DISK_DAY_KEY)
        .agg(expr(f"min({report}) AS first"), expr(f"max({report}) AS latest"))
        .withColumn("failed_first", expr("coalesce(first.says.failure, 0) > 0"))
        .withColumn("failed_latest", expr("coalesce(latest.says.failure, 0) > 0"))
        .groupBy("date")
        .agg(
            expr("count(*) AS disks"),
            expr("count_if(first.report_id != latest.report_id) AS resent"),
            expr("count_if(first.says != latest.says) AS corrected"),
            expr("count_if(failed_latest AND NOT failed_first) AS failures_added"),
            expr("count_if(failed_first AND NOT failed_latest) AS failures_withdrawn"),
        )
    )
