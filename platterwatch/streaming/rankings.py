"""Streaming jobs that incrementally update the published results and their variants."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_distinct,
    date_add,
    desc,
    explode,
    zeroifnull,
)

from platterwatch import schemas
from platterwatch.functions.parts import LONGEST_PERIOD_DAYS
from platterwatch.operators import reports
from platterwatch.operators.corrections import HAS_DISK_AND_DAY
from platterwatch.operators.ordering import top_k_per_group
from platterwatch.scratch import create_small_df
from platterwatch.sources.report_log import ReportLog
from platterwatch.sources.versioned_table import VersionedTable
from platterwatch.streaming.job import MergingJob
from platterwatch.streaming.totals import FailureTotals, upsert_and_update_totals

WINDOW_SIZE_DAYS = 3


class LiveBursts(MergingJob):
    """Maintains the vault-days with 2 to 4 failures, removing any that later exceed that range.

    The few reports with nonzero failures are logged, and each batch re-aggregates affected periods.
    """

    @cached_property
    def failures(self) -> ReportLog:
        return self._log("failures", schemas.FEED_REPORT, day="date")

    @cached_property
    def bursts(self) -> VersionedTable:
        return self._table(
            "bursts", reports.RESULT_LAYOUTS[reports.VAULT_DAYS].schema, day="date"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("failure != 0")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self.failures.append(batch_df)
        self.bursts.replace(reports.bursts(self.failures.read(partitions)), partitions)

    def result(self) -> DataFrame:
        return self.bursts.read()


class LiveTopVaults(MergingJob):
    """Maintains the vault ranking. Totals cover all vaults, so new entries have complete counts."""

    caches_batch = False

    @cached_property
    def failures(self) -> ReportLog:
        return self._log("failures", schemas.BATCHED_REPORT, day="received_at")

    @cached_property
    def totals(self) -> FailureTotals:
        keys = ["vault_id", reports.failed_model_expr().alias("model")]
        return FailureTotals(self.spark, f"{self.folder}/totals", keys)

    @cached_property
    def ranking(self) -> VersionedTable:
        return self._table("ranking", reports.RESULT_LAYOUTS[reports.TOP_VAULTS].schema)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_failures_df = self.failures.first_seen(
            batch_df.filter("failure != 0"), batch_id
        )
        # Healthy reports only establish that a vault exists, so they need no deduplication.
        healthy_df = batch_df.filter("failure = 0 OR failure IS NULL")
        self.totals.change(
            batch_id, healthy_df.unionByName(new_failures_df.drop("batch_id"))
        )
        self.ranking.replace(reports.top_vaults(self.totals.read()))

    def result(self) -> DataFrame:
        return self.ranking.read()


class CorrectedTopModels(MergingJob):
    """Maintains the model ranking, counting only the latest report for each disk and day.

    The set of latest reports grows with the feed, so it is stored in a table rather than in
    streaming state. Model totals are updated from the reports that each batch adds and retracts.
    """

    caches_batch = False

    @cached_property
    def counting(self) -> VersionedTable:
        return self._table(
            "counting", schemas.FEED_REPORT, day="date", key="serial_number"
        )

    @cached_property
    def totals(self) -> FailureTotals:
        return FailureTotals(self.spark, f"{self.folder}/totals", ["model"])

    @cached_property
    def ranking(self) -> VersionedTable:
        return self._table(
            "ranking", "position int, model string, failures_count bigint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(HAS_DISK_AND_DAY).withColumn(
            "failure", zeroifnull("failure")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_and_update_totals(self.counting, batch_df, self.totals, batch_id)
        self.ranking.replace(reports.get_top_models_with_rank(self.totals.read()))

    def result(self) -> DataFrame:
        return self.ranking.read()


def _explode_date_offsets(
    df: DataFrame, output_col: str, offsets: Iterable[int]
) -> DataFrame:
    """Emit each row once per day offset, with the shifted date in ``output_col``."""
    return df.withColumn(
        output_col, explode(array(*(date_add("date", n) for n in offsets)))
    )


def _explode_sliding_windows(df: DataFrame) -> DataFrame:
    """Emit each row once per sliding window that contains its date."""
    return _explode_date_offsets(df, "window_start", range(1 - WINDOW_SIZE_DAYS, 1))


class SlidingVaultRanking(MergingJob):
    """Ranks vaults per three-day sliding window, recomputing the windows each batch affects."""

    @cached_property
    def failures(self) -> ReportLog:
        return self._log("failures", schemas.FEED_REPORT, day="date")

    @cached_property
    def rankings(self) -> VersionedTable:
        schema = "window_start date, position int, vault_id bigint, failures bigint, disks bigint"
        return self._table("rankings", schema, day="window_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(
            "failure > 0 AND date IS NOT NULL AND vault_id IS NOT NULL"
        )

    def _covering(self, periods: list[str]) -> list[str]:
        """Return the failure log partitions spanned by all windows that start in ``periods``."""
        periods_df = create_small_df(self.spark, zip(periods), "name string")
        dates_df = _explode_date_offsets(
            periods_df.selectExpr("date(name) AS date"),
            "date",
            range(LONGEST_PERIOD_DAYS),
        )
        window_starts_df = dates_df.filter(self.layout.part("date").isin(periods))
        return self.failures.parts_of(
            _explode_date_offsets(window_starts_df, "date", range(WINDOW_SIZE_DAYS))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.failures.append(batch_df)
        affected_partitions = self.rankings.parts_of(_explode_sliding_windows(batch_df))
        if not affected_partitions:
            return
        totals_df = (
            _explode_sliding_windows(
                self.failures.read(self._covering(affected_partitions))
            )
            .filter(self.layout.part("window_start").isin(affected_partitions))
            .groupBy("window_start", "vault_id")
            .agg(
                F.sum("failure").alias("failures"),
                count_distinct("serial_number").alias("disks"),
            )
        )
        order_by = [desc("failures"), "vault_id"]
        ranked_df = top_k_per_group(
            totals_df, ["window_start"], order_by, reports.RANKING_SIZE
        )
        self.rankings.replace(ranked_df, affected_partitions)

    def result(self) -> DataFrame:
        return self.rankings.read()
