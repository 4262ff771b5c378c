"""Failure totals that are updated incrementally, without rescanning the stream's history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platterwatch import schemas
from platterwatch.operators.corrections import upsert_reports
from platterwatch.scratch import create_small_df
from platterwatch.sources.versioned_table import VersionedTable

# Per group: the row count, the count of non-null ``failure`` values, and the sum of ``failure``.
_MEASURES = ("reports", "known", "failure")


class FailureTotals:
    """Maintains the sum of ``failure`` grouped by ``keys`` as reports are added and retracted.

    Change IDs start at 0 and must be supplied in order. Already applied changes are skipped.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[Column | str]):
        key_schema = create_small_df(spark, [], schemas.DISK_DAY).select(*keys).schema
        measures_ddl = ", ".join(f"{name} bigint" for name in _MEASURES)
        self._keys, self._names = keys, key_schema.names
        self._table = VersionedTable(
            spark, path, f"{key_schema.toDDL()}, {measures_ddl}"
        )

    def change(
        self, change_id: int, added_df: DataFrame, removed_df: DataFrame | None = None
    ) -> None:
        if self._table.updates() > change_id:
            return
        df = self._table.read().union(self._signed(added_df, 1))
        if removed_df is not None:
            df = df.union(self._signed(removed_df, -1))
        totals_df = df.groupBy(*self._names).agg(
            *(F.sum(name).alias(name) for name in _MEASURES)
        )
        self._table.replace(totals_df.filter("reports > 0"))

    def read(self) -> DataFrame:
        """Return the keys and ``failure`` total, which is null if all of a group's values are null."""
        failure_expr = "if(known > 0, failure, null) AS failure"
        return self._table.read().selectExpr(*self._names, failure_expr)

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        measure_exprs = (
            "1L",
            "bigint(failure IS NOT NULL)",
            "bigint(zeroifnull(failure))",
        )
        return df.select(*self._keys, *(sign * F.expr(expr) for expr in measure_exprs))


def upsert_and_update_totals(
    table: VersionedTable, batch_df: DataFrame, totals: FailureTotals, change_id: int
) -> None:
    """Upsert a batch of reports into ``table`` and apply the resulting delta to ``totals``.

    The totals are updated first, while the table still contains the rows being replaced. Conflict
    resolution is computed once and cached for both writes.
    """
    partitions = table.parts_of(batch_df)
    upsert_result = upsert_reports(table.read(partitions), batch_df)
    matched_df = upsert_result.contested.persist()
    latest_df = upsert_result.winners.persist()
    try:
        totals.change(change_id, latest_df, matched_df)
        table.replace(upsert_result.rows, partitions)
    finally:
        latest_df.unpersist()
        matched_df.unpersist()
