"""Remove redelivered files from the clean table.

Ingestion double-counts these files, which can create false bursts or hide real ones in the
published vault-day results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from platterwatch import schemas
from platterwatch.functions.parts import Layout
from platterwatch.operators.cleaning import clean_strict
from platterwatch.operators.csv_records import parse_lines, find_redelivered_files
from platterwatch.operators.joins import lookup_join
from platterwatch.operators.reports import BURST_SIZES
from platterwatch.plans.ingest import CORRECTED_TABLE
from platterwatch.plans.save import save
from platterwatch.scratch import materialize
from platterwatch.sources.result_stores import ResultStore
from platterwatch.sources.versioned_table import VersionedTable, get_or_create_layout


def diff_vault_days(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare report and failure counts per vault-day between two snapshots.

    ``change`` is the effect on the published bursts: insert, update, delete or none.
    """
    was_burst, is_burst = (
        col(f"failures_{side}").isin(*BURST_SIZES) for side in ("before", "after")
    )
    change_type = (
        when(
            was_burst & is_burst,
            expr("if(failures_before = failures_after, 'none', 'update')"),
        )
        .when(was_burst, "delete")
        .when(is_burst, "insert")
        .otherwise("none")
    )
    return (
        before_df.withColumn("after", lit(False))
        .union(after_df.withColumn("after", lit(True)))
        .groupBy("date", "vault_id")
        .agg(
            expr("count_if(NOT after) AS reports_before"),
            expr("count_if(after) AS reports_after"),
            expr("sum(failure) FILTER (WHERE NOT after) AS failures_before"),
            expr("sum(failure) FILTER (WHERE after) AS failures_after"),
        )
        .withColumn("change", change_type)
    )


class BucketedCleanTable:
    """The clean table, bucketed by ``file_id`` so that removing a file rewrites only its bucket.

    ``retracted`` records each removed file as ``file_id, copy_of``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, layout: Layout | None = None
    ):
        file_bucket = get_or_create_layout(spark, data_dir, layout).part(key="file_id")
        schema = f"file_id bigint, {schemas.DISK_DAY}"
        self.table = VersionedTable(
            spark, f"{data_dir}/{CORRECTED_TABLE}", schema, file_bucket
        )
        retracted_schema = "file_id bigint, copy_of bigint"
        self.retracted = VersionedTable(
            spark, f"{data_dir}/retracted", retracted_schema
        )

    def store(self, lines_df: DataFrame) -> None:
        """Parse and clean the archived lines, then overwrite the table with the result."""
        self.table.replace(
            clean_strict(parse_lines(lines_df), "file_id"), in_order=True
        )

    def retract(self, lines_df: DataFrame, result_store: ResultStore) -> DataFrame:
        """Remove redelivered files, save the recomputed results and return the vault-day diff.

        This is idempotent, and rerunning it after an interruption completes the work.
        """
        before_df = self.table.read()
        self.retracted.upsert(
            materialize(find_redelivered_files(lines_df)), ["file_id"]
        )
        retracted_ids_df = self.retracted.read().select("file_id")
        candidates_df = self.table.read(self.table.parts_of(retracted_ids_df))
        if partitions := self.table.parts_of(
            lookup_join(candidates_df, retracted_ids_df, ["file_id"], "left_semi")
        ):
            retained_df = lookup_join(
                self.table.read(partitions), retracted_ids_df, ["file_id"], "left_anti"
            )
            self.table.replace(retained_df, partitions, in_order=True)
        after_df = self.table.read()
        save(after_df, result_store)
        return diff_vault_days(before_df, after_df)
