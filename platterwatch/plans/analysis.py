"""Analysis job: compute the published results from each storage format and time each query."""

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, size

from platterwatch.operators import reports
from platterwatch.operators.cleaning import clean_permissive
from platterwatch.plans.ingest import RAW_CSV, load_clean, load_raw
from platterwatch.scratch import materialize
from platterwatch.sources.formats import infer_format

log = logging.getLogger(__name__)


class QueryTiming(NamedTuple):
    """Timing of one query on one source.

    ``load_seconds`` is the time to the source's first row. ``run_seconds`` covers the full query,
    including its scan.
    """

    filename: str
    query: str
    workers: int
    load_seconds: float
    run_seconds: float


class AnalysisResult(NamedTuple):
    """Output of ``reports.union_results`` for every ``source``, with the query timings."""

    results: DataFrame
    timings: list[QueryTiming]

    def timings_csv(self) -> str:
        return "".join(
            ",".join(map(str, row)) + "\n"
            for row in [QueryTiming._fields, *self.timings]
        )


class FormatMismatchError(RuntimeError):
    """Raised when the stored copies of the clean table produce different results."""


def _time_step(step: Callable[[], DataFrame]) -> tuple[DataFrame, float]:
    start_time = time.perf_counter()
    return step(), round(time.perf_counter() - start_time, 3)


def _open_source(
    spark: SparkSession, data_dir: str, name: str, multiline: bool
) -> DataFrame:
    if name == RAW_CSV:
        df = clean_permissive(load_raw(spark, data_dir, multiline))
    else:
        df = load_clean(spark, data_dir, name)
    df.isEmpty()
    return df


def _validate_results_match(results: DataFrame, clean_sources: Sequence[str]) -> None:
    mismatch = (
        results.filter(col("source").isin(*clean_sources))
        .groupBy(*results.drop("source").columns)
        .agg(collect_set("source").alias("only_in"))
        .filter(size("only_in") < len(clean_sources))
        .first()
    )
    if mismatch is not None:
        raise FormatMismatchError(
            f"The copies of the clean table disagree on {mismatch.asDict()}"
        )


def analyze(
    spark: SparkSession, data_dir: str, sources: Sequence[str], multiline: bool = False
) -> AnalysisResult:
    """Query the given sources in ``data_dir`` sequentially and validate that their results match.

    The raw CSV is cleaned permissively on read, so it is excluded from the comparison.
    """
    if not sources:
        raise ValueError(f"Nothing to analyze in {data_dir}")
    for name in sources:
        infer_format(name)
    parallelism = spark.sparkContext.defaultParallelism
    source_results, timings = [], []
    for name in sources:
        source_df, load_seconds = _time_step(
            partial(_open_source, spark, data_dir, name, multiline)
        )
        query_results = {}
        for query, query_df in reports.build_published_results(source_df).items():
            query_results[query], run_seconds = _time_step(
                partial(materialize, query_df)
            )
            timings.append(
                QueryTiming(name, query, parallelism, load_seconds, run_seconds)
            )
            log.info("%s", timings[-1])
        source_results.append(
            reports.union_results(query_results).select(lit(name).alias("source"), "*")
        )
    results = reduce(DataFrame.union, source_results)
    _validate_results_match(results, [name for name in sources if name != RAW_CSV])
    return AnalysisResult(results, timings)
