"""SparkSession configuration and concurrent job submission."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# For streaming jobs, which run the same plans and checkpoint small tables in every micro-batch.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Sketches are grouped by model. By default, sort-based aggregation takes over at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Late reports are never dropped, so streaming state never expires and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_shuffle_partitions_lock = threading.Lock()


def get_session(app_name: str) -> SparkSession:
    """Get or create the session, applying ``DEFAULT_SETTINGS`` for keys that are not yet set."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    existing_conf = spark.conf.getAll
    for key, value in DEFAULT_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Temporarily use ``count`` shuffle partitions. ``None`` keeps the current setting."""
    with _shuffle_partitions_lock:
        original_count = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, count or original_count)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_count)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
