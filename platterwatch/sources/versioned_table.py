"""A versioned Parquet table with atomic, crash-safe updates.

Spark cannot overwrite a directory it is reading, and an interrupted overwrite loses data. Updates
are therefore copy-on-write: they write changed partitions to a new directory, then commit a
numbered index file that maps every partition to its current directory. Readers use the latest
index and never see a partial update.

Only one writer at a time is supported. Files are never deleted; see ``TableIndex.unused_folders``.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from platterwatch.functions.parts import Layout, parts_of
from platterwatch.operators.joins import null_safe_join
from platterwatch.sources.files import Files

# Repeated rows compress so well that file size alone does not bound the row count.
MAX_ROWS_PER_FILE = 5_000_000


def get_or_create_layout(
    spark: SparkSession, directory: str, requested: Layout | None
) -> Layout:
    """Return the layout saved on first use. Reject any other, as reads would miss existing rows."""
    fs = Files(spark)
    layout_path = f"{directory}/_LAYOUT"
    if not fs.exists(layout_path):
        fs.publish_text(
            layout_path, json.dumps((requested or Layout()).checked()._asdict())
        )
    layout = Layout(**json.loads(fs.read_text(layout_path)))
    if requested not in (None, layout):
        raise ValueError(
            f"{directory} is laid out by {layout.period} in {layout.buckets} buckets"
        )
    return layout


class TableIndex:
    """Tracks the data directories of each version of the table at ``path``. Versions start at 1."""

    def __init__(self, fs: Files, path: str):
        self._files = fs
        self._path = path
        self._version = 0

    def _file(self, version: int) -> str:
        return f"{self._path}/index/{version:010d}.json"

    def latest_version(self) -> int:
        """Find the latest version by exponential search, as listing slows with every version."""
        step = 1
        while step:
            if self._files.exists(self._file(self._version + step)):
                self._version += step
                step *= 2
            else:
                step //= 2
        return self._version

    def folders(self, version: int) -> dict[str, str]:
        """Map each partition in ``version`` to its directory, relative to the table root."""
        return (
            json.loads(self._files.read_text(self._file(version)))
            if version > 0
            else {}
        )

    def new_folder(self, version: int) -> str:
        """Return a unique directory, relative to the table root, for one write attempt."""
        return f"data/{version:010d}-{uuid.uuid4().hex}"

    def publish(self, version: int, partition_dirs: Mapping[str, str]) -> None:
        """Commit a version, making it visible to readers. Fails if it already exists."""
        self._files.publish_text(
            self._file(version), json.dumps(partition_dirs, indent=1, sort_keys=True)
        )

    def unused_folders(self, versions_to_keep: int = 2) -> list[str]:
        """List directories of expired versions and failed writes, for a retention job to delete.

        Directories of an in-progress update are never included.
        """
        latest = self.latest_version()
        retained = range(latest, latest - max(versions_to_keep, 1), -1)
        referenced_dirs = {
            path for version in retained for path in self.folders(version).values()
        }
        written_dirs = {
            f"data/{version_dir}/{partition_dir}"
            for version_dir in self._files.names(f"{self._path}/data")
            if int(version_dir.partition("-")[0]) <= latest
            for partition_dir in self._files.names(f"{self._path}/data/{version_dir}")
        }
        return sorted(f"{self._path}/{path}" for path in written_dirs - referenced_dirs)


class VersionedTable:
    """A table at ``path``, partitioned by the ``part`` expression (one partition if omitted)."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: Column | None = None
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._part = lit("all") if part is None else part
        self._has_parts = part is not None
        self._files = Files(spark)
        self.index = TableIndex(self._files, path)

    def updates(self) -> int:
        """Return the number of :meth:`replace` commits, including empty ones."""
        return self.index.latest_version()

    def exists(self) -> bool:
        return self.updates() > 0

    def parts(self) -> list[str]:
        """Return the non-empty partitions."""
        return sorted(self.index.folders(self.index.latest_version()))

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        return parts_of(df, self._part)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default), unaffected by later updates."""
        partition_dirs = self.index.folders(self.index.latest_version())
        selected = sorted(
            partition_dirs if partitions is None else partition_dirs.keys() & partitions
        )
        paths = [f"{self._path}/{partition_dirs[part]}" for part in selected]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        in_order: bool = False,
    ) -> None:
        """Overwrite the given partitions (all by default) with ``df``, dropping extra columns.

        Rows are rebalanced to produce reasonably sized files. Set ``in_order`` to skip the shuffle
        when they are already roughly sorted by partition.
        """
        version = self.index.latest_version()
        df = df.select(*self._schema.names, self._part.alias("part"))
        if self._has_parts and not in_order:
            # Coalesce each small partition into one file and split large ones across tasks.
            df = df.hint("rebalance", "part")
        written_dirs = self._write(df, self.index.new_folder(version + 1))
        unchanged_dirs = {}
        if partitions is not None:
            if unexpected := sorted(set(written_dirs) - set(partitions)):
                raise ValueError(
                    f"Rows fall outside the parts to replace: {', '.join(unexpected)}"
                )
            prev_dirs = self.index.folders(version)
            unchanged_dirs = {
                part: prev_dirs[part] for part in prev_dirs.keys() - set(partitions)
            }
        self.index.publish(version + 1, unchanged_dirs | written_dirs)

    def _write(self, df: DataFrame, version_dir: str) -> dict[str, str]:
        writer = df.write.partitionBy("part").option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        writer.parquet(f"{self._path}/{version_dir}")
        names = self._files.names(f"{self._path}/{version_dir}")
        return {name.removeprefix("part="): f"{version_dir}/{name}" for name in names}

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], keep: Column | str = "true"
    ) -> None:
        """Upsert ``changes_df`` by ``keys``, treating changes that fail ``keep`` as deletes.

        The keys must determine the partition. The operation is idempotent.
        """
        if not (partitions := self.parts_of(changes_df)):
            return
        unchanged_df = null_safe_join(
            self.read(partitions), changes_df.select(*keys), keys, "left_anti"
        )
        self.replace(
            unchanged_df.union(changes_df.filter(keep).select(*self._schema.names)),
            partitions,
        )
