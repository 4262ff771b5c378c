"""Line-level I/O for the CSV files delivered by collectors.

Every file under the input directory is ingested. A file under a ``file_id=N`` directory has the ID
``N``; otherwise its ID is a hash of its path. A very large file may arrive as consecutive pieces in
the directories ``file_id=N/piece=0``, ``file_id=N/piece=1`` and so on.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

BYTE_ORDER_MARK = "\ufeff"
LINES_PER_PIECE = 1_000_000
_LAYOUT = ("file_id", "piece")


def _partition_value_from_path(name: str) -> Column:
    """Extract ``N`` from the innermost ``name=N`` directory in the file path, or null if absent."""
    path = col("_metadata.file_path")
    prefix = f"/{name}="
    digits = substring_index(substring_index(path, prefix, -1), "/", 1)
    return when(path.contains(prefix), digits.try_cast("bigint"))


def file_id() -> Column:
    """Return the input file ID for each row of a file source."""
    return coalesce(
        _partition_value_from_path("file_id"), xxhash64("_metadata.file_path")
    )


def split_sort_key() -> Column:
    """Return a sort key that orders the input splits within a file ID."""
    piece = zeroifnull(_partition_value_from_path("piece")).alias("piece")
    return struct(piece, "_metadata.file_name", "_metadata.file_block_start")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, as ``file_id, split, line`` rows.

    Files are split across tasks by size, so even a single large file is read in parallel.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        file_id().alias("file_id"),
        split_sort_key().alias("split"),
        col("value").alias("line"),
    )


def copy_lines(lines: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with :func:`read_lines` output, partitioned by file, in line order."""
    (
        lines.select("*", "split.piece", monotonically_increasing_id().alias("row"))
        .sortWithinPartitions(*_LAYOUT, "row")
        .select(*_LAYOUT, "line")
        .write.partitionBy(*_LAYOUT)
        .mode("overwrite")
        .text(folder)
    )


def compute_listing_digest(spark: SparkSession, folder: str) -> str:
    """Hash file metadata to detect added, removed or modified files without reading them."""
    listing_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    digest_expr = (
        "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    )
    return listing_df.selectExpr(digest_expr).first()[0]


def restore_files(lines: DataFrame, folder: str) -> None:
    """Restore archived ``file_id, line_no, line`` rows as files in a new directory.

    Writes one file per file ID. To bound the sort size per task, a new piece starts at each line
    number that is a multiple of ``LINES_PER_PIECE``. Readers concatenate the pieces.
    """
    line = col("line")
    is_first_line = (
        row_number().over(Window.partitionBy(*_LAYOUT).orderBy("line_no")) == 1
    )
    # Readers strip one leading BOM per file, so prepend another to preserve a BOM in the data.
    escaped_line = when(
        is_first_line & line.startswith(BYTE_ORDER_MARK),
        concat(lit(BYTE_ORDER_MARK), line),
    )
    (
        lines.withColumn("piece", expr(f"line_no div {LINES_PER_PIECE}"))
        .withColumn("line", escaped_line.otherwise(line))
        .sortWithinPartitions(*_LAYOUT, "line_no")
        .select(*_LAYOUT, "line")
        .write.partitionBy(*_LAYOUT)
        .text(folder)
    )
