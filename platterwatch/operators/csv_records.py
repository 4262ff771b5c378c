"""Parse the lines of delivered CSV files into records and audit how each line was handled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nullifzero,
    row_number,
    substring,
    when,
    xxhash64,
)

from platterwatch.functions.csv_fields import field_value, split_fields
from platterwatch.functions.parsing import (
    with_pushdown_barrier,
    parse_date,
    parse_reading,
)
from platterwatch.operators.cleaning import clean_strict, is_header, passes_strict
from platterwatch.operators.joins import lookup_join, salted_join
from platterwatch.operators.ordering import with_running_total
from platterwatch.schemas import CORE_COLUMNS
from platterwatch.scratch import materialize

_LINES_PER_BLOCK = 1 << 16
_DIGEST_WORDS = 4
_HEX_DIGITS_PER_WORD = 15


def parse_lines(lines: DataFrame, all_fields: bool = False) -> DataFrame:
    """Add ``fields`` and the five core columns as strings; all are null if quoting is malformed.

    The many sensor fields after the core columns are split only if ``all_fields`` is set.
    """
    limit = -1 if all_fields else len(CORE_COLUMNS) + 1
    tokenized = lines.withColumn(
        "fields", with_pushdown_barrier(split_fields(col("line"), limit))
    )
    return tokenized.withColumns(
        {
            name: field_value("fields", position)
            for position, name in enumerate(CORE_COLUMNS)
        }
    )


def _find_embedded_headers(lines: DataFrame) -> DataFrame:
    """Return the ``line`` of every header that is not the first line of its file."""
    # Null out lines that cannot be headers, so they skip parsing and are grouped together.
    candidates = lines.withColumns(
        {
            "row": monotonically_increasing_id(),
            "line": when(col("line").contains("vault_id"), col("line")),
        }
    )
    is_first_line = (
        row_number().over(Window.partitionBy("file_id").orderBy("split", "row")) == 1
    )
    return (
        parse_lines(candidates)
        .groupBy("file_id", "split", when(is_header(), col("line")).alias("line"))
        .agg(F.min("row").alias("row"), count("*").alias("times"))
        .withColumn("times", col("times") - is_first_line.cast("int"))
        .filter("line IS NOT NULL")
        .selectExpr("explode(array_repeat(line, int(times))) AS line")
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each line from ``csv_files.read_lines`` into a record, skipping first-line headers.

    Blank lines yield a row of nulls. So do lines with malformed quoting, whose text is preserved
    in ``unparsed``.
    """
    records = parse_lines(lines.select("line")).filter(~is_header())
    return records.union(
        parse_lines(materialize(_find_embedded_headers(lines)))
    ).selectExpr(*CORE_COLUMNS, "if(fields IS NULL, line, null) AS unparsed")


def _header_positions(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``NAME_at`` per file: each name's first index in the file's first line, or null."""
    # Only lines containing a name are relevant. Nulling out the rest leaves a few groups per file.
    contains_name = array_contains(
        array(*(col("line").contains(n) for n in names)), True
    )
    first_lines = (
        lines.withColumn("row", monotonically_increasing_id())
        .groupBy("file_id", "split", when(contains_name, col("line")).alias("line"))
        .agg(F.min("row").alias("row"))
        .groupBy("file_id")
        .agg(expr("min_by(line, struct(split, row)) AS line"))
    )
    return first_lines.withColumn("header", split_fields(col("line"))).select(
        "file_id",
        *(
            (nullifzero(array_position("header", name)) - 1)
            .cast("int")
            .alias(f"{name}_at")
            for name in names
        ),
    )


def read_sensors_by_header(lines: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Return cleaned reports with the given sensor columns, resolved from each file's header.

    ``lines`` must come directly from ``csv_files.read_lines``, which preserves file order. Sensors
    missing from a file are null.
    """
    with_positions = lookup_join(
        lines.drop("split"), _header_positions(lines, sensors), ["file_id"]
    )
    readings = (
        parse_reading(field_value("fields", col(f"{name}_at"))).alias(name)
        for name in sensors
    )
    reports = clean_strict(
        parse_lines(with_positions, all_fields=True), "file_id", *readings
    )
    return reports.select("file_id", *CORE_COLUMNS, *sensors)


def _content_digests(lines: DataFrame) -> DataFrame:
    """Compute a 240-bit ``digest`` of each file's ordered lines, ignoring absolute line numbers."""
    block = expr(f"line_no div {_LINES_PER_BLOCK}")
    renumbered = with_running_total(
        lines, "place", lit(1), ["file_id"], block, "line_no"
    )
    words = (
        conv(
            substring("hash", 1 + i * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD),
            16,
            10,
        )
        for i in range(_DIGEST_WORDS)
    )
    return (
        renumbered.selectExpr("file_id", "sha2(concat(place, ':', line), 256) AS hash")
        .groupBy("file_id")
        .agg(
            concat_ws("-", *(bit_xor(word.cast("bigint")) for word in words)).alias(
                "digest"
            )
        )
    )


def _find_duplicate_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``file_id, copy_of`` for each file that duplicates one with a lower id.

    Ordering lines requires a shuffle, so digests are computed only for files that share their
    ``checksum`` with another file.
    """
    shared_checksums = (
        files.groupBy("checksum").count().filter("count > 1").select("checksum")
    )
    candidates = salted_join(
        files.select("file_id", "checksum"), shared_checksums, ["checksum"]
    )
    candidate_lines = lookup_join(lines, candidates.select("file_id"), ["file_id"])
    digests = materialize(_content_digests(candidate_lines))
    originals = digests.groupBy("digest").agg(F.min("file_id").alias("copy_of"))
    return (
        salted_join(digests, originals, ["digest"])
        .filter("copy_of < file_id")
        .drop("digest")
    )


def find_redelivered_files(lines: DataFrame) -> DataFrame:
    """Return ``file_id, copy_of`` for each line-for-line duplicate of a file with a lower id."""
    checksum = expr("xxhash64(count(*), bit_xor(xxhash64(line))) AS checksum")
    return _find_duplicate_files(
        lines, materialize(lines.groupBy("file_id").agg(checksum))
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Summarize each file: header, kept and dropped line counts, date range and ``copy_of``."""
    classified_lines = parse_lines(lines).select(
        "file_id",
        is_header().alias("header"),
        passes_strict().alias("kept"),
        parse_date("date").alias("date"),
        xxhash64("line").alias("hash"),
    )
    file_stats = materialize(
        classified_lines.groupBy("file_id").agg(
            expr("count(*) AS n_lines"),
            expr("count_if(header) AS n_headers"),
            expr("count_if(kept) AS n_kept"),
            expr("count_if(NOT header AND NOT kept) AS n_dropped"),
            expr("min(if(kept, date, null)) AS first_date"),
            expr("max(if(kept, date, null)) AS last_date"),
            expr("xxhash64(count(*), bit_xor(hash)) AS checksum"),
        )
    )
    return file_stats.drop("checksum").join(
        _find_duplicate_files(lines, file_stats), "file_id", "left"
    )
