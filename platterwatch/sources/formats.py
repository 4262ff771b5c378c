"""Read and write tables, inferring the file format from the path's extension."""

import re
from pathlib import PurePosixPath
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count_if

from platterwatch.sources.files import Files

FORMATS = ("parquet", "csv", "avro", "json")

# Spark 4.1 ships the Avro format itself, but only the spark-avro package registers its short name.
_AVRO_SOURCES = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")

# RFC 4180 quoting, with whitespace preserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so cap the number of records per file.
_CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "lineSep": "\n", "maxRecordsPerFile": "2000000"}
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    # Two Unicode noncharacters. With a null sentinel that never occurs in the data, an empty field
    # still reads as null while "" remains an empty string.
    "nullValue": "\uffff\ufffe",
}
# Marker file written to a CSV directory when any value contains a line break.
_MULTILINE_MARKER = "_MULTILINE"
_CRLF_HEADER = re.compile(rb"[^\x00-\x1f]+\r\n")
_MAX_HEADER_BYTES = 1 << 16


def infer_format(path: str) -> str:
    """Infer the file format from the extension of ``path``."""
    extension = PurePosixPath(path).suffix.removeprefix(".")
    if extension not in FORMATS:
        raise ValueError(
            f"Unknown format of {path!r}; expected one of {', '.join(FORMATS)}"
        )
    return extension


def _find_data_source(spark: SparkSession, file_format: str) -> str | None:
    if file_format != "avro":
        return file_format
    for source in _AVRO_SOURCES:
        try:
            spark.read.format(source).schema("probe int").load([])
        except (AnalysisException, Py4JJavaError):
            continue
        return source
    return None


def _require_data_source(spark: SparkSession, file_format: str) -> str:
    source = _find_data_source(spark, file_format)
    if source is None:
        raise ValueError(f"This Spark installation has no {file_format} support")
    return source


def is_available(spark: SparkSession, file_format: str) -> bool:
    """Return whether this Spark installation can read and write the format."""
    return _find_data_source(spark, file_format) is not None


def store(
    rows: DataFrame, path: str, mode: str = "error", file_format: str | None = None
) -> None:
    """Write ``rows`` to a directory so that all values round-trip through :func:`load`.

    ``mode`` is Spark's save mode. By default, the write fails if the path already exists.
    """
    file_format = file_format or infer_format(path)
    if file_format != "csv":
        rows.write.save(
            path, _require_data_source(rows.sparkSession, file_format), mode
        )
        return
    metrics = Observation()
    text = concat_ws(
        "", *(rows[name] for name, dtype in rows.dtypes if dtype == "string")
    )
    multiline_count = count_if(text.contains("\n") | text.contains("\r"))
    rows.observe(metrics, multiline_count.alias("broken")).write.save(
        path, "csv", mode, **_CSV_WRITE_OPTIONS
    )
    if metrics.get["broken"]:
        Files(rows.sparkSession).write_text(f"{path}/{_MULTILINE_MARKER}", "")


def is_multiline_csv(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`store` marked this CSV directory as containing multiline values."""
    return Files(spark).exists(f"{path}/{_MULTILINE_MARKER}")


def _has_crlf_files(df: DataFrame) -> bool:
    fs = Files(df.sparkSession)
    headers = (
        fs.read_start(unquote(path), _MAX_HEADER_BYTES) for path in df.inputFiles()
    )
    return all(map(_CRLF_HEADER.match, headers))


def load(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    file_format: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a stored table. Without a schema, CSV and JSON need an extra pass to infer one.

    CSV lines may end in LF or CRLF. Large files are split across tasks unless values contain line
    breaks. :func:`store` marks such output; for external files, pass ``multiline=True``.
    """
    file_format = file_format or infer_format(path)
    if file_format != "csv":
        return spark.read.load(path, _require_data_source(spark, file_format), schema)
    multiline = multiline or is_multiline_csv(spark, path)
    options = {
        **_CSV_READ_OPTIONS,
        "inferSchema": schema is None,
        "multiLine": multiline,
    }
    # Without an explicit line separator, Spark normalizes CRLF inside values to LF.
    if multiline and _has_crlf_files(spark.read.text(path)):
        options["lineSep"] = "\r\n"
    return spark.read.load(path, "csv", schema, **options)
