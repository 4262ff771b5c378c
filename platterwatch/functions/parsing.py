r"""Parse raw telemetry strings into typed values. Invalid input yields null instead of raising.

Spark's casts are too lenient (they accept ``2023`` as a date and trim tabs), so input is validated
with a regex first. Patterns end in ``\z`` because ``$`` would also accept a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, trim, when

DATE_PREFIX = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
PADDED_INTEGER = r"\A *[+-]?[0-9]+ *\z"
DIGITS = r"\A[0-9]+\z"
READING = r"\A[0-9]{1,9}\z"
BYTE_COUNT = r"\A[0-9]{1,15}\z"


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def _cast_matching(text: Column | str, pattern: str, data_type: str) -> Column:
    text = _to_column(text)
    # Fast path: nearly all failure flags and error counters are a plain 0, so skip the regex.
    zero = lit(0).cast(data_type)
    return when(text == "0", zero).when(text.rlike(pattern), text.try_cast(data_type))


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` for a ``select`` so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expressions, which parses
    the same text several times. A generator blocks this predicate pushdown.
    """
    return explode(array(column))


def parse_date(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any trailing time or time zone."""
    text = _to_column(text)
    return when(text.rlike(DATE_PREFIX), text.substr(1, 10).try_cast("date"))


def parse_integer(text: Column | str, data_type: str) -> Column:
    """Parse ASCII digits with optional sign and space padding; null if ``data_type`` overflows."""
    return _cast_matching(text, PADDED_INTEGER, data_type)


def parse_vault_id(text: Column | str) -> Column:
    """Parse a vault ID of ASCII digits only. Headers and malformed values yield null."""
    return _cast_matching(text, DIGITS, "bigint")


def parse_reading(text: Column | str) -> Column:
    """Parse a sensor reading of 1-9 ASCII digits. Values such as ``n/a`` and ``-1`` yield null."""
    return _cast_matching(text, READING, "bigint")


def parse_bytes(text: Column | str) -> Column:
    """Parse a disk capacity in bytes (1-15 ASCII digits). Values such as ``-1`` yield null."""
    return _cast_matching(text, BYTE_COUNT, "bigint")


def parse_flag(text: Column | str) -> Column:
    """Parse ``1`` as true and ``0`` as false, ignoring space padding. Other values yield null."""
    flag = trim(text)
    return when(flag == "0", False).when(flag == "1", True)
