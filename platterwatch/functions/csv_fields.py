"""Split a CSV line into fields, following RFC 4180 quoting.

Spark's CSV reader silently repairs malformed quoting. Collectors sometimes truncate lines inside a
quoted model name, so input files are parsed here to distinguish those lines from valid ones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

# Captures the contents of a quoted field, or an unquoted field. Possessive quantifiers keep
# matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_fields(line: Column, limit: int = -1) -> Column:
    """Split a line into unquoted fields; return null if any of its quoting is malformed.

    A positive ``limit`` caps the number of fields, leaving the remainder in the last element.
    """
    # A line never contains a newline, so it is safe to use one as a temporary field delimiter.
    newline_delimited = regexp_replace(concat(lit(","), line), f",{_FIELD}", "\n$1$2")
    unescaped = replace(substr(newline_delimited, lit(2)), lit('""'), lit('"'))
    without_quotes = split(line, ",", limit)
    with_quotes = split(unescaped, "\n", limit)
    return when(~line.contains('"'), without_quotes).when(
        line.rlike(_RECORD), with_quotes
    )


def field_value(fields: Column | str, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of range."""
    return nullif(get(fields, index), lit(""))
