"""Parsing of raw strings into typed reports, with three policies for malformed rows.

*Strict* cleaning drops rows whose vault id is not plain digits, which removes repeated headers and
corrupt records. *Permissive* cleaning keeps every row. *Validation* checks all five core columns
and records the rejection reasons for each invalid row.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, lit, when

from platterwatch.functions.parsing import (
    parse_date,
    parse_flag,
    parse_integer,
    parse_vault_id,
)
from platterwatch.schemas import CORE_COLUMNS


def is_header() -> Column:
    """Return whether a raw row is a header line. Never null."""
    return expr("vault_id <=> 'vault_id'")


def passes_strict() -> Column:
    """Return whether a raw row passes strict cleaning. Never null."""
    return parse_vault_id("vault_id").isNotNull()


def _cast_core_columns(
    raw: DataFrame, vault_id: Column, extra: tuple[Column | str, ...]
) -> DataFrame:
    return raw.select(
        *extra,
        parse_date("date").alias("date"),
        "serial_number",
        "model",
        parse_integer("failure", "int").alias("failure"),
        vault_id.alias("vault_id"),
    )


def clean_permissive(raw: DataFrame, *extra: Column | str) -> DataFrame:
    """Select any ``extra`` columns, then the typed core columns. Unparseable values become null."""
    return _cast_core_columns(raw, parse_integer("vault_id", "bigint"), extra)


def clean_strict(raw: DataFrame, *extra: Column | str) -> DataFrame:
    """Like :func:`clean_permissive`, but keep only rows whose vault id is plain digits."""
    return _cast_core_columns(
        raw.filter(passes_strict()), expr("try_cast(vault_id AS bigint)"), extra
    )


def empty_as_null(raw: DataFrame) -> DataFrame:
    """Select the core columns with empty strings as null, as when reading a source CSV file."""
    return raw.selectExpr(*(f"nullif({name}, '') AS {name}" for name in CORE_COLUMNS))


def _validation_checks() -> dict[str, Column]:
    """Map each rejection reason to the condition that triggers it. Conditions are never null."""
    return {
        "bad_date": parse_date("date").isNull(),
        "no_serial": expr("coalesce(trim(serial_number), '') = ''"),
        "no_model": expr("coalesce(trim(model), '') = ''"),
        "bad_failure": parse_flag("failure").isNull(),
        "bad_vault": ~passes_strict(),
    }


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into typed valid rows and untyped rejected rows with their ``reasons``.

    Rejected rows also have ``unparsed``: the original line, if it came from a file and could not be
    split into fields.
    """
    checks = _validation_checks()
    is_invalid = reduce(operator.or_, checks.values())
    valid = raw.filter(~is_invalid).selectExpr(
        "try_cast(left(date, 10) AS date) AS date",
        "serial_number",
        "model",
        "try_cast(failure AS int) AS failure",
        "try_cast(vault_id AS bigint) AS vault_id",
    )
    errors = array_compact(
        array(*(when(check, reason) for reason, check in checks.items()))
    )
    reasons = when(is_header(), lit(["header"])).otherwise(errors)
    unparsed = (
        col("unparsed") if "unparsed" in raw.columns else lit(None).cast("string")
    )
    rejected = raw.filter(is_invalid).withColumns(
        {"reasons": reasons, "unparsed": unparsed}
    )
    return valid, rejected.select(*CORE_COLUMNS, "reasons", "unparsed")
