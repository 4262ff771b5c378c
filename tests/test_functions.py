"""Test string parsing, CSV line splitting and day sets. Malformed inputs are synthetic."""

import csv
import datetime
import itertools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, explode, sequence

from platterwatch.functions import day_sets, parsing
from platterwatch.functions.csv_fields import split_fields
from platterwatch.functions.parts import UNDATED, Layout
from tests.support import day, rows_of


def apply_to_values(spark, column_fn, values, data_type="string"):
    """Apply a column function and return a dict mapping each distinct input to its result."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return dict(rows_of(df.select("value", column_fn(F.col("value")))))


def test_parse_date_uses_first_ten_characters(spark):
    expected = {
        "2023-04-01": day(1),
        "2023-04-01T23:30:00-05:00": day(1),
        "2024-02-29 and more": datetime.date(2024, 2, 29),
        **dict.fromkeys(["2023-02-29", "2023-4-1", "2023", "01/04/2023", "0000-01-01"]),
        **dict.fromkeys([" 2023-04-01", "date", "", None]),
    }
    assert apply_to_values(spark, parsing.parse_date, list(expected)) == expected


def test_parse_integer_accepts_sign_and_surrounding_spaces(spark):
    expected = {
        **{"007": 7, " 12 ": 12, "-5": -5, "+5": 5, "2147483647": 2**31 - 1},
        **dict.fromkeys(["2147483648", "1.0", "true", "\t1", "1\n", "+ 1", "", None]),
    }
    actual = apply_to_values(
        spark, lambda col: parsing.parse_integer(col, "int"), list(expected)
    )
    assert actual == expected


def test_parse_vault_id_accepts_only_ascii_digits(spark):
    expected = {
        **{"007": 7, "0" * 30 + "1": 1, str(2**63 - 1): 2**63 - 1},
        **dict.fromkeys(
            [str(2**63), " 12", "-5", "+5", "1.0", "１２", "1\n", "vault_id", "", None]
        ),
    }
    assert apply_to_values(spark, parsing.parse_vault_id, list(expected)) == expected


def test_parse_reading_accepts_at_most_nine_digits(spark):
    expected = {
        "0": 0,
        "9" * 9: 10**9 - 1,
        **dict.fromkeys(["0" * 10, "-1", "n/a", "3.5", None]),
    }
    assert apply_to_values(spark, parsing.parse_reading, list(expected)) == expected


def reference_parse_csv_line(line):
    """Return a CSV line's fields, or None if no valid quoting of them reproduces the line."""
    values = next(csv.reader([line])) or [""]
    quoting_variants = [
        [
            '"' + value.replace('"', '""') + '"',
            *([] if set(value) & set('",') else [value]),
        ]
        for value in values
    ]
    if line not in map(",".join, itertools.product(*quoting_variants)):
        return None
    return values


def test_split_fields_matches_reference_parser_on_short_lines(spark):
    lines = [
        "".join(chars)
        for size in range(8)
        for chars in itertools.product('a ",', repeat=size)
    ]
    expected = {line: reference_parse_csv_line(line) for line in lines}
    assert apply_to_values(spark, split_fields, lines) == expected
    first_two = apply_to_values(
        spark, lambda line: F.slice(split_fields(line, limit=3), 1, 2), lines
    )
    assert first_two == {
        line: fields and fields[:2] for line, fields in expected.items()
    }


def test_split_fields_handles_very_long_lines(spark):
    expected = {
        '"' + 'x""' * 100_000 + '",b': 2,
        '"a",' * 100_000: 100_001,
        '"' + "x" * 10**6: None,
    }
    assert (
        apply_to_values(
            spark, lambda line: array_size(split_fields(line)), list(expected)
        )
        == expected
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.sets(st.integers(-130, 130), min_size=20))
def test_day_set_round_trips_dates_and_ranges(spark, random_offsets):
    offsets = random_offsets | set(range(180, 240))
    dates = sorted(
        datetime.date(1970, 1, 1) + datetime.timedelta(days=n) for n in offsets
    )
    day_sets_df = (
        spark.createDataFrame(pa.table({"day": dates * 2}))
        .groupBy(day_sets.block_start_date("day").alias("block"))
        .agg(day_sets.collect_days("day").alias("days"))
    )

    assert sorted(
        rows_of(day_sets.explode_days(day_sets_df, "days").select("date"))
    ) == list(zip(dates))
    ranges_df = day_sets.explode_day_ranges(day_sets_df, "days")
    covered_dates_df = ranges_df.select(explode(sequence("first_day", "last_day")))
    assert sorted(rows_of(covered_dates_df)) == list(zip(dates))
    bounds_df = day_sets_df.agg(
        F.min(day_sets.first_day("days")), F.max(day_sets.last_day("days"))
    )
    assert rows_of(bounds_df) == [(dates[0], dates[-1])]


@pytest.mark.parametrize(
    ("period", "name"),
    [("day", "2023-04-16"), ("week", "2023-04-10"), ("month", "2023-04-01")],
)
def test_partition_name_is_period_start_date(spark, period, name):
    partition_col = Layout(period).part("value")
    actual = apply_to_values(spark, lambda _: partition_col, [day(16), None], "date32")
    assert actual == {day(16): name, None: UNDATED}
