"""Helpers for building small tables and comparing results."""

import datetime
import math
import os
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from platterwatch import schemas

# Each dataset has a fixture named ``NAME_tables``.
DATA_SETS = ("sample", "awkward", "empty")

SENSOR_COLUMNS = (
    "power_on_hours",
    "temperature_c",
    *schemas.ERROR_COUNTERS,
    "read_error_rate",
    "capacity_bytes",
)

_DISK_DAY_FIELDS = [
    ("date", pa.date32()),
    ("serial_number", pa.string()),
    ("model", pa.string()),
    ("failure", pa.int32()),
    ("vault_id", pa.int64()),
]
TABLE_SCHEMAS = {
    "raw_telemetry": pa.schema(
        [(name, pa.string()) for name in (*schemas.CORE_COLUMNS, *SENSOR_COLUMNS)]
    ),
    "csv_lines": pa.schema(
        [("file_id", pa.int64()), ("line_no", pa.int64()), ("line", pa.string())]
    ),
    "disk_days": pa.schema(_DISK_DAY_FIELDS),
    "disk_feed": pa.schema(
        [
            ("report_id", pa.int64()),
            ("received_at", pa.timestamp("us")),
            *_DISK_DAY_FIELDS,
        ]
    ),
    "dashboard_views": pa.schema(
        [
            ("view_id", pa.int64()),
            ("dashboard", pa.string()),
            ("vaults", pa.list_(pa.int64())),
            ("models", pa.list_(pa.string())),
            ("time_from", pa.timestamp("us")),
            ("time_to", pa.timestamp("us")),
        ]
    ),
}


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a test session in a non-UTC time zone, to verify that no result assumes UTC."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .config("spark.driver.memory", "6g")
        # The tests run many small jobs over many small directories.
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xms2g")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample(name: str) -> str:
    """Return the directory of the named sample dataset."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(data_dir) / name)


def day(day_number: int) -> datetime.date:
    """Return day ``day_number`` of April 2023, rolling over into other months if out of range."""
    return datetime.date(2023, 3, 31) + datetime.timedelta(days=day_number)


def make_timestamp(day_number: int, hours: float = 0) -> datetime.datetime:
    """Return the timestamp ``hours`` after the start of :func:`day` ``day_number``."""
    return datetime.datetime.combine(
        day(day_number), datetime.time()
    ) + datetime.timedelta(hours=hours)


# A small synthetic input file with common data quality issues, and its expected clean rows.
SAMPLE_CSV = '''\
date,serial_number,model,failure,vault_id,temperature_c
2023-04-01T00:00:00.000000,S1,A,1,7,30
2023-04-01,S2,"B, 3.5""", 1,007,31,surplus
"date",serial_number,model,failure,vault_id,temperature_c
2023-04-01,S3,"cut off in a quo

# collector restarted
2023-04-02,S4,A,1,-1,30
31/04/2023, s5 ,"",true,8
'''
SAMPLE_CLEAN_ROWS = [
    (day(1), "S1", "A", 1, 7),
    (day(1), "S2", 'B, 3.5"', 1, 7),
    (None, " s5 ", None, None, 8),
]


def make_raw_row(**overrides: str | None) -> tuple:
    """Build a raw telemetry row, defaulting to a healthy disk in vault 1 on April 1."""
    row = {
        "date": "2023-04-01",
        "model": "M",
        "failure": "0",
        "vault_id": "1",
        **overrides,
    }
    return tuple(row.get(name) for name in TABLE_SCHEMAS["raw_telemetry"].names)


def make_report(
    report_id, serial_number, failure=1, date=1, vault=1, model="M", at=None
) -> tuple:
    """Build a disk feed row, defaulting to a failure in vault 1 on April 1."""
    return (
        report_id,
        at or make_timestamp(20, report_id),
        day(date),
        serial_number,
        model,
        failure,
        vault,
    )


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named fleet schema; omitted trailing columns are null."""
    schema = TABLE_SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build the same table as :func:`make_arrow_table`, as a DataFrame."""
    schema = {
        "disk_feed": schemas.FEED_REPORT,
        "dashboard_views": schemas.DASHBOARD_VIEW,
    }.get(name)
    return spark.createDataFrame(make_arrow_table(name, rows), schema)


def write_tables(tables_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all fleet tables to ``tables_dir`` as Parquet; omitted tables are written empty."""
    tables_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _approx_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding."""
    actual = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else actual, key=_row_sort_key
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_approx_equal, actual_row, expected_row))
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def documented_columns(description: str) -> list[str]:
    """Return the column names listed in a query's description."""
    return re.findall(r"\w+", description.partition("Columns:")[2])


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the reference SQL query."""
    actual = result_df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert actual.schema.names == expected.schema.names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"found {actual_field}, expected {expected_field}"
    assert_same_rows(rows_of(actual), rows_of(expected))
