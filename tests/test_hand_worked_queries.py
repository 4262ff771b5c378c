"""Test queries against hand-computed results covering ties, nulls and boundary values."""

import datetime
import math
import uuid

import pytest

from platterwatch.queries.catalog import QUERIES
from tests.support import (
    SAMPLE_CSV,
    assert_same_rows,
    day,
    make_timestamp,
    make_raw_row,
    rows_of,
    write_tables,
)

APRIL_START = datetime.date(2023, 4, 1)


def make_disk_day(day_number, disk="S", model="M", failure=0, vault=1):
    return (
        None if day_number is None else day(day_number),
        disk,
        model,
        failure,
        vault,
    )


def failed(day_number, disk="S", model="M", vault=1):
    return make_disk_day(day_number, disk, model, 1, vault)


def make_failure_rows(*vaults, model="M"):
    return [make_raw_row(failure="1", vault_id=vault, model=model) for vault in vaults]


def make_archive_rows(file_id, lines, first=1):
    return [(file_id, *numbered_line) for numbered_line in enumerate(lines, first)]


def afr_bounds(failures, days):
    return [
        36500 * (math.sqrt(failures + 0.9604) + c) ** 2 / days for c in (-0.98, 0.98)
    ]


# Maps each query name to its input tables and full expected output.
CASES = {
    "infer_column_types": (
        {
            "raw_telemetry": [
                (
                    "2023-04-01T00",
                    "7",
                    "",
                    "+1",
                    "2147483648",
                    "1.5",
                    "2023-02-30",
                    "9" * 20,
                ),
                ("2024-02-29", " 7", None, "-2147483648", "1", "2", "2023-02-28"),
                ("date", "serial_number", "model", "failure", "vault_id"),
            ]
        },
        [
            ("date", 0, 0, 0, 2, 0, "date"),
            ("serial_number", 0, 1, 0, 0, 1, "string"),
            ("model", 2, 0, 0, 0, 0, "string"),
            ("failure", 0, 2, 0, 0, 0, "int"),
            ("vault_id", 0, 2, 0, 0, 0, "bigint"),
            ("power_on_hours", 0, 1, 1, 0, 0, "double"),
            ("temperature_c", 0, 0, 0, 1, 1, "string"),
            ("reallocated_sectors", 1, 0, 1, 0, 0, "double"),
            ("pending_sectors", 2, 0, 0, 0, 0, "string"),
            ("uncorrectable_errors", 2, 0, 0, 0, 0, "string"),
            ("read_error_rate", 2, 0, 0, 0, 0, "string"),
            ("capacity_bytes", 2, 0, 0, 0, 0, "string"),
        ],
    ),
    "audit_csv_files": (
        {
            "csv_lines": make_archive_rows(5, SAMPLE_CSV.splitlines())
            + make_archive_rows(6, reversed(SAMPLE_CSV.splitlines()))
            + make_archive_rows(7, SAMPLE_CSV.splitlines(), first=40)
            + make_archive_rows(8, [""])
        },
        [
            (5, 9, 2, 3, 4, day(1), day(1), None),
            (6, 9, 2, 3, 4, day(1), day(1), None),
            (7, 9, 2, 3, 4, day(1), day(1), 5),
            (8, 1, 0, 0, 1, None, None, None),
        ],
    ),
    "diff_vault_day_results": (
        {
            "raw_telemetry": make_failure_rows(
                "1", "01", "2", "2", " 2", *"3333", "+3", "x", None
            )
        },
        [
            (day(1), 2, 2, 3, "different"),
            (day(1), 3, 4, None, "left_only"),
            (day(1), None, None, 2, "right_only"),
        ],
    ),
    "diff_model_rankings": (
        {
            "raw_telemetry": make_failure_rows(*"11")
            + make_failure_rows("1", model="B")
            + make_failure_rows("x", model=None)
        },
        [
            (1, "M", 2, "M", 2, True),
            (2, "B", 1, None, 1, False),
            (3, None, None, "B", 1, False),
        ],
    ),
    "diff_vault_model_sets": (
        {
            "raw_telemetry": [
                *make_failure_rows(*"12x"),
                *make_failure_rows("+2", model="B"),
                make_raw_row(vault_id="3"),
            ]
        },
        [
            (2, "different", 1, 2, ["B"]),
            (3, "right_only", None, 0, []),
            (None, "right_only", None, 1, []),
        ],
    ),
    "dashboard_model_menus": (
        {
            "disk_days": [
                failed(1, model="A, B"),
                failed(1, model="A"),
                make_disk_day(1, model=None, vault=2),
            ]
        },
        [("query_2_1", model) for model in ("A, B", "A", None)]
        + [("query_2_2", token) for token in ("A", " B", "")],
    ),
    "dashboard_live_model_ranking": (
        {
            "disk_days": [
                failed(1, model="B"),
                failed(2, model=None),
                failed(None, model="B", vault=None),
            ],
            "dashboard_views": [
                (1, "query_1"),
                (
                    2,
                    "query_1",
                    [1, 1, None],
                    None,
                    make_timestamp(1),
                    make_timestamp(2),
                ),
                (3, "query_2_1", None, ["B", "b"], make_timestamp(1, 0.5)),
                (4, "query_2_2", []),
            ],
        },
        [(1, 1, "B", 2), (1, 2, None, 1), (2, 1, None, 1), (2, 2, "B", 1)],
    ),
    "burst_day_disks": (
        {
            "disk_days": [
                *[failed(1, "a")] * 2,
                make_disk_day(1, "b"),
                make_disk_day(1, None),
                *[failed(2)] * 5,
                failed(3),
            ]
            + [failed(None, disk, vault=None) for disk in ("a", None)]
        },
        [
            (day(1), 1, "a", "M", 2, 2, 2),
            (None, None, "a", "M", 2, 1, 1),
            (None, None, None, "M", 2, 1, 1),
        ],
    ),
    "top_models_per_vault": (
        {
            "disk_days": [
                failed(1, model=model) for model in ("z", "z", "a", "B", None)
            ]
            + [failed(1, vault=None), make_disk_day(1, vault=2)]
        },
        [(1, 1, "z", 2, 0.4), (1, 2, None, 1, 0.2), (1, 3, "B", 1, 0.2)],
    ),
    "weekly_model_ranking": (
        {
            "disk_days": [failed(9, model=model) for model in "ABCDEFGHIJK"]
            + [
                failed(10, model="K"),
                failed(16, model=None),
                failed(24, model="K"),
                failed(None),
            ]
        },
        [
            (day(3), rank, model, 1, None, None)
            for rank, model in enumerate("ABCDEFGHIJ", 1)
        ]
        + [
            (day(10), 1, None, 1, None, None),
            (day(10), 2, "K", 1, 11, 1),
            (day(24), 1, "K", 1, None, None),
        ],
    ),
    "failure_cube": (
        {
            "disk_days": [
                failed(1),
                failed(30),
                make_disk_day(30, failure=None, vault=None),
            ]
        },
        [
            (bool(month), by_vault, bool(model), month, vault, model, *totals)
            for month in (APRIL_START, None)
            for model in ("M", None)
            for by_vault, vault, *totals in (
                (False, None, 3, 1, 2),
                (True, 1, 2, 1, 2),
                (True, None, 1, 1, None),
            )
        ],
    ),
    "model_cofailure_pairs": (
        {
            "disk_days": [
                failed(day_number, model=model)
                for day_number, models in (
                    (1, "aBB"),
                    (2, "aB"),
                    (3, ["a", None]),
                    (4, "C"),
                    (None, "aC"),
                )
                for model in models
            ]
        },
        [("B", "a", 2, 2, 3, 4 / 3)],
    ),
    "approx_failure_hot_spots": (
        {
            "disk_days": [
                *[failed(1)] * 1496,
                *[failed(1, vault=2)] * 3,
                failed(1, vault=3),
                failed(1, model=None),
            ]
        },
        [(1, "M", 1496, 1500), (2, "M", 3, 1500)],
    ),
    "dedupe_disk_days": (
        {
            "disk_days": [
                make_disk_day(1),
                failed(1, vault=None),
                *[failed(1, model="Z", vault=5)] * 2,
            ]
            + [
                failed(1, model=None, vault=5),
                make_disk_day(1, "s", failure=None),
                make_disk_day(None),
                make_disk_day(1, None),
            ]
        },
        [(day(1), "S", "Z", 1, 5, 5, 4), (day(1), "s", "M", None, 1, 1, 1)],
    ),
    "disk_lifetimes": (
        {
            "disk_days": [
                make_disk_day(1, "a", "b"),
                failed(2, "a", "B"),
                failed(1, "b"),
                *[failed(20, "b")] * 2,
            ]
            + [
                make_disk_day(13, "c", None),
                make_disk_day(12, "d"),
                make_disk_day(None, "e"),
            ]
        },
        [
            ("a", "B", 2, day(1), day(2), 2, day(2), "failed"),
            ("b", "M", 1, day(1), day(20), 2, day(1), "reported_after_failure"),
            ("c", None, 0, day(13), day(13), 1, None, "active"),
            ("d", "M", 1, day(12), day(12), 1, None, "retired"),
        ],
    ),
    "daily_fleet_summary": (
        {
            "disk_days": [
                *[failed(1, "a")] * 2,
                failed(2, "a"),
                make_disk_day(1, "b"),
                make_disk_day(2, "b"),
                make_disk_day(5, "c"),
                failed(5, None),
            ]
        },
        [(day(1), 2, 2, 1, 0, 1), (day(2), 2, 0, 0, 1, 1), (day(5), 1, 1, 0, 0, 1)],
    ),
    "replacement_waits": (
        {
            "disk_days": [
                failed(2, "a"),
                failed(3, "a"),
                make_disk_day(2, "same day"),
                make_disk_day(1, "moved", vault=2),
            ]
            + [make_disk_day(5, "moved"), failed(5, "new")]
        },
        [(1, "a", day(2), "moved", 3), (1, "new", day(5), None, None)],
    ),
    "vault_reporting_outages": (
        {
            "disk_days": [make_disk_day(1, disk) for disk in "abcd"]
            + [
                make_disk_day(day_number, disk)
                for day_number in range(2, 7)
                for disk in "ab"
            ]
            + [
                make_disk_day(8, "a"),
                make_disk_day(8, "a"),
                make_disk_day(8, None),
                make_disk_day(9, "a"),
            ]
        },
        [(1, day(7), 0, 4), (1, day(8), 1, 4)],
    ),
    "vault_rolling_failures": (
        {
            "disk_days": [
                failed(1),
                failed(1),
                make_disk_day(7, failure=None),
                failed(8),
                failed(None),
                failed(8, vault=None),
            ]
        },
        [(1, day(1), 2, 2, 2, 2), (1, day(7), 0, 2, 3, 2), (1, day(8), 1, 1, 2, 3)],
    ),
    "vault_failure_streaks": (
        {
            "disk_days": [
                failed(30, "a", "b"),
                *[failed(31, "a", "B")] * 2,
                make_disk_day(32),
                failed(33, None, None),
            ]
        },
        [
            (1, day(30), day(31), 2, 3, 1, ["B", "b"]),
            (1, day(33), day(33), 1, 1, 0, []),
        ],
    ),
    "vault_excess_failures": (
        {
            "disk_days": [
                failed(1, model=None),
                *[make_disk_day(1, model=None, failure=None, vault=2)] * 3,
            ]
            + [make_disk_day(1, vault=3), failed(1, vault=None)]
        },
        [(1, 1, 1, 0.25, 4.0), (2, 3, 0, 0.75, 0.0), (3, 1, 0, 0.0, None)],
    ),
    "stream_vault_temperatures": (
        {
            "raw_telemetry": [
                make_raw_row(temperature_c=text)
                for text in ("0", "100", "101", "-1", " 5", None)
            ]
            + [
                make_raw_row(vault_id=vault, temperature_c="33")
                for vault in ("2", "02", "2", "+2")
            ]
        },
        [(day(1), 1, 2, 0, 100, 50.0, 50.0), (day(1), 2, 3, 33, 33, 33.0, 0.0)],
    ),
    "model_failure_rates": (
        {
            "disk_days": [
                make_disk_day(1, "a"),
                *[failed(1, "a")] * 2,
                make_disk_day(2, "a"),
                make_disk_day(2, "a", None),
                failed(None),
            ]
        },
        [
            ("M", 1, 2, 1, 18250.0, *afr_bounds(1, 2)),
            (None, 1, 1, 0, 0.0, 0.0, afr_bounds(0, 1)[1]),
        ],
    ),
    "model_survival_curves": (
        {
            "disk_days": [make_disk_day(1, disk) for disk in "abcd"]
            + [
                failed(2, "a"),
                make_disk_day(9, "a"),
                make_disk_day(2, "b"),
                failed(3, "c"),
                failed(5, "d", "N"),
                failed(1, "e", None),
            ]
        },
        [("M", 2, 4, 1, 1, 0.75), ("M", 3, 2, 1, 0, 0.375), ("M", 5, 1, 1, 0, 0.0)],
    ),
    "failure_rate_by_age": (
        {
            "raw_telemetry": [
                make_raw_row(power_on_hours=hours, failure=failure, model=None)
                for hours, failure in (
                    ("0", "0"),
                    ("8759", " 1"),
                    ("8760", "0"),
                    ("8760", "1.0"),
                    ("-1", "1"),
                )
            ]
        },
        [(None, 0, 2, 1, 18250.0), (None, 1, 1, 0, 0.0)],
    ),
    "power_on_hours_quartiles": (
        {
            "raw_telemetry": [
                make_raw_row(serial_number=disk, power_on_hours=hours)
                for disk, hours in zip(
                    "aabcdefg", ("5", "10", "20", "20", "40", "50", "7", "n/a")
                )
            ]
            + [make_raw_row(serial_number=disk, failure="1") for disk in "fg"]
        },
        [(False, 5, 10, 20, 20, 40, 50), (True, 1, 7, 7, 7, 7, 7)],
    ),
    "warning_signs_before_failure": (
        {
            "raw_telemetry": [
                make_raw_row(
                    serial_number="a",
                    date=str(day(day_number)),
                    pending_sectors=sectors,
                )
                for day_number, sectors in (
                    (1, "3"),
                    (2, "3"),
                    (2, "0"),
                    (3, "0"),
                    (4, "9"),
                    (9, "9"),
                )
            ]
            + [make_raw_row(serial_number="a", date=str(day(8)), failure="1")]
        },
        [
            ("pending_sectors", 3, 2, 2, 1, 0.5, 0.5),
            ("reallocated_sectors", 0, 0, 0, 0, None, None),
            ("uncorrectable_errors", 0, 0, 0, 0, None, None),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(request, side_by_side, spark, tmp_path, name):
    def check_query(name):
        tables, expected = CASES[name]
        data_dir = write_tables(tmp_path / uuid.uuid4().hex, **tables)
        assert_same_rows(rows_of(QUERIES[name].run(spark, data_dir)), expected)

    side_by_side(request, check_query)
