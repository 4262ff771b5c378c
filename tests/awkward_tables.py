"""Generators for small edge-case tables that are far dirtier than real telemetry.

All data, including the corrupted text, is synthetic. Values are sampled from short lists so that
duplicates, ties and conflicts are common.
"""

import datetime
import random
from pathlib import Path

from tests.support import SENSOR_COLUMNS, day, make_timestamp, write_tables

BOM = "\ufeff"
MODELS = [
    *(f"M{number}" for number in range(9)),
    *(
        "m1",
        " M1 ",
        "M\u00a01",
        "A,B",
        '3.5"',
        "back\\slash",
        "two\nlines",
        "#hash",
        "",
        "  ",
    ),
    # The second sorts after the first by code point, but before it in UTF-16.
    *("Ｍ1", "\U0001f4be"),
    "long " * 500,
    None,
]
SERIALS = [
    *(f"S{number}" for number in range(70)),
    "s1",
    " S1",
    "",
    "serial_number",
    None,
]
VAULTS = [*range(1, 14), 1, 1, 1, 1, 0, -5, 2**63 - 1, -(2**63), None]
FAILURES = [*[0] * 12, 1, 1, 1, 1, 2, -1, None]
EXTREME_FAILURES = [2**31 - 1, -(2**31)]

BAD_DATES = [
    "",
    None,
    "2023-02-30",
    "0000-01-01",
    "2023-8-1",
    "01/08/2023",
    " 2023-08-01",
    "2023",
]
DATE_SUFFIXES = ["", "T00:00:00.000000", "T23:30:00-05:00", "junk"]
BAD_FAILURES = [
    "",
    None,
    " 1 ",
    "+1",
    "-1",
    "2",
    "01",
    "1.0",
    "true",
    "\t1",
    "1\n",
    "9" * 10,
]
BAD_VAULTS = [
    "",
    None,
    "007",
    " 3 ",
    "+4",
    "-5",
    "2.0",
    "none",
    "9" * 19,
    "１",
    "1\n",
    "+ 1",
]
BAD_READINGS = [
    "",
    None,
    "n/a",
    "-1",
    "1.5",
    " 7",
    "7\n",
    "255",
    "9" * 9,
    "1" + "0" * 9,
    "007",
]
HEADER = ("date", "serial_number", "model", "failure", "vault_id", *SENSOR_COLUMNS)


def _maybe_edge_case(
    dice: random.Random, edge_cases: list, default: object, probability: float = 0.15
) -> object:
    return dice.choice(edge_cases) if dice.random() < probability else default


def _add_duplicates(dice: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + dice.sample(rows, len(rows) // 10)
    dice.shuffle(rows)
    return rows


def _random_report(dice: random.Random, first_day: int, last_day: int) -> tuple:
    disk_index = dice.randrange(len(SERIALS))
    date = day(dice.randint(first_day, last_day))
    return (
        _maybe_edge_case(dice, [None, datetime.date(1969, 12, 31)], date, 0.04),
        SERIALS[disk_index],
        _maybe_edge_case(dice, MODELS, MODELS[disk_index % len(MODELS)], 0.4),
        (
            _maybe_edge_case(dice, EXTREME_FAILURES, dice.choice(FAILURES), 0.003)
            if disk_index % 3
            else 0
        ),
        _maybe_edge_case(
            dice,
            VAULTS,
            VAULTS[disk_index % len(VAULTS)],
            0.3 if disk_index % 4 == 0 else 0,
        ),
    )


def disk_days(dice: random.Random) -> list[tuple]:
    return _add_duplicates(dice, [_random_report(dice, -40, 30) for _ in range(2500)])


def disk_feed(dice: random.Random) -> list[tuple]:
    reports = [
        (
            report_id,
            make_timestamp(dice.randint(15, 50), dice.choice([0, 12])),
            *_random_report(dice, 20, 40),
        )
        for report_id in dice.sample(range(-100, 5000), 1200)
    ]
    new_disk_reports = [
        (9000 + n, make_timestamp(41), day(40), f"N{n % 3}", "M1", 0, n % 2)
        for n in range(8)
    ]
    return _add_duplicates(dice, reports + new_disk_reports)


def _random_raw_row(dice: random.Random) -> tuple:
    disk_index = dice.randrange(len(SERIALS))
    day_number = dice.randint(105, 135)
    valid_readings = (
        disk_index * 700 + day_number * 24,
        dice.randint(20, 45),
        *(dice.choice([0, 0, 0, 1, 30]) for _ in range(4)),
        dice.choice([4, 18]) * 10**12,
    )
    return (
        _maybe_edge_case(
            dice, BAD_DATES, f"{day(day_number)}{dice.choice(DATE_SUFFIXES)}"
        ),
        SERIALS[disk_index],
        _maybe_edge_case(dice, MODELS, MODELS[disk_index % 4], 0.4),
        (
            _maybe_edge_case(dice, BAD_FAILURES, dice.choice("000001"))
            if disk_index % 3
            else "0"
        ),
        _maybe_edge_case(dice, BAD_VAULTS, str(disk_index % 12)),
        *(_maybe_edge_case(dice, BAD_READINGS, str(value)) for value in valid_readings),
    )


def raw_telemetry(dice: random.Random) -> list[tuple]:
    headers = [HEADER, (BOM + "date", *HEADER[1:])]
    return _add_duplicates(dice, [_random_raw_row(dice) for _ in range(2500)] + headers)


def _format_csv_field(dice: random.Random, value: str | None) -> str:
    text = (value or "").replace("\n", " ")
    should_quote = "," in text or '"' in text or dice.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if should_quote else text


def _random_csv_line(dice: random.Random) -> str:
    line = ",".join(_format_csv_field(dice, value) for value in _random_raw_row(dice))
    malformed_lines = [
        *("", " ", "# note", ",".join(HEADER), '"date",' + ",".join(HEADER[1:])),
        *(
            line[: dice.randrange(len(line))],
            BOM + line,
            line + ",1,2",
            line + ',"open',
        ),
        *(line + ',in"side', line + ',"closed"on', line + ', "padded"'),
    ]
    return _maybe_edge_case(dice, malformed_lines, line)


def csv_lines(dice: random.Random) -> list[tuple]:
    first_lines = [
        ",".join(HEADER),
        BOM + ",".join(HEADER[:5] + HEADER[:4:-1]),
        ",".join(HEADER[:5]) + ',"temperature_c",temperature_c, power_on_hours',
        BOM + '"date",' + ",".join(HEADER[1:]),
        BOM + "2023-08-01,S1,M1,1,7,1,2,3",
        "pending_sectors,b,c,d,power_on_hours",
        "",
    ]
    files = [
        [first_line, *(_random_csv_line(dice) for _ in range(150))]
        for first_line in first_lines
    ]
    reordered_file = [files[0][0], *reversed(files[0][1:])]
    files += [files[1], reordered_file, files[1], first_lines[:1], first_lines[:1]]
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files, start=-1)
        for line_no, line in zip(
            sorted(dice.sample(range(1, 2_500_000), len(lines))), lines
        )
    ][::-1]


def dashboard_views(dice: random.Random) -> list[tuple]:
    def random_filter(values: list) -> list | None:
        return dice.choice(
            [None, None, [], dice.choices(values, k=3), dice.choices(values, k=30)]
        )

    def random_time_bound() -> datetime.datetime | None:
        return dice.choice(
            [None, make_timestamp(dice.randint(-40, 30), dice.choice([0, 22]))]
        )

    dashboards = ["query_1", "query_2_1", "query_2_2", "QUERY_1"]
    models = [*MODELS, "A"]
    return [
        (
            view_id,
            dice.choice(dashboards),
            random_filter(VAULTS),
            random_filter(models),
            random_time_bound(),
            random_time_bound(),
        )
        for view_id in range(120)
    ]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all five tables into ``folder``."""
    dice = random.Random(seed)
    generators = (raw_telemetry, csv_lines, disk_days, disk_feed, dashboard_views)
    return write_tables(
        folder, **{generate.__name__: generate(dice) for generate in generators}
    )
