"""Test time-versioned URL lists against a per-capture replay. All hosts and lists are synthetic."""

import datetime
import random

from platterwatch.llm import url_filter
from platterwatch.operators import joins
from platterwatch.scratch import create_small_df
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.support import assert_same_rows

START = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def timestamp_at(hours):
    return None if hours is None else START + datetime.timedelta(hours=hours)


def make_entries_df(spark, rows):
    schema = (
        "list_name string, pattern string, action string, "
        "effective_at timestamp, expires_at timestamp"
    )
    records = [(*row[:3], timestamp_at(row[3]), timestamp_at(row[4])) for row in rows]
    return with_conflicting_columns(create_small_df(spark, records, schema))


def make_captures_df(spark, rows):
    records = [
        (index, url, timestamp_at(hours)) for index, (url, hours, *_) in enumerate(rows)
    ]
    return with_conflicting_columns(
        create_small_df(spark, records, "n int, url string, fetched_at timestamp")
    )


def test_converts_entries_to_validity_intervals(spark):
    history = [
        *[("l", "a.example", "block", 1, None)] * 2,
        ("l", "HTTP://A.example.:80/", "allow", 1.1, 500),
        ("l", "a.example", "remove", 300, None),
        ("l", "a.example", "remove", 400, None),
        ("l", "a.example", "block", 400, 410),
        ("l", "a.example", "block", 420, 415),
        (None, "a.example/x/./y/../z", "block", None, None),
        ("l", None, "block", 1, None),
        ("l", "b.example", None, 1, None),
    ]
    assert_same_rows(
        url_filter.validity_intervals(make_entries_df(spark, history)),
        [
            ("l", "a.example", "block", timestamp_at(1), timestamp_at(1.1)),
            ("l", "a.example", "allow", timestamp_at(1.1), timestamp_at(300)),
            ("l", "a.example", "block", timestamp_at(400), timestamp_at(410)),
            (None, "a.example/x/z", "block", None, None),
        ],
    )


def test_filters_captures_as_of_fetch_time(spark):
    history = [
        ("spam", "bad.example", "block", 10, None),
        ("spam", "bad.example", "remove", 20, None),
        ("fine", "docs.bad.example/free", "allow", 0, None),
        ("fine", "tie.example", "allow", 5, None),
        ("spam", "tie.example", "block", 0, None),
        ("spam", "192.0.2.7", "block", 0, None),
        ("spam", "2.7", "block", 0, None),
    ]
    cases = [
        ("http://bad.example/", 9.99, False),
        *[("http://bad.example/", 10, True)] * 2,
        ("http://bad.example/", 20, False),
        ("http://bad.example/", None, False),
        (" HTTPS://user:pw@WWW.Bad.Example.:8080\\a?b#c", 15, True),
        ("bad.example/" + "deep/" * 20_000, 15, True),
        ("http://notbad.example/bad.example", 15, False),
        ("http://bad.example@good.example/", 15, False),
        ("http://docs.bad.example//%66ree/page%zz", 15, True),
        ("http://docs.bad.example//%66ree/page", 15, False),
        ("http://docs.bad.example/free/%2e%2e/paid", 15, True),
        ("http://docs.bad.example/freedom", 15, True),
        ("http://tie.example", None, True),
        ("http://192.0.2.7/", 1, True),
        ("http://198.51.2.7/", 1, False),
        ("http://[::1]:80/", 1, False),
        ("", 15, False),
        (None, 15, False),
    ]
    captures_df = make_captures_df(spark, cases)
    allowed_rows = assert_columns_preserved(
        url_filter.drop_blocked(captures_df, make_entries_df(spark, history)),
        captures_df,
    )
    assert sorted(row.n for row in allowed_rows) == [
        n for n, case in enumerate(cases) if not case[2]
    ]


def test_hot_host_with_long_history_matches_replay(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    patterns = [
        "hot.example",
        "hot.example/a",
        "www.hot.example",
        "www.hot.example/a/b",
    ]
    times = sorted({round(rng.expovariate(1) ** 5, 3) for _ in range(600)})
    history = [
        (
            rng.choice("xy"),
            rng.choice(patterns),
            rng.choice(url_filter.ACTIONS),
            hours,
            expiry,
        )
        for hours in times
        for expiry in [rng.choice([None, None, hours * 1.01 + 0.0001])]
    ]
    cases = [
        ("http://www.hot.example/a/b/c", rng.choice(times) * rng.choice([1, 1.02]))
        for _ in range(900)
    ]

    def replay_history(hours):
        latest_entries = {entry[:2]: entry for entry in history if entry[3] <= hours}
        active_entries = [
            (patterns.index(pattern), action, effective_at, name, pattern)
            for name, pattern, action, effective_at, expiry in latest_entries.values()
            if action != "remove" and (expiry is None or hours < expiry)
        ]
        _, action, _, name, pattern = max(active_entries, default=[None] * 5)
        return name, pattern, action

    annotated_df = url_filter.annotate_captures(
        make_captures_df(spark, cases), make_entries_df(spark, history)
    )
    assert_same_rows(
        annotated_df.select("n", "ruling.list_name", "ruling.pattern", "ruling.action"),
        [(n, *replay_history(round(hours, 7))) for n, (_, hours) in enumerate(cases)],
    )


def test_empty_list_and_empty_captures(spark):
    captures = [("http://a.example/", 1)]
    blocklist = [("l", "a.example", "block", 0, None)]
    assert (
        url_filter.drop_blocked(
            make_captures_df(spark, captures), make_entries_df(spark, [])
        ).count()
        == 1
    )
    assert url_filter.annotate_captures(
        make_captures_df(spark, []), make_entries_df(spark, blocklist)
    ).isEmpty()
