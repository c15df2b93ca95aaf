from datetime import date, datetime, timedelta, timezone
from math import inf, nan

import pytest

from signalmill.functions import times
from signalmill.functions.arrays import argmax, softmax
from signalmill.functions.numbers import finite
from tests.odd_rows import NOW, ONE_MICROSECOND, days_ago


def test_non_finite_numbers_become_null(apply):
    assert apply(finite, [1.5, -1e308, nan, inf, -inf, None], "double") == [
        1.5,
        -1e308,
        None,
        None,
        None,
        None,
    ]


def test_softmax_does_not_overflow(apply):
    assert apply(softmax, [[1000.0, 1000.0, -1000.0]], "array<double>") == [
        pytest.approx([0.5, 0.5, 0.0])
    ]
    assert apply(argmax, [[1.0, 3.0, 3.0]], "array<double>") == [1]


def test_elapsed_days_are_floored(check):
    cases = {
        NOW: 0,
        days_ago(1) + ONE_MICROSECOND: 0,
        days_ago(1): 1,
        days_ago(200): 200,
        NOW + ONE_MICROSECOND: -1,
        days_ago(-1): -1,
    }
    check(
        lambda start: times.elapsed_days(start, times.timestamp_literal(NOW)),
        cases | {None: None},
        "timestamp_ntz",
    )


def test_timezone_aware_datetime_is_converted_to_utc(apply):
    assert apply(
        lambda _: times.timestamp_literal(
            datetime(2026, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
        ),
        [""],
    ) == [NOW]


def test_strict_date_parsing(check):
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024-2-9", " 2024-02-09", "2024-02-09T00", "0000-01-01", None]
    )
    check(times.strict_date, {"2024-02-29": date(2024, 2, 29), **invalid_cases})


def test_lenient_timestamp_parsing(check):
    cases = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 04:30:00+02:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09": datetime(2025, 3, 9),
        "March 9, 2025": datetime(2025, 3, 9),
        "9 Mar 2025": datetime(2025, 3, 9),
    }
    check(
        times.lenient_timestamp,
        cases | dict.fromkeys(["yesterday", "12:30", "2025", "2025-02-30", None]),
    )
