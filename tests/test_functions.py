"""Tests for column expressions, with ANSI mode on and off and in a session time zone that observes DST."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from tripflow.functions import measures, times
from tripflow.functions.zips import clean_zip
from tripflow.sources.literals import create_small_dataframe


@pytest.fixture(
    params=[(True, "UTC"), (False, "America/New_York")], ids=["ansi", "legacy-new-york"]
)
def evaluate(request, spark, configure):
    """Provide a function that evaluates an expression on rows with a DDL schema and returns results in input order."""
    configure("spark.sql.ansi.enabled", request.param[0])
    configure("spark.sql.session.timeZone", request.param[1])

    def evaluate_expression(expression, ddl, inputs):
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        return [
            value
            for (value,) in rows_of(
                create_small_dataframe(spark, rows, ddl).select(expression)
            )
        ]

    return evaluate_expression


def test_clean_zip_normalizes_strings_to_digits_or_null(evaluate):
    # Synthetic ZIP codes, most of them intentionally malformed.
    valid_zips = {
        "41234": "41234",
        "41234.0": "41234",
        " 00907.000 ": "00907",
        "7": "7",
        "9" * 40: "9" * 40,
    }
    invalid_zips = [
        None,
        "",
        " ",
        "N/A",
        "AB123",
        "12.34",
        "41234.",
        "41234.5",
        "41234-2817",
        "-1",
        "+1",
        ".0",
    ]
    invalid_zips += ["\t41234", "41234\n", "41234 ", "４１２３４", "41 234"]
    cases = valid_zips | dict.fromkeys(invalid_zips)
    assert evaluate(clean_zip(F.col("zip")), "zip string", cases) == list(
        cases.values()
    )
    assert evaluate(clean_zip(clean_zip(F.col("zip"))), "zip string", cases) == list(
        cases.values()
    )


def test_clean_zip_rejects_fractional_or_out_of_range_numbers(evaluate):
    cases = {
        2134.0: "2134",
        0.0: "0",
        9_999_999.0: "9999999",
        1e7: None,
        993.5: None,
        -1.0: None,
        math.nan: None,
    }
    assert evaluate(clean_zip(F.col("zip")), "zip double", cases) == list(
        cases.values()
    )
    assert evaluate(clean_zip(F.col("zip")), "zip int", [2134, -1]) == ["2134", None]


def test_parse_timestamp_assumes_utc_unless_offset_is_given(evaluate):
    cases = {
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.1234567Z": datetime(2024, 3, 10, 2, 30, 0, 123456),
        "2024-03-10T08:00:00+05:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-09T21:30:00-0500": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T09:30+07:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
    }
    assert evaluate(times.parse_timestamp(F.col("text")), "text string", cases) == list(
        cases.values()
    )


def test_parse_timestamp_returns_null_for_invalid_input(evaluate):
    # Synthetic timestamps, intentionally malformed.
    inputs = [
        None,
        "",
        "junk",
        "now",
        "10:15",
        "2024",
        "01/17/2024 10:15",
        "2023-02-29",
        "2024-02-30 10:00:00",
    ]
    inputs += [
        "2024-01-17T25:61:00",
        "0000-00-00 00:00:00",
        "2024-01-17T10:00:00+25:00",
        "2024-01-17 10:00:00 PST",
    ]
    assert evaluate(times.parse_timestamp(F.col("text")), "text string", inputs) == [
        None
    ] * len(inputs)


@pytest.mark.parametrize(
    ("ddl", "value", "expected"),
    [
        (
            "timestamp_ntz",
            datetime(2024, 3, 10, 2, 30, 0, 500),
            datetime(2024, 3, 10, 2, 30, 0, 500),
        ),
        ("date", date(2024, 3, 10), datetime(2024, 3, 10)),
        ("bigint", 86_400, datetime(1970, 1, 2)),
    ],
)
def test_casts_typed_values_to_utc_timestamps(spark, evaluate, ddl, value, expected):
    data_type = (
        create_small_dataframe(spark, [], f"value {ddl}").schema["value"].dataType
    )
    assert evaluate(
        times.cast_to_timestamp(F.col("value"), data_type),
        f"value {ddl}",
        [value, None],
    ) == [expected, None]


def test_duration_truncates_both_timestamps_to_seconds(evaluate):
    def make_timestamp(minute, second=0, micros=0):
        return datetime(2024, 3, 10, 6, minute, second, micros)

    cases = {
        (make_timestamp(0), make_timestamp(30)): 30.0,
        (make_timestamp(0), make_timestamp(0)): 0.0,
        (make_timestamp(30), make_timestamp(0)): -30.0,
        (make_timestamp(0, 0, 900_000), make_timestamp(0, 1, 100_000)): 1 / 60,
        (make_timestamp(0, 0, 100_000), make_timestamp(0, 0, 900_000)): 0.0,
        (make_timestamp(0), None): None,
    }
    assert evaluate(
        measures.minutes_between("a", "b"), "a timestamp, b timestamp", cases
    ) == list(cases.values())


def test_speed_preserves_sign_and_is_null_for_zero_duration(evaluate):
    cases = {
        (10.0, 30.0): 20.0,
        (10.0, 0.0): None,
        (10.0, -30.0): -20.0,
        (None, 5.0): None,
        (5.0, None): None,
    }
    speeds = evaluate(
        measures.speed_mph("miles", "minutes"), "miles double, minutes double", cases
    )
    assert speeds == list(cases.values())


def test_is_finite_rejects_nan_and_infinity(evaluate):
    values = [-1.5, 0.0, math.inf, -math.inf, math.nan, None]
    assert evaluate(measures.is_finite("x"), "x double", values) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_calendar_functions_use_explicit_time_zone_over_session_time_zone(evaluate):
    timestamps = [
        datetime(2024, 3, 10, 3),
        datetime(2024, 3, 10, 8),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        None,
    ]

    def evaluate_in_zone(func, time_zone):
        return evaluate(func("at", time_zone), "at timestamp", timestamps)

    assert evaluate_in_zone(times.hour_of_day, "UTC") == [3, 8, 23, None]
    assert evaluate_in_zone(times.day_of_week, "UTC") == [1, 1, 4, None]
    assert evaluate_in_zone(times.hour_of_day, "America/Chicago") == [21, 3, 17, None]
    assert evaluate_in_zone(times.day_of_week, "America/Chicago") == [7, 1, 4, None]
    assert evaluate_in_zone(times.week_start, "UTC") == [
        date(2024, 3, 4),
        date(2024, 3, 4),
        date(1969, 12, 29),
        None,
    ]
    assert evaluate_in_zone(times.month_start, "UTC") == [
        date(2024, 3, 1),
        date(2024, 3, 1),
        date(1969, 12, 1),
        None,
    ]


def test_day_name_maps_valid_days_and_returns_null_otherwise(evaluate):
    names = evaluate(
        times.day_name(F.col("day")),
        "day bigint",
        [*range(1, 8), 0, 8, -1, 2**40, None],
    )
    assert (
        names
        == [
            "Sunday",
            "Monday",
            "Tuesday",
            "Wednesday",
            "Thursday",
            "Friday",
            "Saturday",
        ]
        + [None] * 5
    )
