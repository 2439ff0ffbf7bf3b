"""Tests for cleaning and the weekday report, using rows whose expected results can be computed by hand."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from made_up import SUNDAY, make_trip
from tripflow.operators import cleaning, metrics
from tripflow.plans.quarantine import split_by_validity
from tripflow.schemas import (
    DROPOFF,
    GOLD_SCHEMA,
    MINUTES,
    PICKUP,
    SILVER_SCHEMA,
    WEEKDAY,
    get_column_types,
)
from tripflow.sources.literals import create_small_dataframe

MONDAY = SUNDAY + timedelta(days=1)

INVALID_TRIPS_BY_RULE = {
    "fare": [
        make_trip(fare_amount=0.0),
        make_trip(fare_amount=-5.0),
        make_trip(fare_amount=None),
    ],
    "distance": [make_trip(trip_distance=0.0), make_trip(trip_distance=None)],
    "duration": [make_trip(seconds=0.5)],
    "duration,order": [make_trip(seconds=0), make_trip(seconds=-1800)],
    "duration,dropoff,order": [make_trip(seconds=None)],
    "fare,duration,pickup,order": [make_trip(fare_amount=0.0, **{PICKUP: None})],
}
VALID_EDGE_CASE_TRIPS = [
    make_trip(fare_amount=math.nan),
    make_trip(pickup_zip="N/A", dropoff_zip=None),
    make_trip(seconds=1),
    make_trip(),
    make_trip(),
]


def test_to_silver_returns_expected_schema_and_values(frame):
    start = SUNDAY + timedelta(hours=14, minutes=30)
    silver_df = cleaning.to_silver(
        frame([make_trip(1, start, 900, pickup_zip=" 02134.0 ", trip_distance=2.5)])
    )
    assert get_column_types(silver_df.schema) == get_column_types(SILVER_SCHEMA)
    assert rows_of(silver_df) == [
        (
            start,
            start + timedelta(minutes=15),
            "02134",
            "00908",
            2.5,
            10.0,
            15.0,
            10.0,
            14,
            1,
        )
    ]


def test_routes_each_row_to_silver_or_quarantine(frame, store):
    raw_df = frame(
        [row for rows in INVALID_TRIPS_BY_RULE.values() for row in rows]
        + VALID_EDGE_CASE_TRIPS
    )
    silver, quarantine = split_by_validity(raw_df, store)
    assert_same_rows(
        silver.read(),
        cleaning.enrich(frame(VALID_EDGE_CASE_TRIPS)).select(SILVER_SCHEMA.names),
    )
    expected = [
        row + (rules,)
        for rules, rows in INVALID_TRIPS_BY_RULE.items()
        for row in rows_of(frame(rows))
    ]
    assert_same_rows(quarantine.read(), expected)


def test_rejects_dropoff_before_pickup_despite_positive_duration_column(frame):
    assert cleaning.filter_valid(
        frame([make_trip(seconds=-60)]).withColumn(MINUTES, F.lit(30.0))
    ).isEmpty()


def test_to_silver_is_idempotent(spark, odd_data):
    silver_df = cleaning.to_silver(spark.read.parquet(f"{odd_data}/taxi_trips.parquet"))
    assert_same_rows(cleaning.to_silver(silver_df), silver_df)


def test_parses_timestamps_from_custom_columns(spark):
    df = create_small_dataframe(
        spark, [("2024-01-07T00:00:00Z", MONDAY)], "began string, ended timestamp"
    )
    assert rows_of(
        cleaning.with_parsed_times(df, "began", "ended").select(PICKUP, DROPOFF)
    ) == [(SUNDAY, MONDAY)]


def test_to_silver_raises_on_missing_column(frame):
    with pytest.raises(Exception, match="fare_amount"):
        cleaning.to_silver(frame([make_trip()]).drop("fare_amount"))


def test_weekday_report_is_labelled_rounded_and_sorted(frame):
    raw_rows = [
        make_trip(1, MONDAY, 1800, trip_distance=3.0, fare_amount=12.0),
        make_trip(2, SUNDAY, 1800, trip_distance=5.5, fare_amount=15.0),
        make_trip(3, SUNDAY, 2700, trip_distance=8.2, fare_amount=25.5),
        make_trip(4, SUNDAY, 1200, fare_amount=-5.0),
    ]
    report_df = metrics.weekday_report(cleaning.to_silver(frame(raw_rows)))
    assert get_column_types(report_df.schema) == get_column_types(GOLD_SCHEMA)
    assert rows_of(report_df) == [
        (1, "Sunday", 2, 40.5, 6.85, 20.25, 10.97),
        (2, "Monday", 1, 12.0, 3.0, 12.0, 6.0),
    ]


def test_metrics_count_every_row_but_skip_null_measures(spark):
    rows = [(2, 5.0, 10.0, 20.0), (2, 3.0, 8.0, None), (None, None, None, None)]
    trips_df = create_small_dataframe(
        spark,
        rows,
        f"{WEEKDAY} int, trip_distance double, fare_amount double, avg_speed_mph double",
    )
    assert rows_of(metrics.weekday_report(trips_df)) == [
        (None, None, 1, None, None, None, None),
        (2, "Monday", 2, 18.0, 4.0, 9.0, 20.0),
    ]


def test_metrics_round_half_away_from_zero_at_any_precision(spark):
    schema = "total_fare double, avg_distance double, avg_fare double, avg_speed double"
    unrounded_df = create_small_dataframe(
        spark, [(1.005, 0.285, -0.125, 18.912345)], schema
    )
    assert rows_of(metrics.round_metrics(unrounded_df)) == [(1.01, 0.29, -0.13, 18.91)]
    assert rows_of(metrics.round_metrics(unrounded_df, 0)) == [(1.0, 0.0, 0.0, 19.0)]
