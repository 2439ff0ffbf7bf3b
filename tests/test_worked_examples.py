"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from datetime import datetime, timedelta

from compare import assert_same_rows, rows_of
from made_up import KNOWN_ZIPS, SUNDAY, areas, make_correction, make_trip, write_tables
from tripflow.plans import layers, release
from tripflow.queries import corrections, quality, reports
from tripflow.queries.inputs import read_areas, read_trips
from tripflow.sources.inputs import ParquetSource
from tripflow.targets import create_scratch_target

# In district A at (0, 0), in B at (1.5, 0), in A at (4.5, 0) and in B at (0, 4).
A_WEST, B_NEAR, A_EAST, B_NORTH = (KNOWN_ZIPS[index] for index in (0, 1, 3, 10))
MARCH = datetime(2024, 3, 1)


def test_flags_only_cabs_with_significantly_high_fault_rates(spark, tmp_path):
    def make_cab_trips(cab_id, valid, zero_fare=0, too_fast=0):
        faulty = [make_trip(cab_id=cab_id, fare_amount=0.0)] * zero_fare + [
            make_trip(cab_id=cab_id, trip_distance=50.0)
        ] * too_fast
        return [make_trip(cab_id=cab_id)] * valid + faulty

    rows = (
        make_cab_trips(1, 90, zero_fare=6, too_fast=4)
        + make_cab_trips(2, 94, zero_fare=6)
        + make_cab_trips(3, 796, zero_fare=4)
        + make_cab_trips(None, 0, zero_fare=9)
    )
    # The baseline is 20 faults in 1,000 rows (2%), so a cab with 100 rows is flagged above 2 + 4 * sqrt(2), or 7.7.
    expected = [
        (1, 100, 6, 4, 2.0, True),
        (2, 100, 6, 0, 2.0, False),
        (3, 800, 4, 0, 16.0, False),
    ]
    data_dir = write_tables(tmp_path, taxi_trips=rows, taxi_trips_leased=rows)
    assert_same_rows(quality.cab_fault_rates(spark, data_dir), expected)
    assert_same_rows(quality.leased_cab_fault_rates(spark, data_dir), expected)


def test_flags_minority_of_generated_leased_cabs(spark, medium_data):
    flags = [
        row.needs_check
        for row in quality.leased_cab_fault_rates(spark, medium_data).collect()
    ]
    assert 0 < sum(flags) < len(flags) / 2


def test_as_of_report_matches_historical_gold_and_can_be_restated(spark, tmp_path):
    known_trips = [
        make_trip(1),
        make_trip(1),
        make_trip(2, fare_amount=20.0),
        make_trip(3, fare_amount=40.0),
    ]
    changes = [
        make_correction(1, make_trip(2, fare_amount=30.0), SUNDAY + timedelta(days=1)),
        make_correction(2, make_trip(3), SUNDAY + timedelta(days=1), "delete"),
        make_correction(3, make_trip(1), MARCH + timedelta(days=1), "delete"),
    ]
    late_trip = make_trip(4, received_at=MARCH + timedelta(seconds=1))
    data_dir = write_tables(
        tmp_path / "now", taxi_trips=[*known_trips, late_trip], trip_corrections=changes
    )
    historical_source = ParquetSource(
        write_tables(tmp_path / "then", taxi_trips=known_trips) + "/taxi_trips.parquet"
    )

    published = rows_of(corrections.weekday_report_as_of(spark, data_dir))
    assert published == [(1, "Sunday", 4, 80.0, 2.0, 20.0, 12.0)]
    assert published == rows_of(
        layers.update(
            spark, create_scratch_target(spark, historical_source)
        ).gold.read()
    )
    assert rows_of(corrections.restated_report_as_of(spark, data_dir)) == [
        (1, "Sunday", 2, 40.0, 2.0, 20.0, 12.0)
    ]


def test_reconciliation_covers_only_archived_dates(spark, tmp_path):
    def make_trip_at(hour, fare=10.0):
        return make_trip(
            start=SUNDAY + timedelta(hours=hour),
            fare_amount=fare,
            pickup_zip=None,
            dropoff_zip=None,
        )

    main = [
        make_trip_at(1),
        make_trip_at(1),
        make_trip_at(2),
        make_trip_at(3),
        make_trip_at(30),
    ]
    archive = [
        make_trip_at(1),
        make_trip_at(2, 11.0),
        make_trip_at(2, 12.5),
        make_trip_at(4),
        make_trip_at(5),
        make_trip_at(6, 0.0),
    ]
    data_dir = write_tables(tmp_path, taxi_trips=main, taxi_trips_archive=archive)
    assert rows_of(corrections.archive_reconciliation(spark, data_dir)) == [
        (SUNDAY.date(), 1, 1, 1, 2, 2.5)
    ]


def test_empty_legs_link_dropoff_to_next_pickup_of_same_cab(spark, tmp_path):
    def make_trip_at(minute, pickup, dropoff, cab_id=1):
        return make_trip(
            minute,
            SUNDAY + timedelta(minutes=minute),
            pickup_zip=pickup,
            dropoff_zip=dropoff,
            cab_id=cab_id,
        )

    # Each trip takes ten minutes. Cab 1 is idle for 5 and 15 minutes, then takes a break; cab 2 is idle for 2.
    rows = [
        make_trip_at(0, A_WEST, B_NEAR),
        make_trip_at(15, A_EAST, B_NORTH),
        make_trip_at(40, A_WEST, A_WEST),
        make_trip_at(300, B_NEAR, B_NEAR),
    ]
    rows += [
        make_trip_at(1, B_NEAR, A_WEST, cab_id=2),
        make_trip_at(13, A_WEST, B_NEAR, cab_id=2),
    ]
    data_dir = write_tables(tmp_path, taxi_trips=rows, zip_areas=areas())
    assert_same_rows(
        reports.empty_leg_flows(spark, data_dir),
        [("B", "A", 2, 10.0, 3.5), ("A", "A", 1, 2.0, 0.0)],
    )


def test_release_generalizes_time_and_location_until_k_anonymous(spark, tmp_path):
    def make_trip_at(trip_id, hour, pickup):
        return make_trip(
            trip_id,
            SUNDAY + timedelta(hours=hour),
            pickup_zip=pickup,
            fare_amount=float(trip_id),
        )

    rows = [
        make_trip_at(1, 1.1, A_WEST),
        make_trip_at(2, 1.9, A_WEST),
        make_trip_at(3, 2, A_WEST),
        make_trip_at(4, 2, A_EAST),
    ]
    rows += [
        make_trip_at(5, 1, A_EAST),
        make_trip_at(6, 9, B_NEAR),
        make_trip_at(7, 30, A_WEST),
        make_trip_at(7, 30, A_WEST),
    ]
    data_dir = write_tables(tmp_path, taxi_trips=rows, zip_areas=areas())
    one_am = SUNDAY + timedelta(hours=1)
    two_am = SUNDAY + timedelta(hours=2)
    groups = [
        ("zip", one_am, A_WEST, B_NEAR),
        ("district", two_am, "A", "B"),
        ("city", SUNDAY, None, None),
    ]
    expected = [
        (*groups[(trip_id - 1) // 2], 2.0, float(trip_id)) for trip_id in range(1, 7)
    ]
    assert_same_rows(
        release.anonymize_trips(
            read_trips(spark, data_dir), read_areas(spark, data_dir), min_trips=2
        ),
        expected,
    )
