"""Tests that star schema surrogate keys and facts are stable across incremental, replayed and interrupted loads."""

from datetime import timedelta

import pytest

from compare import assert_same_rows, rows_of
from made_up import SUNDAY, make_trip
from tripflow.plans.star_schema import TripStarSchema
from tripflow.sources.tables import Table

LONG_ZIP = "7" * 40


def test_incremental_loads_only_append_to_dimensions_and_facts(
    spark, frame, store, monkeypatch
):
    areas = frame(
        [{"zip": "00907", "district": "North"}, {"zip": "55555", "district": None}],
        "zip_areas",
    )
    first_batch = frame(
        [
            *[make_trip(1, pickup_zip=" 00907.0", dropoff_zip="907")] * 2,
            make_trip(2, fare_amount=0.0, pickup_zip="1"),
        ]
    )
    second_batch = frame(
        [
            make_trip(
                3, SUNDAY + timedelta(days=1), pickup_zip=LONG_ZIP, dropoff_zip="N/A"
            )
        ]
    )
    star = TripStarSchema(store)

    def snapshot_tables() -> list[set]:
        return [
            set(rows_of(table.read())) for table in (star.facts, star.dates, star.areas)
        ]

    def interrupt_write(*_):
        raise InterruptedError

    star.load(1, first_batch, areas)
    initial_snapshot = snapshot_tables()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "overwrite_batch", interrupt_write)
        star.load(2, second_batch, areas)
    for table in spark.catalog.listTables(store.schema):
        spark.sql(f"DROP TABLE {store.schema}.{table.name}")
    for batch_id, batch in ((2, second_batch), (1, first_batch), (2, second_batch)):
        star.load(batch_id, batch, areas)

    assert all(
        before < after
        for before, after in zip(initial_snapshot, snapshot_tables(), strict=True)
    )
    keys = rows_of(star.areas.read().select("zip", "area_key"))
    assert_same_rows(
        keys, [(None, 1), ("00907", 2), ("55555", 3), ("907", 4), (LONG_ZIP, 5)]
    )
    sunday = (1, 1, 20240107, "Sunday", 2, "00907", "North", 4, "907", None, 2.0, 10.0)
    monday = (2, 3, 20240108, "Monday", 5, LONG_ZIP, None, 1, None, None, 2.0, 10.0)
    assert_same_rows(star.trips(), [sunday, sunday, monday])
    assert not {"string", "timestamp", "date"} & {
        dtype for _, dtype in star.facts.read().dtypes
    }
