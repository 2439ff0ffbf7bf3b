"""Tests that streaming jobs match batch results across incremental loads, restarts and a replayed micro-batch."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from compare import rows_of
from made_up import (
    SUNDAY,
    make_correction,
    make_edge_case_tables,
    make_trip,
    write_rows,
)
from tripflow.operators.cleaning import valid_trips
from tripflow.plans.corrections import TripLedger
from tripflow.schemas import DROPOFF, PICKUP
from tripflow.sources.inputs import ParquetSource
from tripflow.sources.sinks import CheckpointMismatchError
from tripflow.streaming import aggregates, histories

TABLES = make_edge_case_tables()


class StreamFeeder:
    """Writes the edge-case tables to a streaming source in parts, out of event-time order."""

    def __init__(self, spark, frame, folder):
        self.spark, self.folder = spark, folder
        self.all_trips = frame(TABLES["taxi_trips"])
        self.areas = frame(TABLES["zip_areas"], "zip_areas")

    def land(self, part, num_parts):
        for name in ("taxi_trips", "trip_corrections"):
            write_rows(
                self.folder / name / f"{part}.parquet",
                name,
                TABLES[name][part::num_parts],
            )

    def stream(self, name="taxi_trips"):
        return ParquetSource(str(self.folder / name)).stream(self.spark)


def upsert_corrections(feed, store):
    ledger = TripLedger(store)
    if not ledger.table.is_written():
        ledger.add_deliveries(feed.all_trips)
    histories.apply_corrections(feed.stream("trip_corrections"), ledger)
    trips = valid_trips(ledger.trips())
    return trips.select(
        "trip_id", PICKUP, DROPOFF, "trip_distance", "fare_amount", "last_change_id"
    )


JOBS = {
    "stream_gold_running_totals": lambda feed, store: aggregates.update_weekday_report(
        feed.stream(), store
    ),
    "stream_hourly_zip_demand": lambda feed, store: aggregates.update_hourly_demand(
        feed.stream(), store
    ),
    "stream_sliding_district_speed": lambda feed, store: aggregates.update_district_speed(
        feed.stream(), feed.areas, store
    ),
    "stream_reject_rate_alerts": lambda feed, store: aggregates.update_reject_rates(
        feed.stream(), store
    ),
    "stream_cab_latest_state": lambda feed, store: aggregates.update_cab_states(
        feed.stream(), store
    ),
    "stream_drop_redeliveries": lambda feed, store: histories.drop_redeliveries(
        feed.stream(), store
    ),
    "stream_cab_sessions": lambda feed, store: histories.update_cab_sessions(
        feed.stream(), store
    ),
    "stream_corrections_upsert": upsert_corrections,
    "stream_match_corrections": lambda feed, store: histories.match_corrections(
        feed.stream(), feed.stream("trip_corrections"), store
    ),
}


def test_window_state_uses_rocksdb(spark, store, tmp_path):
    write_rows(tmp_path / "trips" / "0.parquet", "taxi_trips", [make_trip()])
    aggregates.update_hourly_demand(
        ParquetSource(str(tmp_path / "trips")).stream(spark), store
    )
    assert (
        "RocksDB"
        in (
            Path(store.root) / "hourly_zip_demand" / "progress" / "offsets" / "0"
        ).read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_old_correction_does_not_scan_intermediate_partitions(spark, store, tmp_path):
    def land_and_match(part, trips, changes):
        write_rows(tmp_path / "trips" / f"{part}.parquet", "taxi_trips", trips)
        write_rows(
            tmp_path / "changes" / f"{part}.parquet", "trip_corrections", changes
        )
        streams = (
            ParquetSource(str(tmp_path / name)).stream(spark)
            for name in ("trips", "changes")
        )
        return histories.match_corrections(*streams, store)

    trips = [
        make_trip(trip_id, SUNDAY + timedelta(days=50 * trip_id))
        for trip_id in range(3)
    ]
    land_and_match(0, trips, [])
    _, middle_partition, _ = sorted(
        (Path(store.root) / "match_arrivals" / "rows").glob("period=*")
    )
    for path in middle_partition.rglob("*.parquet"):
        # Corrupt the file so that any scan of this partition fails.
        path.write_text("not Parquet")
    changes = [
        make_correction(trip_id, trips[trip_id], trips[trip_id]["received_at"])
        for trip_id in (0, 2)
    ]
    assert sorted(
        row.change_id for row in land_and_match(1, [], changes).collect()
    ) == [0, 2]


def test_rejects_populated_table_without_checkpoint(spark, store, tmp_path):
    write_rows(tmp_path / "trips" / "0.parquet", "taxi_trips", [make_trip()])
    source = ParquetSource(str(tmp_path / "trips"))
    histories.update_cab_sessions(source.stream(spark), store)
    shutil.rmtree(Path(store.root) / "cab_sessions" / "progress")
    with pytest.raises(CheckpointMismatchError):
        histories.update_cab_sessions(source.stream(spark), store)


def test_failed_batch_leaves_live_report_unchanged(spark, store, tmp_path):
    write_rows(tmp_path / "trips" / "0.parquet", "taxi_trips", [make_trip()])
    stream = ParquetSource(str(tmp_path / "trips")).stream(spark)
    report = rows_of(aggregates.update_weekday_report(stream, store))
    # Add a deliberately corrupt file to fail the next batch.
    (tmp_path / "trips" / "broken.parquet").write_text("not Parquet")
    with pytest.raises(StreamingQueryException, match="broken.parquet"):
        aggregates.update_weekday_report(stream, store)
    assert rows_of(store.table("live_weekday_metrics", "").read()) == report
