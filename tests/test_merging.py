"""Tests for merging batches by date, upserting by trip ID and backfilling from other sources."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compare import assert_matches_sql, assert_same_rows
from made_up import SUNDAY, make_correction, make_edge_case_tables, make_trip
from tripflow.operators.cleaning import to_silver
from tripflow.operators.merging import covering_ranges, merge
from tripflow.plans import consolidation
from tripflow.plans.corrections import TripLedger
from tripflow.queries.crosscheck import expected_sql
from tripflow.sources import files
from tripflow.sources.scratch import get_shared_folder
from tripflow.sources.tables import Table

DAYS = [SUNDAY + timedelta(days=offset) for offset in range(3)]
FIRST_BATCH = [make_trip(1, DAYS[0]), make_trip(2, DAYS[1]), make_trip(2, DAYS[1])]
SECOND_BATCH = [
    make_trip(2, DAYS[1]),
    make_trip(3, DAYS[2]),
    make_trip(4, DAYS[0], fare_amount=0.0),
]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def list_partition_files(table, day):
    return sorted(Path(table.location).glob(f"pickup_date={day.date()}/*.parquet"))


def test_late_batch_rewrites_only_affected_partitions_and_is_idempotent(frame, store):
    table = consolidation.date_partitioned_table(store)
    consolidation.merge_by_date(table, frame(FIRST_BATCH), "2024/first")
    unaffected_files = list_partition_files(table, DAYS[0])
    affected_files = list_partition_files(table, DAYS[1])
    totals_before = consolidation.snapshot_date_totals(table)
    for _ in range(2):
        consolidation.merge_by_date(table, frame(SECOND_BATCH), "2024/later")
        assert_same_rows(
            table.read().drop("pickup_date"),
            to_silver(frame(FIRST_BATCH + SECOND_BATCH)),
        )
    assert unaffected_files and list_partition_files(table, DAYS[0]) == unaffected_files
    assert affected_files and not set(list_partition_files(table, DAYS[1])) & set(
        affected_files
    )
    changes = [(1, 1, 10.0, False), (2, 3, 30.0, True), (0, 1, 10.0, True)]
    expected = [
        (day.date(), *change) for day, change in zip(DAYS, changes, strict=True)
    ]
    assert_same_rows(
        consolidation.diff_date_totals(
            totals_before, consolidation.snapshot_date_totals(table)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "marker", ["published-first", "staged-later", "published-later"]
)
def test_retry_completes_batch_after_crash_before_marker(
    frame, store, monkeypatch, marker
):
    table = consolidation.date_partitioned_table(store)
    original_touch = files.touch

    def crash_at_marker(spark, path):
        if path.endswith(marker):
            raise SimulatedCrash
        original_touch(spark, path)

    def merge_both_batches():
        consolidation.merge_by_date(table, frame(FIRST_BATCH), "first")
        consolidation.merge_by_date(table, frame(SECOND_BATCH), "later")

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "touch", crash_at_marker)
        merge_both_batches()
    merge_both_batches()
    assert_same_rows(
        table.read().drop("pickup_date"), to_silver(frame(FIRST_BATCH + SECOND_BATCH))
    )


def test_first_batch_is_applied_exactly_once_after_crash_at_final_marker(
    frame, store, monkeypatch
):
    table = consolidation.date_partitioned_table(store)
    original_touch = files.touch

    def crash_at_permanent_marker(spark, path):
        if "/deliveries/" in path:
            raise SimulatedCrash
        original_touch(spark, path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "touch", crash_at_permanent_marker)
        consolidation.merge_by_date(table, frame(FIRST_BATCH), "first")
    consolidation.merge_by_date(table, frame(SECOND_BATCH), "later")
    consolidation.merge_by_date(table, frame(FIRST_BATCH), "first")
    assert_same_rows(
        table.read().drop("pickup_date"), to_silver(frame(FIRST_BATCH + SECOND_BATCH))
    )


def test_restart_resumes_after_empty_batches(spark, frame, store):
    def restart():
        for table in spark.catalog.listTables(store.schema):
            spark.sql(f"DROP TABLE {store.schema}.{table.name}")

    table = consolidation.date_partitioned_table(store)
    ledger = TripLedger(store)
    consolidation.merge_by_date(table, frame([]), "nothing")
    ledger.add_deliveries(frame([make_trip()]))
    ledger.apply(frame([], "trip_corrections"))
    restart()
    consolidation.merge_by_date(table, frame(FIRST_BATCH), "first")
    assert (table.read().count(), ledger.trips().count()) == (len(FIRST_BATCH), 1)


def test_next_batch_restores_partition_lost_during_publish(frame, store, monkeypatch):
    table = consolidation.date_partitioned_table(store)
    consolidation.merge_by_date(table, frame(FIRST_BATCH), "first")

    def remove_old_files_then_crash(*_):
        for path in list_partition_files(table, DAYS[1]):
            path.unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "overwrite_partitions", remove_old_files_then_crash)
        consolidation.merge_by_date(table, frame(SECOND_BATCH), "later")
    consolidation.merge_by_date(table, frame([make_trip(5, DAYS[1])]), "last")
    assert_same_rows(
        table.read().drop("pickup_date"),
        to_silver(frame([*FIRST_BATCH, *SECOND_BATCH, make_trip(5, DAYS[1])])),
    )


def test_ledger_handles_out_of_order_and_duplicate_input(frame, store, odd_data):
    tables = make_edge_case_tables()
    trips = tables["taxi_trips"]
    corrections = tables["trip_corrections"]
    ledger = TripLedger(store, ids_per_block=5_000_000)
    ledger.apply(frame(corrections[200:], "trip_corrections"))
    ledger.add_deliveries(frame(trips[1000:]))
    ledger.apply(frame(corrections[:300], "trip_corrections"))
    ledger.add_deliveries(frame(trips[:1500]))
    assert_matches_sql(
        ledger.trips().drop("last_change_id"),
        odd_data,
        expected_sql("merge_trip_corrections"),
    )


def test_stale_update_does_not_restore_deleted_trip(frame, store):
    ledger = TripLedger(store, ids_per_block=10)
    ledger.add_deliveries(frame([make_trip(1), make_trip(11)]))
    unaffected_files = sorted(
        Path(ledger.table.location).glob("trip_block=1/*.parquet")
    )
    ledger.apply(
        frame([make_correction(5, make_trip(1), DAYS[2], "delete")], "trip_corrections")
    )
    ledger.apply(
        frame(
            [make_correction(6, make_trip(1, fare_amount=3.0), DAYS[1])],
            "trip_corrections",
        )
    )
    assert_same_rows(ledger.trips().select("trip_id", "outcome"), [(11, "unchanged")])
    assert (
        unaffected_files
        and sorted(Path(ledger.table.location).glob("trip_block=1/*.parquet"))
        == unaffected_files
    )


def test_sparse_corrections_do_not_rewrite_base_files_until_compaction_threshold(
    frame, store
):
    def get_base_files():
        return {
            path.parent.name: path.name
            for path in Path(ledger.table.location).rglob("*.parquet")
        }

    def apply_fare_corrections(trip_ids, fare):
        changes = [
            make_correction(int(fare), make_trip(trip_id, fare_amount=fare), DAYS[1])
            for trip_id in trip_ids
        ]
        ledger.apply(frame(changes, "trip_corrections"))

    ledger = TripLedger(store, ids_per_block=100, compact_from=3)
    ledger.add_deliveries(frame([make_trip(trip_id) for trip_id in range(400)]))
    files_before = get_base_files()
    for fare in (11.0, 12.0, 13.0):
        apply_fare_corrections(range(0, 400, 100), fare)
    assert len(files_before) == 4 and get_base_files() == files_before

    apply_fare_corrections(range(101, 110), 14.0)
    assert [
        block for block, name in get_base_files().items() if name != files_before[block]
    ] == ["trip_block=1"]
    assert ledger.pending.read().filter("trip_block = 1").count() == 1
    assert_same_rows(
        ledger.trips().groupBy("fare_amount").count(),
        [(10.0, 387), (13.0, 4), (14.0, 9)],
    )


def test_batches_do_not_leak_temp_files_or_trigger_partition_discovery(
    spark, frame, store, monkeypatch
):
    def merge_batch(batch_id):
        batch_df = frame([make_trip(batch_id)]).withColumn("part", F.lit(batch_id % 2))
        merge(merged_table, batch_df, DataFrame.unionByName, batch_id)
        batch_table.overwrite_batch(batch_id, batch_df)

    def count_temp_files():
        markers = [
            path
            for state in ("staged", "published")
            for path in Path(merged_table.folder).rglob(f"*{state}-*")
        ]
        return len(markers), len(list(Path(get_shared_folder(spark)).glob("*step*")))

    merged_table = store.table("merged", "Made-up trips.", "part")
    batch_table = store.table("batches", "Made-up trips.", "batch")
    for batch_id in range(2):
        merge_batch(batch_id)
    counts_before = count_temp_files()
    monkeypatch.setattr(
        Table, "_find_partitions", lambda _: pytest.fail("All partitions were listed.")
    )
    for batch_id in (2, 3, 3, 4):
        merge_batch(batch_id)
    assert count_temp_files() == counts_before
    for table in (merged_table, batch_table):
        assert_same_rows(
            table.read().select("trip_id"), [(trip_id,) for trip_id in range(5)]
        )


def test_covering_ranges_cover_all_spans_and_split_at_widest_gaps():
    spans = [(100, 101), (1, 9), (2, 3), (12, 12), (50, 60), (55, 58)]
    assert covering_ranges(spans, 3) == [(1, 12), (50, 60), (100, 101)]
    assert covering_ranges(spans, 99) == [(1, 9), (12, 12), (50, 60), (100, 101)]
    assert covering_ranges([]) == []


def test_backfill_inserts_each_missing_trip_once(frame, store):
    table = consolidation.combine_sources(
        {"live": frame([make_trip(), make_trip()])}, store
    )
    archived_trips = [
        make_trip(fare_amount=99.0),
        make_trip(start=DAYS[1], fare_amount=7.0),
        make_trip(start=DAYS[1], fare_amount=8.0),
    ]
    for _ in range(2):
        consolidation.backfill(table, frame(archived_trips), "archive")
        assert_same_rows(
            table.read().select("source", "fare_amount"),
            [("live", 10.0)] * 2 + [("archive", 8.0)],
        )
