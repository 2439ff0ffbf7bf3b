"""Tests for the bronze, silver and gold layers: incremental loads, restarts, failures and recovery."""

import json
import os
import shutil
import subprocess
import sys
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from made_up import SUNDAY, make_edge_case_trips, make_trip, write_rows
from tripflow.operators.cleaning import to_silver
from tripflow.operators.metrics import weekday_report
from tripflow.plans import inspection, layers
from tripflow.schemas import (
    BRONZE_DESCRIPTION,
    GOLD_DESCRIPTION,
    SILVER_DESCRIPTION,
    WEEKDAY,
)
from tripflow.sources.inputs import ColumnTypeMismatchError, ParquetSource, TableSource
from tripflow.sources.journals import Journal, build_entry_glob
from tripflow.sources.sinks import CheckpointMismatchError
from tripflow.sources.tables import TableOwnershipError, MissingTableError
from tripflow.targets import create_scratch_target

TRIPS = make_edge_case_trips(300)


@pytest.fixture
def deliver(tmp_path):
    def write_source_file(name, rows):
        write_rows(tmp_path / "source" / f"{name}.parquet", "taxi_trips", rows)
        return tmp_path / "source" / f"{name}.parquet"

    return write_source_file


@pytest.fixture
def target(spark, tmp_path):
    return replace(
        create_scratch_target(spark, ParquetSource(str(tmp_path / "source"))),
        root=str(tmp_path / "lake"),
    )


def assert_layers_match_raw(tables, raw_df):
    assert_same_rows(tables.bronze.read(), raw_df)
    assert_same_rows(tables.silver.read(), to_silver(raw_df))
    assert_same_rows(
        tables.gold.read(), weekday_report(to_silver(raw_df)), margin=0.0101
    )


def data_files(table):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(table.location).rglob("*.parquet")
    }


def drop_tables(spark, tables):
    for table in tables.by_name().values():
        spark.sql(f"DROP TABLE {table.name}")


def test_update_loads_each_row_exactly_once_regardless_of_batching(
    spark, frame, deliver, target
):
    deliver("first", TRIPS[:100])
    assert_layers_match_raw(layers.update(spark, target), frame(TRIPS[:100]))

    deliver("second", TRIPS[100:200])
    late_arriving_file = deliver("third", TRIPS[200:])
    os.utime(late_arriving_file, (0, 0))
    one_file_per_batch = replace(
        target, source=replace(target.source, files_per_batch=1)
    )
    assert_layers_match_raw(layers.update(spark, one_file_per_batch), frame(TRIPS))


def test_update_is_noop_without_new_data_and_loads_invalid_rows_only_to_bronze(
    spark, frame, deliver, target
):
    deliver("first", [make_trip()])
    tables = layers.update(spark, target)
    files_before = [data_files(table) for table in tables.by_name().values()]
    layers.update(spark, target)
    assert [data_files(table) for table in tables.by_name().values()] == files_before

    deliver("second", [make_trip(fare_amount=0.0)])
    assert_layers_match_raw(
        layers.update(spark, target), frame([make_trip(), make_trip(fare_amount=0.0)])
    )


def test_update_resumes_after_interruption_within_and_between_layers(
    spark, frame, deliver, target
):
    deliver("first", TRIPS[:100])
    tables = layers.update(spark, target)
    deliver("second", TRIPS[100:])
    layers.stream_bronze(tables)
    layers.stream_silver(tables)
    # Simulate a crash: both batches were written but not committed to the checkpoint, and gold was not refreshed.
    for table in (tables.bronze, tables.silver):
        for commit_file in ("1", ".1.crc"):
            (Path(table.progress) / "commits" / commit_file).unlink()
    drop_tables(spark, tables)
    assert_layers_match_raw(layers.update(spark, target), frame(TRIPS))


def test_update_ignores_orphan_files_from_lost_executor(spark, frame, deliver, target):
    deliver("first", [make_trip(1)])
    tables = layers.update(spark, target)
    for table in (tables.bronze, tables.silver):
        # Simulate uncommitted output from a lost task in a completed load and from an aborted job in the next load.
        committed_file = next(iter(data_files(table)))
        for folder in ("last_load=0/_temporary/0/_temporary/attempt_1", "last_load=1"):
            (Path(table.location) / folder).mkdir(parents=True)
            shutil.copy(
                committed_file,
                Path(table.location) / folder / "part-00009-uncommitted.parquet",
            )
    deliver("second", [make_trip(2), make_trip(3, fare_amount=0.0)])
    assert inspection.get_row_counts(layers.update(spark, target)) == (3, 2, 1, 2)


def test_failed_gold_refresh_preserves_previous_report(spark, deliver, target):
    deliver("first", [make_trip()])
    tables = layers.rebuild(spark, target)
    previous_report = rows_of(tables.gold.read())
    # Synthetic file, intentionally corrupted.
    (Path(tables.silver.location) / "broken.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        layers.refresh_gold(tables)
    assert rows_of(tables.gold.read()) == previous_report


@pytest.mark.parametrize("lost", ["progress", "location"])
def test_missing_checkpoint_or_table_data_requires_full_refresh(
    spark, frame, deliver, target, lost
):
    deliver("first", [make_trip()])
    tables = layers.update(spark, target)
    shutil.rmtree(getattr(tables.silver, lost))
    with pytest.raises(CheckpointMismatchError, match=tables.silver.name):
        layers.update(spark, target)
    assert_layers_match_raw(layers.full_refresh(spark, target), frame([make_trip()]))


def test_full_refresh_discards_old_data_and_allows_further_updates(
    spark, frame, deliver, target
):
    deliver("first", TRIPS[:100])
    layers.update(spark, target)
    deliver("first", TRIPS[100:150])
    assert_layers_match_raw(layers.full_refresh(spark, target), frame(TRIPS[100:150]))
    deliver("second", TRIPS[150:])
    assert_layers_match_raw(layers.update(spark, target), frame(TRIPS[100:]))


def test_failed_full_refresh_keeps_existing_tables_available(
    spark, frame, deliver, target, monkeypatch
):
    deliver("first", TRIPS[:100])
    layers.update(spark, target)
    deliver("second", TRIPS[100:])

    def interrupt_refresh(_):
        assert spark.table(target.table_names()[0]).count() == 100
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(layers, "refresh_gold", interrupt_refresh)
        layers.full_refresh(spark, target)
    assert_layers_match_raw(layers.open_layers(spark, target), frame(TRIPS[:100]))
    layers.full_refresh(spark, target)
    assert spark.table(target.table_names()[0]).count() == len(TRIPS)
    assert [table.name for table in spark.catalog.listTables(target.silver_schema)] == [
        target.silver_table
    ]


@pytest.mark.parametrize("is_managed", [True, False])
def test_name_collision_raises_and_preserves_unowned_table(
    spark, deliver, target, tmp_path, is_managed
):
    spark.sql(f"CREATE SCHEMA {target.silver_schema}")
    deliver("first", [make_trip()])
    tables = layers.update(spark, target)
    drop_tables(spark, tables)
    spark.range(3).write.saveAsTable(
        tables.silver.name, **({} if is_managed else {"path": str(tmp_path / "theirs")})
    )
    operations = [
        lambda: layers.update(spark, target),
        lambda: layers.full_refresh(spark, target),
        lambda: inspection.preview(tables),
        lambda: inspection.validate(tables),
    ]
    for operation in operations + [lambda: layers.rebuild(spark, target)] * is_managed:
        with pytest.raises(TableOwnershipError, match=tables.silver.name):
            operation()
        assert spark.table(tables.silver.name).count() == 3


def test_rebuild_replaces_stale_tables_and_blocks_incremental_updates(
    spark, frame, deliver, target, tmp_path
):
    deliver("first", TRIPS)
    drop_tables(spark, layers.update(spark, target))
    spark.range(3).write.saveAsTable(
        target.table_names()[2], path=str(tmp_path / "stale")
    )
    for _ in range(2):
        assert_layers_match_raw(layers.rebuild(spark, target), frame(TRIPS))
    assert spark.read.parquet(str(tmp_path / "stale")).count() == 3
    with pytest.raises(CheckpointMismatchError):
        layers.update(spark, target)


def test_update_from_catalog_source_applies_table_names_descriptions_and_time_zone(
    spark, frame, store, target
):
    source = store.table("source", "Made-up trips.")
    source.append(frame([make_trip(start=SUNDAY + timedelta(hours=3))]))
    target = replace(
        target,
        source=TableSource(source.name),
        catalog="spark_catalog",
        gold_table="days",
        time_zone="America/Chicago",
    )
    layers.update(spark, target)
    source.append(frame([make_trip(start=SUNDAY + timedelta(hours=9))]))
    layers.update(spark, target)

    descriptions = [
        spark.catalog.getTable(name).description for name in target.table_names()
    ]
    assert descriptions == [BRONZE_DESCRIPTION, SILVER_DESCRIPTION, GOLD_DESCRIPTION]
    assert_same_rows(
        spark.table(f"{target.gold_schema}.days").select("day_name"),
        [("Saturday",), ("Sunday",)],
    )


def test_bronze_schema_evolves_when_source_adds_column(spark, frame, store, target):
    source = store.table("source", "Made-up trips.")
    target = replace(target, source=TableSource(source.name))
    source.append(frame([make_trip(1)]))
    layers.update(spark, target)
    source.append(frame([make_trip(2)]).withColumn("tip", F.lit(1.5)))
    tables = layers.update(spark, target)
    assert_same_rows(
        tables.bronze.read().select("trip_id", "tip"), [(1, None), (2, 1.5)]
    )
    assert tables.silver.read().count() == 2


def test_bronze_merges_file_schemas_and_rejects_type_conflicts(
    spark, frame, deliver, target
):
    first_file = deliver("a", [make_trip(1)])
    layers.update(spark, target)
    with_tip_df = frame([make_trip(2)]).withColumn("tip", F.lit(1.5))
    with_tip_df.select(with_tip_df.columns[::-1]).write.mode("append").parquet(
        target.source.path
    )
    drop_tables(spark, layers.update(spark, target))
    # Delete the source files containing the new column before the next load.
    for path in Path(target.source.path).glob("part-*"):
        path.unlink()
    frame([make_trip(3)]).drop("cab_id").write.mode("append").parquet(
        target.source.path
    )
    tables = layers.update(spark, target)
    expected = [(1, 1, None), (2, 1, 1.5), (3, None, None)]
    assert_same_rows(tables.bronze.read().select("trip_id", "cab_id", "tip"), expected)
    assert_same_rows(tables.silver.read(), to_silver(frame([make_trip()] * 3)))

    frame([make_trip(4)]).withColumn("cab_id", F.lit("four")).write.mode(
        "append"
    ).parquet(target.source.path)
    with pytest.raises(ColumnTypeMismatchError, match="disagree"):
        layers.update(spark, target)
    first_file.unlink()
    with pytest.raises(ColumnTypeMismatchError, match="cab_id is delivered as string"):
        layers.update(spark, target)
    assert_same_rows(tables.bronze.read().select("trip_id", "cab_id", "tip"), expected)


def test_update_does_not_reread_loaded_files(spark, frame, deliver, target):
    source_file = deliver("first", [make_trip(1)])
    tables = layers.update(spark, target)
    for path in (source_file, *data_files(tables.bronze)):
        # Corrupt the file so that even reading its footer would fail.
        path.write_text("not Parquet")
    drop_tables(spark, tables)
    layers.update(spark, target)
    deliver("a name with [odd] {signs}*+%20", [make_trip(2)])
    frame([make_trip(3)]).withColumn("tip", F.lit(1.5)).write.mode("append").parquet(
        target.source.path
    )
    assert layers.update(spark, target).gold.read().first().total_rides == 3
    assert spark.table(tables.bronze.name).columns == [*frame([]).columns, "tip"]


def test_update_resumes_after_rejected_partition_is_removed(spark, frame, target):
    def write_partition(df, day):
        df.write.parquet(f"{target.source.path}/day={day}")

    write_partition(frame([make_trip(1)]), 1)
    layers.update(spark, target)
    write_partition(frame([make_trip(2)]).withColumn("last_load", F.lit(0)), 2)
    with pytest.raises(ColumnTypeMismatchError, match="reserved"):
        layers.update(spark, target)
    shutil.rmtree(Path(target.source.path) / "day=2")
    write_partition(frame([make_trip(3)]), 3)
    assert_same_rows(
        layers.update(spark, target).bronze.read().select("trip_id", "day"),
        [(1, 1), (3, 3)],
    )


def test_journal_returns_latest_entry_and_glob_matches_entries_up_to_id(
    spark, tmp_path
):
    journal = Journal(spark, str(tmp_path))
    for entry_id in range(-1, 22):
        assert (journal.last(), journal.latest()) == (
            entry_id,
            str(entry_id) if entry_id >= 0 else None,
        )
        journal.append(str(entry_id + 1))
    for entry_id in (-1, 0, 10, 21):
        matched_rows = spark.read.text(
            journal.folder, pathGlobFilter=build_entry_glob(entry_id)
        ).collect()
        assert sorted(int(row.value) for row in matched_rows) == list(
            range(entry_id + 1)
        )


def test_new_process_resumes_from_checkpoint(spark, frame, deliver, target, tmp_path):
    deliver("first", TRIPS[:100])
    layers.update(spark, target)
    deliver("second", TRIPS[100:])
    config_path = tmp_path / "targets.toml"
    config_path.write_text(
        f'[targets.dev]\nsource_path = "{target.source.path}"\nroot = "{target.root}"\n'
    )
    command = [
        sys.executable,
        "-m",
        "tripflow",
        "--master",
        "local[2]",
        "update",
        "--config",
        config_path,
    ]
    environment = os.environ | {"PYTHONPATH": str(Path(__file__).parent.parent)}
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0 and "Monday" in result.stdout, result.stderr
    assert_layers_match_raw(layers.open_layers(spark, target), frame(TRIPS))


def test_reading_layer_before_first_load_raises(spark, target):
    with pytest.raises(MissingTableError):
        layers.open_layers(spark, target).gold.read()


def test_preview_returns_rows_from_each_layer(spark, deliver, target):
    deliver(
        "first",
        [
            make_trip(trip_id, SUNDAY + timedelta(microseconds=trip_id))
            for trip_id in range(12)
        ],
    )
    preview_rows = rows_of(inspection.preview(layers.rebuild(spark, target)))
    expected_counts = {"bronze": 10, "silver": 10, "gold": 1}
    assert [row[:2] for row in preview_rows] == [
        (layer, n + 1) for layer, count in expected_counts.items() for n in range(count)
    ]
    assert (
        len({json.loads(row[2])["tpep_pickup_datetime"] for row in preview_rows[:10]})
        == 10
    )
    assert json.loads(preview_rows[-1][2])["total_rides"] == 12


@pytest.mark.parametrize(
    ("layer", "damage", "message"),
    [
        (
            "bronze",
            lambda df: df.filter("fare_amount > 0"),
            "bronze has 2 rows, but the source has 3",
        ),
        (
            "bronze",
            lambda df: df.drop("pickup_zip"),
            "bronze lacks the column pickup_zip",
        ),
        (
            "silver",
            lambda df: df.limit(1),
            "silver accounts for 1 valid trips, but bronze has 2",
        ),
        (
            "silver",
            lambda df: df.withColumn("pickup_zip", F.lit("4-1")),
            "silver has 2 bad rows",
        ),
        (
            "silver",
            lambda df: df.withColumn("extra", F.lit(1)),
            "silver has the columns",
        ),
        (
            "gold",
            lambda df: df.withColumn("day_name", F.when(F.col(WEEKDAY) > 7, "")),
            "gold has 1 bad rows",
        ),
    ],
)
def test_validation_error_describes_failed_check(
    spark, deliver, target, layer, damage, message
):
    deliver("first", [make_trip(1), make_trip(2), make_trip(3, fare_amount=0.0)])
    tables = layers.rebuild(spark, target)
    table = tables.by_name()[layer]
    table.overwrite(damage(table.read().checkpoint()))
    with pytest.raises(inspection.LayerValidationError, match=message):
        inspection.validate(tables)
