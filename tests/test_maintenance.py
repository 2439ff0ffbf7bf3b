"""Tests for compaction, trip erasure and rule changes across incremental updates, restarts and crashes."""

from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from compare import assert_same_rows, rows_of
from made_up import make_edge_case_trips, make_trip, write_rows
from tripflow.cli import EXIT_ERASURE_INCOMPLETE, main
from tripflow.operators.cleaning import to_silver
from tripflow.operators.metrics import weekday_report
from tripflow.operators.versions import IDS_PER_BLOCK
from tripflow.plans import inspection, layers, live, maintenance
from tripflow.sources import files, ownership
from tripflow.sources.inputs import ParquetSource
from tripflow.sources.tables import MissingTableError
from tripflow.streaming.aggregates import update_weekday_report
from tripflow.targets import create_scratch_target


@pytest.fixture
def target(spark, tmp_path):
    source = ParquetSource(str(tmp_path / "source"), files_per_batch=1)
    return replace(
        create_scratch_target(spark, source), root=str(tmp_path / "a lake+1")
    )


@pytest.fixture
def load(spark, target):
    """Write one source file per batch of rows and update the layers."""

    def load_batches(*batches, target=target):
        source_dir = Path(target.source.path)
        for rows in batches:
            write_rows(
                source_dir / f"{len(list(source_dir.glob('*')))}.parquet",
                "taxi_trips",
                rows,
            )
        return layers.update(spark, target)

    return load_batches


@pytest.fixture
def restart(spark, target, monkeypatch):
    """Simulate a process restart by clearing catalog entries and file ownership tracking."""

    def reset_state():
        monkeypatch.setattr(ownership, "_own", set())
        for name in target.table_names():
            spark.sql(f"DROP TABLE IF EXISTS {name}")

    return reset_state


@pytest.fixture
def stopped(monkeypatch):
    """Interrupt the block after a given number of file moves, including moves of journal entries."""

    @contextmanager
    def interrupt_after(max_moves):
        remaining_moves = iter(range(max_moves))
        original_move = files.move

        def move_or_interrupt(*args):
            if next(remaining_moves, None) is None:
                raise InterruptedError
            original_move(*args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "move", move_or_interrupt)
            yield

    return interrupt_after


@contextmanager
def unreadable(paths):
    """Temporarily corrupt the files so that any attempt to read them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    for path in original_contents:
        path.write_text("not Parquet")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def assert_layers_match_raw(tables, raw_df):
    silver_df = to_silver(raw_df).filter(tables.target.extra_rule)
    for table, expected in (
        (tables.bronze, rows_of(raw_df)),
        (tables.silver, rows_of(silver_df)),
    ):
        assert_same_rows(table.read(), expected)
        assert_same_rows(
            table.spark.read.parquet(table.location).select(table.read().columns),
            expected,
        )
        assert duckdb.sql(
            f"SELECT count(*) FROM '{table.location}/*/*.parquet'"
        ).fetchall() == [(len(expected),)]
    assert_same_rows(tables.gold.read(), weekday_report(silver_df), margin=0.0101)


def list_target_files(target):
    return {
        path.name: path for path in Path(target.root).glob("generation-*/**/*.parquet")
    }


def list_table_files(table):
    return sorted(Path(table.location).rglob("*.parquet"))


def test_compaction_merges_only_small_files_and_allows_further_updates(
    spark, frame, target, load, restart
):
    large_batch = make_edge_case_trips(3000)
    small_batches = [[make_trip(trip_id)] for trip_id in range(3)]
    tables = load(
        large_batch,
        *small_batches,
        target=replace(target, source=replace(target.source, files_per_batch=2)),
    )
    largest_files = [
        max(list_table_files(table), key=lambda path: path.stat().st_size)
        for table in (tables.bronze, tables.silver)
    ]
    file_bytes = min(path.stat().st_size for path in largest_files)

    tables = maintenance.compact(spark, target, file_bytes)
    for table, path in zip((tables.bronze, tables.silver), largest_files, strict=True):
        assert len(list_table_files(table)) == 2 and path in list_table_files(table)
    files_before = list_target_files(target)
    assert (
        len(files_before) == 5
        and maintenance.list_retired_files(spark, target).isEmpty()
    )
    assert (
        maintenance.compact(spark, target, file_bytes) == tables
        and list_target_files(target) == files_before
    )

    restart()
    all_trips_df = frame(large_batch + [make_trip(trip_id) for trip_id in range(4)])
    assert_layers_match_raw(load([make_trip(3)]), all_trips_df)
    assert_layers_match_raw(maintenance.compact(spark, target), all_trips_df)
    tables = load([make_trip(10, fare_amount=0.0)])
    assert tables.bronze.read().count() == len(large_batch) + 5
    assert len(list(Path(tables.bronze.location).glob("*=*"))) == 2
    report_df = update_weekday_report(
        layers.read_bronze_stream(tables), tables.gold.store
    )
    assert_same_rows(report_df, tables.gold.read(), margin=0.0101)
    assert not list(Path(target.root).rglob("_spark_metadata"))


def test_compaction_preserves_live_table_progress(spark, target, load):
    def update_and_count_rides(job):
        return sum(
            row[2]
            for row in live.update_live(
                layers.open_layers(spark, target), job
            ).collect()
        )

    load([make_trip(1)])
    assert update_and_count_rides("hourly-demand") == 1
    load([make_trip(2)], [make_trip(3)])
    assert update_and_count_rides("weekday-report") == 3
    compacted_files = list_table_files(maintenance.compact(spark, target).bronze)
    load([make_trip(4)])
    with unreadable(compacted_files):
        assert update_and_count_rides("weekday-report") == 4
    # This job is lagging, so it reads two of its three new trips from the compacted file.
    assert update_and_count_rides("hourly-demand") == 4


def test_load_committed_during_live_job_startup_is_not_skipped(load):
    tables = load([make_trip(1)])
    initial_stream = layers.read_bronze_stream(tables)
    load([make_trip(2)])
    for stream, expected_rides in (
        (initial_stream, 1),
        (layers.read_bronze_stream(tables, after_load=0), 2),
    ):
        assert (
            update_weekday_report(stream, tables.gold.store).first().total_rides
            == expected_rides
        )


def test_erased_trips_are_purged_from_layers_and_not_reingested(
    spark, frame, target, load
):
    # Trip 2 duplicates trip 1 with a different ID, and trip 3 is invalid.
    retained_trips = [make_trip(2), make_trip(4, fare_amount=7.0)]
    tables = load(
        [make_trip(1), make_trip(1), make_trip(2), make_trip(3, fare_amount=0.0)],
        [make_trip(4, fare_amount=7.0)],
    )
    data_files = list_table_files(tables.bronze) + list_table_files(tables.silver)
    unaffected_files = {
        path for path in data_files if pq.read_metadata(path).num_rows == 1
    }
    to_erase_df = frame([make_trip(1), make_trip(3), make_trip(5), make_trip(None)])

    tables = maintenance.erase_trips(spark, target, to_erase_df)
    assert_layers_match_raw(tables, frame(retained_trips))
    assert len(unaffected_files) == 2 and unaffected_files < {
        *list_table_files(tables.bronze),
        *list_table_files(tables.silver),
    }
    files_before = list_target_files(target)
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_before.values())
        == 2 * len(retained_trips) + 1
    )
    assert (
        maintenance.erase_trips(spark, target, to_erase_df) == tables
        and list_target_files(target) == files_before
    )
    assert target.source.read(spark).count() == 5

    assert_layers_match_raw(
        load([make_trip(1), make_trip(5), make_trip(6)]),
        frame([*retained_trips, make_trip(6)]),
    )
    inspection.validate(tables)
    assert_layers_match_raw(
        layers.full_refresh(spark, target), frame([*retained_trips, make_trip(6)])
    )
    assert (
        len(
            {
                path.relative_to(target.root).parts[0]
                for path in list_target_files(target).values()
            }
        )
        == 1
    )
    layers.rebuild(spark, target)
    tables = maintenance.erase_trips(spark, target, frame([make_trip(6)]))
    assert_same_rows(tables.bronze.read(), frame(retained_trips))
    assert inspection.get_row_counts(tables) == (2, 2, 1, 2)


def test_erased_trips_are_removed_from_live_tables(spark, frame, target, load):
    # The last trip is the only one in its ID block.
    tables = load([make_trip(1), make_trip(2), make_trip(IDS_PER_BLOCK + 3)])
    for job in ("first-deliveries", "cab-states"):
        live.update_live(tables, job)
    maintenance.erase_trips(
        spark, target, frame([make_trip(2), make_trip(IDS_PER_BLOCK + 3)])
    )
    assert_same_rows(
        spark.table(f"{target.gold_schema}.first_deliveries").select("trip_id"), [(1,)]
    )
    assert_same_rows(
        spark.table(f"{target.gold_schema}.cab_states").select("trips", "last_trip_id"),
        [(1, 1)],
    )
    assert [table.name for table in spark.catalog.listTables(target.bronze_schema)] == [
        target.bronze_table
    ]

    for row in maintenance.list_retired_files(spark, target).collect():
        Path(row.path.removeprefix("file:")).unlink()
    rows = [
        row
        for path in list_target_files(target).values()
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert {
        value for row in rows for name, value in row.items() if name.endswith("trip_id")
    } == {1}
    processed_files = list_table_files(tables.bronze)
    load([make_trip(2), make_trip(4)])
    with unreadable(processed_files):
        assert_same_rows(
            live.update_live(tables, "first-deliveries").select("trip_id"), [(1,), (4,)]
        )
        assert_same_rows(
            live.update_live(tables, "cab-states").select("trips", "last_trip_id"),
            [(2, 4)],
        )


@pytest.mark.parametrize(
    ("job", "moves"), [("compact", 0), ("compact", 2), ("erase", 2), ("erase", 6)]
)
def test_interrupted_job_loses_no_rows_and_retires_prior_run_files_without_deleting(
    spark, frame, target, load, restart, stopped, job, moves
):
    def run_job():
        if job == "compact":
            return maintenance.compact(spark, target)
        return maintenance.erase_trips(spark, target, frame([make_trip(1)]))

    prior_run_files = {
        path.name
        for path in list_table_files(
            load([make_trip(1), make_trip(2)], [make_trip(2)]).bronze
        )
    }
    restart()
    with stopped(moves):
        run_job()
    restart()
    if job == "compact":
        assert_layers_match_raw(
            layers.open_layers(spark, target),
            frame([make_trip(1), make_trip(2), make_trip(2)]),
        )
    tables = run_job()
    assert prior_run_files < list_target_files(target).keys()

    with pytest.raises(MissingTableError):
        maintenance.list_retired_files(spark, replace(target, silver_table="misspelt"))
    for row in maintenance.list_retired_files(spark, target).collect():
        Path(row.path.removeprefix("file:")).unlink()
    assert (
        len(list_target_files(target))
        == len(list_table_files(tables.bronze))
        + len(list_table_files(tables.silver))
        + 1
    )
    assert_layers_match_raw(
        load([make_trip(3)]),
        frame(
            [make_trip(1)] * (job == "compact")
            + [make_trip(2), make_trip(2), make_trip(3)]
        ),
    )


def test_rule_change_reprocesses_all_history_from_bronze_only(
    spark, frame, target, load, restart, stopped
):
    duration_target = replace(target, extra_rule="trip_duration_minutes <= 180")
    speed_target = replace(target, extra_rule="avg_speed_mph <= 80")
    rows = [
        make_trip(1),
        *[make_trip(2, seconds=20_000)] * 2,
        make_trip(3, trip_distance=50.0),
        make_trip(4, trip_distance=float("nan")),
    ]
    tables = load(rows[:2], rows[2:], target=duration_target)
    maintenance.compact(spark, duration_target)
    snapshot_before = inspection.snapshot_silver(tables)
    bronze_files = set(Path(tables.bronze.folder).rglob("*"))
    with pytest.raises(layers.RuleChangedError, match="change-rule"):
        layers.update(spark, speed_target)
    with pytest.raises(AnalysisException, match="misspelt"):
        maintenance.change_rule(spark, replace(target, extra_rule="misspelt > 0"))

    with unreadable(list(Path(target.source.path).iterdir())):
        with stopped(3):
            maintenance.change_rule(spark, speed_target)
        restart()
        with pytest.raises(layers.RuleChangedError, match="unfinished"):
            layers.update(spark, duration_target)
        tables = maintenance.change_rule(spark, speed_target)
    assert_layers_match_raw(tables, frame(rows))
    diff_df = inspection.diff_silver_snapshots(
        tables, snapshot_before, inspection.snapshot_silver(tables)
    )
    assert_same_rows(diff_df, [(1, 2, 2, 3, 30.0)])
    files_after_change = list_target_files(target)
    assert (
        maintenance.change_rule(spark, speed_target) == tables
        and list_target_files(target) == files_after_change
    )
    assert set(Path(tables.bronze.folder).rglob("*")) == bronze_files

    restart()
    with unreadable(list_table_files(tables.bronze)):
        load(rows, target=speed_target)
    inspection.validate(tables)
    assert_layers_match_raw(
        maintenance.erase_trips(spark, speed_target, frame(rows[:1])),
        frame(rows[1:] * 2),
    )


def test_rule_change_rebuilds_live_report_but_not_other_live_tables(
    spark, frame, target, load
):
    updated_target = replace(
        target, time_zone="Pacific/Kiritimati", extra_rule="fare_amount > 8"
    )
    tables = load(make_edge_case_trips(200))
    for job in ("weekday-report", "cab-states"):
        live.update_live(tables, job)
    report, *other_tables_before = live.list_live_tables(tables)
    rows_before = rows_of(report.read())
    with pytest.raises(layers.RuleChangedError, match="change-rule"):
        live.update_live(layers.open_layers(spark, updated_target), "weekday-report")
    assert_same_rows(spark.table(report.name), rows_before)

    tables = maintenance.change_rule(spark, updated_target)
    assert_same_rows(spark.table(report.name), tables.gold.read(), margin=0.0101)
    rebuilt_report, *other_tables_after = live.list_live_tables(tables)
    assert other_tables_after == other_tables_before and live.list_retired_folders(
        tables
    ) == [report.folder]
    assert (
        live.list_live_tables(maintenance.change_rule(spark, updated_target))[0]
        == rebuilt_report
    )

    with unreadable(list_table_files(tables.bronze)):
        load(
            [make_trip(1, fare_amount=9.0), make_trip(2, fare_amount=7.0)],
            target=updated_target,
        )
        assert_same_rows(
            live.update_live(tables, "weekday-report"),
            tables.gold.read(),
            margin=0.0101,
        )
    maintenance.erase_trips(spark, updated_target, frame([make_trip(1)]))
    assert_same_rows(spark.table(report.name), tables.gold.read(), margin=0.0101)
    assert {report.folder, rebuilt_report.folder} < set(
        live.list_retired_folders(tables)
    )

    layers.rebuild(spark, updated_target)
    maintenance.change_rule(spark, target)
    assert not spark.catalog.tableExists(report.name)


def test_cli_preserves_landed_files_and_reports_incomplete_erasure(
    spark, target, load, restart, tmp_path, capsys
):
    def run_cli(command):
        return main([*command.split(), "--config", str(config_path)])

    config_path = tmp_path / "targets.toml"
    schema_settings = "".join(
        f'{key} = "{value}"\n'
        for key, value in vars(target).items()
        if key.endswith("_schema")
    )
    config_path.write_text(
        f'[targets.dev]\nsource_path = "{target.source.path}"\nroot = "{target.root}"\n{schema_settings}'
    )
    write_rows(tmp_path / "ids.parquet", "taxi_trips", [make_trip(1)])
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "fleet.csv").write_text(
        "2024-01-07,2024-01-08,00907,00908,2.5,12\n"
    )
    load([make_trip(1)], [make_trip(2), make_trip(3)])
    listing_path = tmp_path / "retired"
    erase_command = f"erase {tmp_path}/ids.parquet"
    for command in (
        f"ingest-csv {tmp_path}/landing",
        "compact",
        erase_command,
        f"retired-files --output {listing_path}",
    ):
        assert run_cli(command) == 0, capsys.readouterr().err
    assert_same_rows(
        spark.table(target.table_names()[0]).select("trip_id"), [(2,), (3,)]
    )
    assert spark.table(f"{target.bronze_schema}.landed_trips").count() == 1
    assert spark.read.text(str(listing_path)).isEmpty()

    restart()
    (bronze_file,) = list_table_files(layers.open_layers(spark, target).bronze)
    write_rows(tmp_path / "ids.parquet", "taxi_trips", [make_trip(2)])
    assert (
        run_cli(erase_command) == EXIT_ERASURE_INCOMPLETE
        and bronze_file.name in capsys.readouterr().err
    )
    config_path.write_text(
        config_path.read_text() + 'extra_rule = "fare_amount > 99"\n'
    )
    assert [run_cli("update"), run_cli("change-rule --compare"), run_cli("update")] == [
        1,
        0,
        0,
    ]
    assert (
        "removed_rows" in capsys.readouterr().out
        and spark.table(target.table_names()[1]).isEmpty()
    )
