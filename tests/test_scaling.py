"""Tests for query plan shape, which determines how jobs scale to data volumes too large to test directly."""

import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, assert_same_rows, rows_of
from made_up import (
    SUNDAY,
    make_correction,
    make_edge_case_tables,
    make_trip,
    write_rows,
    write_tables,
)
from tripflow.operators import joins
from tripflow.operators.cleaning import to_silver
from tripflow.operators.intervals import find_overlapping_pairs
from tripflow.plans.corrections import TripLedger
from tripflow.queries import all_queries
from tripflow.queries.crosscheck import expected_sql
from tripflow.queries.inputs import TEXT_TRIPS, TRIPS, read
from tripflow.sources import files
from tripflow.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)

QUERIES = all_queries()


@pytest.fixture
def plan(capsys, configure):
    """Return a function that captures a DataFrame's physical plan as text."""
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("table", [TRIPS, TEXT_TRIPS])
def test_cleaning_runs_in_one_stage_with_predicate_pushdown(
    spark, small_data, plan, table
):
    plan_text = plan(to_silver(read(spark, small_data, table)))
    assert "Exchange" not in plan_text and "Python" not in plan_text
    assert set(re.findall(r"\*\((\d+)\)", plan_text)) == {"1"}
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan_text).group(1)
    assert (
        "GreaterThan(fare_amount,0.0)" in pushed_filters
        and "GreaterThan(trip_distance,0.0)" in pushed_filters
    )


def test_each_timestamp_string_is_parsed_once(spark, small_data, plan):
    plan_text = plan(to_silver(read(spark, small_data, TEXT_TRIPS)))
    assert plan_text.count("T00:00:00Z") == 2


def test_weekday_report_prunes_columns_and_aggregates_before_shuffle(
    spark, small_data, plan
):
    plan_text = plan(QUERIES["gold_weekday_report"](spark, small_data))
    columns = re.findall(
        r"(\w+):\w+", re.search(r"ReadSchema: struct<(.*?)>", plan_text).group(1)
    )
    assert columns == [
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "trip_distance",
        "fare_amount",
    ]
    assert plan_text.index("Exchange hashpartitioning") < plan_text.index(
        "partial_count"
    )


def test_latest_versions_use_aggregation_instead_of_window(spark, small_data, plan):
    plan_text = plan(QUERIES["latest_trip_versions"](spark, small_data))
    assert "partial_max" in plan_text and "Window" not in plan_text


def test_pooling_lookback_and_lookahead_share_one_sort(spark, small_data, plan):
    plan_text = plan(QUERIES["poolable_trips"](spark, small_data))
    assert len(re.findall(r"\bSort \[", plan_text)) == 1


def test_pooling_is_exact_when_block_exceeds_window_buffer(spark, configure, tmp_path):
    configure("spark.sql.windowExec.buffer.in.memory.threshold", 16)
    # Synthetic data: each trip is redelivered with pickups up to 20 minutes later, across three blocks of one route.
    pickups = [
        (trip_id, 1300 * trip_id + 10 * copy)
        for trip_id in range(40)
        for copy in range(1 + trip_id * 37 % 120)
    ]
    rows = [
        make_trip(trip_id, SUNDAY + timedelta(seconds=second))
        for trip_id, second in pickups
    ]
    poolable = sum(
        any(
            other_id != trip_id and abs(other_second - second) <= 300
            for other_id, other_second in pickups
        )
        for trip_id, second in pickups
    )
    assert 0 < poolable < len(rows)
    result = QUERIES["poolable_trips"](spark, write_tables(tmp_path, taxi_trips=rows))
    assert rows_of(result.select("trips", "poolable")) == [(len(rows), poolable)]


@pytest.mark.parametrize(
    "name",
    [
        "district_flows",
        "route_fare_outliers",
        "overlapping_cab_trips",
        "zip_daily_demand_series",
    ],
)
def test_queries_use_equi_joins_and_work_without_broadcast(
    spark, configure, odd_data, plan, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    result = QUERIES[name](spark, odd_data)
    assert not re.search("Broadcast|Cartesian", plan(result))
    assert_matches_sql(result, odd_data, expected_sql(name))


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    skewed_key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    df = spark.range(0, 3000, numPartitions=16).select(skewed_key.alias("key"))
    lookup = spark.range(2000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined = joins.join_salted(df, lookup, ["key"], df.groupBy("key").count())
    assert_same_rows(joined, df.join(lookup, "key"))
    hot_key_counts = Counter(
        partition
        for key, partition in rows_of(joined.select("key", F.spark_partition_id()))
        if key == 0
    )
    assert max(hot_key_counts.values()) < 500


@pytest.fixture(scope="module")
def hot_data(tmp_path_factory):
    """Write skewed synthetic tables: a third of the rows, across many files, share one ID, cab, route and hour."""
    folder = tmp_path_factory.mktemp("hot")
    tables = make_edge_case_tables()
    start = datetime(2024, 3, 11, 8)
    hot_rows = [
        make_trip(
            7, start + timedelta(seconds=n % 900), 600 + n // 900, fare_amount=9.5
        )
        for n in range(1500)
    ]
    rows = tables.pop("taxi_trips") + hot_rows
    write_tables(folder, **tables)
    (folder / "taxi_trips.parquet").unlink()
    for part in range(12):
        write_rows(
            folder / "taxi_trips.parquet" / f"{part}.parquet",
            "taxi_trips",
            rows[part::12],
        )
    return str(folder)


@pytest.mark.parametrize(
    ("name", "module"),
    [
        ("route_fare_outliers", "reports.faults"),
        ("hourly_congestion_index", "reports.routes"),
        ("overlapping_cab_trips", "operators.intervals"),
        ("stream_match_corrections", "streaming.histories"),
        ("correction_risk_scores", "models.risk"),
        ("public_trip_release", "plans.release"),
    ],
)
def test_joins_split_hot_key_across_partitions(
    spark, configure, monkeypatch, hot_data, name, module
):
    expected = rows_of(QUERIES[name](spark, hot_data))
    max_partition_shares = []

    def join_and_record_skew(rows, lookup, keys, *args, **kwargs):
        joined = joins.join_salted(rows, lookup, keys, *args, **kwargs)
        partition_counts = (
            joined.groupBy(*keys, F.spark_partition_id()).count().groupBy(*keys)
        )
        key_counts = partition_counts.agg(
            F.sum("count").alias("total"), F.max("count").alias("most")
        ).orderBy(F.desc("total"))
        max_partition_shares.extend(
            row.most / row.total for row in key_counts.take(1) if row.total >= 900
        )
        return joined

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.files.maxPartitionBytes", "64k")
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(f"tripflow.{module}.join_salted", join_and_record_skew)
    assert_same_rows(QUERIES[name](spark, hot_data), expected, margin=1e-5)
    assert max_partition_shares and max(max_partition_shares) < 0.6


@pytest.mark.parametrize("name", ["trip_segments", "dropoff_district_imputation"])
def test_small_model_is_applied_without_nested_loop_join(spark, small_data, plan, name):
    plan_text = plan(QUERIES[name](spark, small_data))
    assert "NestedLoop" not in plan_text and (
        name != "trip_segments" or "Exchange" not in plan_text
    )


def test_intervals_with_same_label_are_never_paired(spark):
    # A self-join of these intervals would take 40 billion comparisons.
    start = F.col("id") % 500
    same_label = spark.range(200_000).select(
        F.lit(1), F.lit(7), start, start + 1000 + F.col("id") / 500
    )
    intervals = same_label.union(spark.range(1).selectExpr("1", "8", "0", "100")).toDF(
        "cab", "trip", "start", "end"
    )
    assert rows_of(find_overlapping_pairs(intervals, ["cab"], "trip")) == [
        (1, 7, 8, 100)
    ]


def test_materialized_results_are_read_from_shared_folder(spark):
    (file,) = materialize(spark.range(0, 5, numPartitions=1)).inputFiles()
    assert Path(file.removeprefix("file:")).is_relative_to(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_only_temporary_folders_from_current_run_can_be_removed(spark, tmp_path):
    with pytest.raises(PermissionError):
        files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_ledger_scans_each_trip_once_and_joins_only_changed_partitions(
    frame, store, plan
):
    ledger = TripLedger(store, ids_per_block=10)
    ledger.add_deliveries(frame([make_trip(trip_id) for trip_id in (1, 11, 12, 21)]))
    changes = [
        make_correction(trip_id, make_trip(trip_id, fare_amount=3.0), SUNDAY)
        for trip_id in (11, 13)
    ]
    ledger.apply(frame(changes, "trip_corrections"))
    scans = re.findall(
        r"FileScan parquet \S+trip_ledger\[(.*?)\].*PartitionFilters: \[(.*?)\]",
        plan(ledger.trips()),
    )
    unchanged_filters, changed_filters = (
        filters for columns, filters in scans if "fare_amount" in columns
    )
    assert (
        "NOT" in unchanged_filters
        and "NOT" not in changed_filters
        and all("= 1)" in filters for _, filters in scans)
    )
    changed = ledger.trips().filter("fare_amount = 3").select("trip_id", "outcome")
    assert_same_rows(changed, [(11, "updated"), (13, "inserted")])
    assert ledger.trips().count() == 5


def test_duplicate_rows_in_one_partition_are_written_by_multiple_tasks(
    spark, store, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    table = store.table("repeats", "One row, delivered many times.", "day")
    df = spark.range(400_000, numPartitions=8).select(
        F.sign("id").cast("int").alias("day"), F.lit(9.5).alias("fare")
    )
    table.overwrite(table.clustered(df))
    rows_per_file = table.read().groupBy("day", F.input_file_name()).count().collect()
    assert (
        sum(row["count"] for row in rows_per_file) == 400_000
        and max(row["count"] for row in rows_per_file) <= 100_000
    )
    assert [row["count"] for row in rows_per_file if row.day == 0] == [1]
