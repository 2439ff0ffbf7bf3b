"""Tests that streaming sources read each file exactly once, regardless of its name. All trips and files are synthetic."""

from dataclasses import replace

import pytest

from compare import assert_same_rows
from made_up import make_trip, write_rows
from tripflow.plans import layers
from tripflow.sources.inputs import ParquetSource, TableSource
from tripflow.sources.scratch import generate_unique_name
from tripflow.targets import create_scratch_target

FILE_NAMES = ["plain", "resent[1]", "{late}*", "what?"]


def write_trip_files(folder, names, first_id=0):
    for trip_id, name in enumerate(names, first_id):
        write_rows(folder / f"{name}.parquet", "taxi_trips", [make_trip(trip_id)] * 2)


def create_table_source(spark, folder, partitioned=False) -> TableSource:
    table_name = generate_unique_name("source")
    schema_ddl = spark.read.parquet(str(folder)).schema.toDDL()
    partition_clause = "PARTITIONED BY (day)" if partitioned else ""
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {partition_clause} LOCATION '{folder}'"
    )
    if partitioned:
        spark.catalog.recoverPartitions(table_name)
    return TableSource(table_name)


def read_new_rows(stream_df, checkpoint_dir) -> list:
    rows = []
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(checkpoint_dir)
    ).trigger(availableNow=True)
    writer.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    ).start().awaitTermination()
    return rows


@pytest.mark.parametrize("partitioned", [False, True])
@pytest.mark.parametrize("in_catalog", [False, True])
def test_glob_characters_in_file_names_do_not_duplicate_rows(
    spark, tmp_path, in_catalog, partitioned
):
    folder = tmp_path / "fleet 3"
    write_trip_files(folder / "day=7" if partitioned else folder, FILE_NAMES)
    source = (
        create_table_source(spark, folder, partitioned)
        if in_catalog
        else ParquetSource(str(folder))
    )
    streamed_rows = read_new_rows(source.stream(spark), tmp_path / "progress")
    assert sorted(row.trip_id for row in streamed_rows) == sorted(
        [*range(len(FILE_NAMES))] * 2
    )
    assert sorted(streamed_rows) == sorted(source.read(spark).collect())


def test_stream_skips_non_partition_subfolders(spark, tmp_path):
    write_trip_files(tmp_path / "source", FILE_NAMES[:2])
    (tmp_path / "source" / "incoming").mkdir()
    (tmp_path / "source" / "incoming" / "half.parquet").write_text("not Parquet yet")
    streamed_rows = read_new_rows(
        ParquetSource(str(tmp_path / "source")).stream(spark), tmp_path / "progress"
    )
    assert sorted(row.trip_id for row in streamed_rows) == [0, 0, 1, 1]


def test_bronze_matches_catalog_source_after_each_incremental_load(spark, tmp_path):
    write_trip_files(tmp_path / "source", FILE_NAMES[:2])
    source = create_table_source(spark, tmp_path / "source")
    tables = layers.open_layers(
        spark,
        replace(create_scratch_target(spark, source), root=str(tmp_path / "lake")),
    )
    layers.stream_bronze(tables)
    assert_same_rows(tables.bronze.read(), source.read(spark))

    write_trip_files(tmp_path / "source", FILE_NAMES[2:], first_id=2)
    layers.stream_bronze(tables)
    assert_same_rows(tables.bronze.read(), source.read(spark))
