"""Readers for the input tables in a data directory, each a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.cleaning import valid_trips
from tripflow.sources.inputs import ParquetSource

TRIPS = "taxi_trips"
TEXT_TRIPS = "taxi_trips_text"
ARCHIVED_TRIPS = "taxi_trips_archive"
LEASED_TRIPS = "taxi_trips_leased"
CORRECTIONS = "trip_corrections"
AREAS = "zip_areas"


def source(data_dir: str, table_name: str = TRIPS) -> ParquetSource:
    """Return the Parquet source for a table in `data_dir`, defaulting to the main trips table."""
    return ParquetSource(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def read(spark: SparkSession, data_dir: str, table_name: str = TRIPS) -> DataFrame:
    """Read a table's raw rows."""
    return spark.read.parquet(source(data_dir, table_name).path)


def stream(spark: SparkSession, data_dir: str, table_name: str = TRIPS) -> DataFrame:
    """Read a table as a streaming DataFrame."""
    return source(data_dir, table_name).stream(spark)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the main source, returning only valid trips."""
    return valid_trips(read(spark, data_dir))


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ZIP area lookup table."""
    return read(spark, data_dir, AREAS)
