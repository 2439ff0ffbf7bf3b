"""Queries for the individual cleaning steps and the metrics derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import cleaning, metrics
from tripflow.queries.inputs import ARCHIVED_TRIPS, TEXT_TRIPS, read, read_trips
from tripflow.schemas import DROPOFF, MINUTES, PICKUP, ROUTE, SPEED, WEEKDAY

LOCAL_ZONE = "America/Chicago"


def gold_weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekday report from the raw trips in a single scan, without writing any layer."""
    return metrics.weekday_report(read_trips(spark, data_dir))


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silver rows from the raw trips without writing any layer."""
    return cleaning.to_silver(read(spark, data_dir))


def silver_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archive, which has numeric ZIPs and timezone-naive timestamps, to the silver schema."""
    return cleaning.to_silver(read(spark, data_dir, ARCHIVED_TRIPS))


def parse_trip_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp string with its parsed value, which is null if parsing fails."""
    raw_timestamps = (
        read(spark, data_dir, TEXT_TRIPS)
        .select(PICKUP, DROPOFF)
        .toDF("pickup_text", "dropoff_text")
    )
    return cleaning.with_parsed_times(raw_timestamps, "pickup_text", "dropoff_text")


def clean_trip_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned ZIPs for each row."""
    zips = read(spark, data_dir).select(
        "trip_id", *(F.col(name).alias(f"raw_{name}") for name in ROUTE), *ROUTE
    )
    return cleaning.with_clean_zips(zips)


def trip_duration_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed duration and speed of each row; zero or negative values indicate faulty meters."""
    trips_with_duration = cleaning.with_duration(
        cleaning.with_parsed_times(read(spark, data_dir))
    )
    return cleaning.with_speed(trips_with_duration).select(
        "trip_id", "trip_distance", MINUTES, SPEED
    )


def dropoff_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, weekday number and day name from each dropoff timestamp."""
    dropoffs = cleaning.with_parsed_times(read(spark, data_dir)).select(
        "trip_id", DROPOFF
    )
    return metrics.with_day_name(
        cleaning.with_time_features(dropoffs, DROPOFF, "dropoff"), "dropoff_day_of_week"
    )


def metrics_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip metrics by pickup weekday, unrounded for downstream calculations."""
    return metrics.metrics_by(read_trips(spark, data_dir), WEEKDAY)


def metrics_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip metrics by pickup hour."""
    return metrics.metrics_by(read_trips(spark, data_dir), "pickup_hour")


def metrics_by_pickup_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip metrics by cleaned pickup ZIP; invalid ZIPs form a single group."""
    return metrics.metrics_by(read_trips(spark, data_dir), "pickup_zip")


def unfiltered_weekday_metrics(
    spark: SparkSession, data_dir: str, precision: int = 3
) -> DataFrame:
    """Compute the weekday report over all rows, including invalid ones, to show the effect of the quality rules."""
    return metrics.weekday_report(cleaning.enrich(read(spark, data_dir)), precision)


def weekday_report_local_time(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute the weekday report in a local time zone, accounting for daylight saving time."""
    return metrics.weekday_report(cleaning.valid_trips(read(spark, data_dir), zone))
