"""Column names and schemas for the bronze, silver and gold tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
MINUTES = "trip_duration_minutes"
SPEED = "avg_speed_mph"
WEEKDAY = "pickup_day_of_week"
ROUTE = ("pickup_zip", "dropoff_zip")

# Required columns for every source. Types may differ between sources, and extra columns are allowed.
TRIP_COLUMNS = (PICKUP, DROPOFF, *ROUTE, "trip_distance", "fare_amount")

BRONZE_DESCRIPTION = "Trips exactly as the source delivered them."
SILVER_DESCRIPTION = "Valid trips with parsed times, clean ZIPs, duration, speed, pickup hour and weekday."
GOLD_DESCRIPTION = (
    "Rides, total fare and mean distance, fare and speed for each day of the week."
)

SILVER_SCHEMA = (
    StructType()
    .add(PICKUP, TimestampType())
    .add(DROPOFF, TimestampType())
    .add("pickup_zip", StringType())
    .add("dropoff_zip", StringType())
    .add("trip_distance", DoubleType())
    .add("fare_amount", DoubleType())
    .add(MINUTES, DoubleType())
    .add(SPEED, DoubleType())
    .add("pickup_hour", IntegerType())
    .add(WEEKDAY, IntegerType())
)

GOLD_SCHEMA = (
    StructType()
    .add(WEEKDAY, IntegerType())
    .add("day_name", StringType())
    .add("total_rides", LongType())
    .add("total_fare", DoubleType())
    .add("avg_distance", DoubleType())
    .add("avg_fare", DoubleType())
    .add("avg_speed", DoubleType())
)


def get_column_types(schema: StructType) -> list[tuple[str, str]]:
    """Return (name, type) pairs in column order, ignoring nullability because Parquet does not preserve it."""
    return [(field.name, field.dataType.simpleString()) for field in schema]
