"""Clean raw trip records. All steps are narrow transformations (no shuffle) and support batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripflow.functions.measures import is_finite, minutes_between, speed_mph
from tripflow.functions.rules import (
    DEFAULT_FIT_LIMITS,
    FitLimits,
    is_plausible,
    passes_rules,
)
from tripflow.functions.times import UTC, day_of_week, hour_of_day, cast_to_timestamp
from tripflow.functions.zips import clean_zip
from tripflow.schemas import DROPOFF, MINUTES, PICKUP, ROUTE, SILVER_SCHEMA, SPEED


def with_parsed_times(
    rows: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF
) -> DataFrame:
    """Set both standard time columns from timestamp, timestamp_ntz or string input; malformed strings become null."""
    source_fields = {PICKUP: rows.schema[pickup], DROPOFF: rows.schema[dropoff]}
    parsed = rows.withColumns(
        {
            name: cast_to_timestamp(F.col(field.name), field.dataType)
            for name, field in source_fields.items()
        }
    )
    string_cols = [
        name
        for name, field in source_fields.items()
        if isinstance(field.dataType, StringType)
    ]
    return _with_pushdown_barrier(parsed, string_cols) if string_cols else parsed


def with_clean_zips(rows: DataFrame) -> DataFrame:
    """Normalize the pickup and dropoff ZIPs to digits, or null if invalid."""
    return rows.withColumns({name: clean_zip(F.col(name)) for name in ROUTE})


def with_duration(
    rows: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF
) -> DataFrame:
    """Add the signed duration in minutes between two timestamp columns."""
    return rows.withColumn(MINUTES, minutes_between(pickup, dropoff))


def with_speed(
    rows: DataFrame, miles: str = "trip_distance", minutes: str = MINUTES
) -> DataFrame:
    """Add the signed speed in miles per hour."""
    return rows.withColumn(SPEED, speed_mph(miles, minutes))


def with_time_features(
    rows: DataFrame, time: str = PICKUP, prefix: str = "pickup", zone: str = UTC
) -> DataFrame:
    """Add `<prefix>_hour` and `<prefix>_day_of_week`, derived from a timestamp column."""
    return rows.withColumns(
        {
            f"{prefix}_hour": hour_of_day(time, zone),
            f"{prefix}_day_of_week": day_of_week(time, zone),
        }
    )


def enrich(raw_df: DataFrame, zone: str = UTC) -> DataFrame:
    """Cast raw columns to the silver schema's types and add derived columns, preserving all rows and columns."""
    numeric_cols = {
        name: F.col(name).try_cast("double")
        for name in ("trip_distance", "fare_amount")
    }
    return (
        with_parsed_times(raw_df)
        .withColumns(numeric_cols)
        .transform(with_clean_zips)
        .transform(with_duration)
        .transform(with_speed)
        .transform(with_time_features, zone=zone)
    )


def filter_valid(rows: DataFrame) -> DataFrame:
    """Keep rows that pass all data quality rules."""
    return rows.filter(passes_rules())


def filter_finite(trips: DataFrame) -> DataFrame:
    """Drop trips whose fare or distance is NaN or infinite, which statistics and models cannot use."""
    return trips.filter(is_finite("fare_amount") & is_finite("trip_distance"))


def filter_plausible(
    trips: DataFrame, limits: FitLimits = DEFAULT_FIT_LIMITS
) -> DataFrame:
    """Keep trips suitable for model training: those with finite values within `limits`."""
    return filter_finite(trips).filter(is_plausible(limits))


def filter_valid_routes(trips: DataFrame) -> DataFrame:
    """Keep trips whose pickup and dropoff ZIPs are both non-null."""
    return _with_pushdown_barrier(trips, ROUTE).dropna(subset=list(ROUTE))


def valid_trips(raw_df: DataFrame, zone: str = UTC) -> DataFrame:
    """Return valid trips, cleaned and enriched, keeping any extra source columns."""
    return filter_valid(enrich(raw_df, zone))


def to_silver(raw_df: DataFrame, zone: str = UTC) -> DataFrame:
    """Return valid trips projected to the silver schema."""
    return valid_trips(raw_df, zone).select(SILVER_SCHEMA.names)


def _with_pushdown_barrier(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on expensive columns without changing the data.

    Spark inlines a column's expression into each filter that uses it, so the quality rules alone would parse
    a timestamp string four more times. Filters on a generator's output cannot be pushed below it, while filters
    on other columns still reach the scan.
    """
    packed = rows.withColumn("_packed", F.explode(F.array(F.struct(*columns))))
    return packed.withColumns({name: F.col("_packed")[name] for name in columns}).drop(
        "_packed"
    )
