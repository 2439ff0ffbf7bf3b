"""Standard trip metrics by any grouping key, and the weekday report stored in the gold table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import day_name
from tripflow.schemas import GOLD_SCHEMA, SPEED, WEEKDAY

# Maps each mean to its source column. Speed is averaged over trips, not total distance divided by total time.
MEAN_COLUMNS = {
    "avg_distance": "trip_distance",
    "avg_fare": "fare_amount",
    "avg_speed": SPEED,
}


def metrics_by(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the ride count, total fare, and mean distance, fare and speed per key.

    Each task shuffles one partially aggregated row per key, so skewed keys add no extra cost.
    """
    return trips.groupBy(*keys).agg(
        F.count("*").alias("total_rides"),
        F.sum("fare_amount").alias("total_fare"),
        *(F.avg(column).alias(name) for name, column in MEAN_COLUMNS.items()),
    )


def with_day_name(rows: DataFrame, weekday: str = WEEKDAY) -> DataFrame:
    """Add a `day_name` column derived from the weekday number."""
    return rows.withColumn("day_name", day_name(F.col(weekday)))


def round_metrics(metrics: DataFrame, precision: int = 2) -> DataFrame:
    """Round the total fare and the means to `precision` decimal places, with ties rounded away from zero."""
    return metrics.withColumns(
        {name: F.round(name, precision) for name in ("total_fare", *MEAN_COLUMNS)}
    )


def sort_by_weekday(rows: DataFrame, weekday: str = WEEKDAY) -> DataFrame:
    """Sort rows from Sunday to Saturday, with nulls first."""
    return rows.orderBy(F.asc_nulls_first(weekday))


def weekday_report(trips: DataFrame, precision: int = 2) -> DataFrame:
    """Return one row of metrics per pickup weekday, labelled with the day name and sorted by weekday."""
    return (
        metrics_by(trips, WEEKDAY)
        .transform(with_day_name)
        .transform(round_metrics, precision)
        .select(GOLD_SCHEMA.names)
        .transform(sort_by_weekday)
    )
