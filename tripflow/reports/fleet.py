"""Fleet activity reports: peak concurrency, shifts, wait times and empty legs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import DAY, HOUR, MINUTE, calendar_date, epoch_seconds
from tripflow.operators.areas import with_districts, with_straight_miles
from tripflow.operators.intervals import daily_peak_concurrency
from tripflow.operators.scans import assign_overlapping_blocks
from tripflow.operators.sessions import sessionize
from tripflow.schemas import DROPOFF, MINUTES, PICKUP, ROUTE


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each date's peak number of concurrent trips, measured at pickups, and when it was first reached."""
    return daily_peak_concurrency(trips, PICKUP, DROPOFF).select(
        calendar_date("peak_at").alias("pickup_date"),
        F.col("peak").alias("peak_trips"),
        "peak_at",
    )


def sessionize_shifts(trips: DataFrame, max_gap_seconds: int = 2 * HOUR) -> DataFrame:
    """Sessionize each cab's trips into shifts, splitting on gaps longer than `max_gap_seconds`."""
    intervals = trips.dropna(subset="cab_id").select(
        "cab_id",
        F.col(PICKUP).alias("shift_start"),
        F.col(DROPOFF).alias("shift_end"),
        F.lit(1).alias("trips"),
        F.col("fare_amount").alias("total_fare"),
        F.col(MINUTES).alias("trip_minutes"),
    )
    sum_columns = ["trips", "total_fare", "trip_minutes"]
    return sessionize(
        intervals, ["cab_id"], "shift_start", "shift_end", max_gap_seconds, sum_columns
    )


def summarize_waits_by_dropoff_zip(
    trips: DataFrame, max_wait_seconds: int = 2 * HOUR
) -> DataFrame:
    """Count dropoffs per ZIP followed by the cab's next pickup within `max_wait_seconds`, and average the wait."""
    followed_dropoffs = F.when(F.col("wait") <= max_wait_seconds, F.col("dropoffs"))
    return (
        _with_next_pickup(trips, max_wait_seconds)
        .groupBy("dropoff_zip")
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.zeroifnull(F.sum(followed_dropoffs)).alias("followed"),
            (_weighted_mean("wait", followed_dropoffs) / MINUTE).alias(
                "avg_wait_minutes"
            ),
        )
    )


def summarize_empty_legs(
    trips: DataFrame, areas: DataFrame, max_wait_seconds: int = 2 * HOUR
) -> DataFrame:
    """Summarize legs without a passenger, from a cab's dropoff district to its next pickup district.

    Waits longer than `max_wait_seconds` are treated as breaks and excluded. Distance is measured between area
    centres and averaged over the legs where both are known. Unknown districts are kept as null.
    """
    legs = _with_next_pickup(trips, max_wait_seconds).filter(
        F.col("wait") <= max_wait_seconds
    )
    leg_count = F.col("dropoffs")
    return (
        with_districts(with_straight_miles(legs, areas), areas)
        .groupBy(
            F.col("dropoff_district").alias("from_district"),
            F.col("pickup_district").alias("to_district"),
        )
        .agg(
            F.sum(leg_count).alias("legs"),
            (_weighted_mean("wait", leg_count) / MINUTE).alias("avg_wait_minutes"),
            _weighted_mean("straight_miles", leg_count).alias("avg_straight_miles"),
        )
    )


def _with_next_pickup(trips: DataFrame, max_wait_seconds: int) -> DataFrame:
    """Count `dropoffs` per cab, second and ZIP, adding the next pickup's `pickup_zip` and the `wait` in seconds.

    Both are accurate when the next pickup is within `max_wait_seconds`; otherwise `wait` exceeds it or is null.
    """
    is_pickup = F.col("is_pickup")
    endpoints = F.array(
        F.struct(epoch_seconds(PICKUP).alias("second"), F.lit(True).alias("is_pickup")),
        F.struct(
            epoch_seconds(DROPOFF).alias("second"), F.lit(False).alias("is_pickup")
        ),
    )
    events = (
        trips.dropna(subset="cab_id")
        .select("cab_id", *ROUTE, F.inline(endpoints))
        .groupBy(
            "cab_id",
            "second",
            is_pickup,
            F.when(~is_pickup, F.col("dropoff_zip")).alias("dropoff_zip"),
        )
        .agg(F.count("*").alias("dropoffs"), F.min("pickup_zip").alias("pickup_zip"))
    )
    blocks = assign_overlapping_blocks(
        events, "second", max(DAY, max_wait_seconds), back=0, ahead=max_wait_seconds
    )
    # In descending time order, the running minimum pickup time is the next pickup; the frame includes ties.
    descending_window = Window.partitionBy("cab_id", "block").orderBy(F.desc("second"))
    pickup_second = F.when(is_pickup, F.col("second"))
    return blocks.withColumns(
        {
            "wait": F.min(pickup_second).over(descending_window) - F.col("second"),
            "pickup_zip": F.min_by("pickup_zip", pickup_second).over(descending_window),
        }
    ).filter(F.col("is_home") & ~is_pickup)


def _weighted_mean(column: str, weight: Column) -> Column:
    return F.sum(F.col(column) * weight) / F.sum(F.when(F.isnotnull(column), weight))
