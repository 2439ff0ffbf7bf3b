"""Distributions of fare, distance, duration and speed, using statistics that are robust to faulty meters."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.cleaning import filter_finite
from tripflow.operators.quantiles import percentiles
from tripflow.schemas import MINUTES, SPEED, WEEKDAY
from tripflow.sources.literals import create_small_dataframe
from tripflow.sources.scratch import materialize

MEASURES = {
    "fare": "fare_amount",
    "distance": "trip_distance",
    "minutes": MINUTES,
    "speed": SPEED,
}


def summarize_fares_by_distance(trips: DataFrame, max_band: int = 20) -> DataFrame:
    """Compute ride share and fare statistics per one-mile distance band; `max_band` includes all longer trips."""
    band = F.floor(F.least("trip_distance", F.lit(max_band))).cast("int")
    band_stats = (
        filter_finite(trips)
        .groupBy(band.alias("band_miles"))
        .agg(
            F.count("*").alias("total_rides"),
            F.avg("fare_amount").alias("avg_fare"),
            F.stddev_samp("fare_amount").alias("fare_stddev"),
            (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per band.
    share = F.col("total_rides") / F.sum("total_rides").over(Window.partitionBy())
    return band_stats.select(
        "band_miles",
        "total_rides",
        share.alias("ride_share"),
        "avg_fare",
        "fare_stddev",
        "fare_per_mile",
    )


def compute_percentiles_by_weekday(trips: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentiles of each measure per pickup weekday."""
    unpivoted = filter_finite(trips).unpivot(
        WEEKDAY,
        [F.col(column).alias(name) for name, column in MEASURES.items()],
        "measure",
        "value",
    )
    quantiles = percentiles(
        unpivoted, [WEEKDAY, "measure"], "value", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return quantiles.withColumnRenamed("size", "trips")


def compute_sigma_clipped_speed(trips: DataFrame, num_stddevs: float = 3) -> DataFrame:
    """Compute mean speed per weekday, sigma clipping at `num_stddevs` until no outliers remain.

    Trips are scanned once. The retained speeds always form a contiguous range, so each iteration only aggregates
    the distinct speeds within the current bounds and collects one row per weekday to the driver.
    """
    speed_counts = materialize(filter_finite(trips).groupBy(WEEKDAY, SPEED).count())
    initial_stats = (
        speed_counts.groupBy(WEEKDAY)
        .agg(F.sum("count"), F.percentile_approx(SPEED, 0.5, 100))
        .collect()
    )
    total_rides = {day: rides for day, rides, _ in initial_stats}
    median_speeds = {day: speed for day, _, speed in initial_stats}
    ranges = [(day, -math.inf, math.inf, median_speeds[day]) for day in total_rides]
    converged = []
    while ranges:
        stats = _compute_speed_stats_in_range(speed_counts, ranges).collect()
        ranges = []
        for day, retained_rides, mean, stddev, min_speed, max_speed in stats:
            low = mean - num_stddevs * stddev
            high = mean + num_stddevs * stddev
            if min_speed < max_speed and (min_speed < low or max_speed > high):
                ranges.append(
                    (day, max(low, min_speed), min(high, max_speed), median_speeds[day])
                )
            else:
                converged.append((day, total_rides[day], retained_rides, mean, stddev))
    schema = f"{WEEKDAY} int, total_rides bigint, kept_rides bigint, clipped_speed double, speed_stddev double"
    return create_small_dataframe(trips.sparkSession, sorted(converged), schema)


def _compute_speed_stats_in_range(
    speed_counts: DataFrame, ranges: list[tuple]
) -> DataFrame:
    """Compute the ride count and the mean, standard deviation, min and max of speed within each weekday's range.

    Speeds are centred on the approximate median before squaring to avoid catastrophic cancellation.
    """
    bounds = create_small_dataframe(
        speed_counts.sparkSession,
        ranges,
        f"{WEEKDAY} int, low double, high double, typical double",
    )
    count = F.col("count")
    offset = F.col(SPEED) - F.col("typical")
    mean_offset = F.sum(count * offset) / F.sum(count)
    variance = F.sum(count * offset * offset) / F.sum(count) - mean_offset * mean_offset
    return (
        speed_counts.join(bounds, WEEKDAY)
        .filter(F.col(SPEED).between(F.col("low"), F.col("high")))
        .groupBy(WEEKDAY)
        .agg(
            F.sum(count),
            F.max("typical") + mean_offset,
            F.sqrt(F.abs(variance)),
            F.min(SPEED),
            F.max(SPEED),
        )
    )
