"""Forecast one week of hourly pickups per district."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import HOUR, time_bucket
from tripflow.operators.areas import with_area
from tripflow.schemas import PICKUP
from tripflow.sources.scratch import materialize

HOURS_PER_WEEK = 168
HALF_LIFE_DAYS = 21
# Prior strength: a district's history outweighs the citywide weekly pattern once it has this many rides in an hour.
PRIOR_RIDES = 8
# Hourly counts are capped at this multiple of the expected count plus this many Poisson standard deviations.
BURST_FACTOR = 2
BURST_DEVIATIONS = 4


def forecast_week(
    trips: DataFrame,
    areas: DataFrame,
    start: datetime,
    burst_factor: float = BURST_FACTOR,
    burst_deviations: float = BURST_DEVIATIONS,
) -> DataFrame:
    """Return forecast and actual ride counts per district for the 168 hours from `start`.

    Only trips before `start` are used for training. The forecast is a recency-weighted mean of the same hour in
    earlier weeks, with outliers capped. Low-volume districts are shrunk towards the citywide weekly pattern.
    Set `burst_deviations` to infinity to disable outlier capping.
    """
    start_hour = time_bucket(F.lit(start), HOUR)
    hourly_counts = materialize(
        with_area(trips, areas, "pickup_zip", {"district": "district"})
        .groupBy("district", (time_bucket(PICKUP, HOUR) - start_hour).alias("hour"))
        .count()
    )
    history, exposure = _weighted_history(
        hourly_counts.filter(F.col("hour") < 0),
        _outlier_cap(burst_factor, burst_deviations),
    )
    grid = (
        areas.select("district")
        .dropna()
        .distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
        .withColumn("day", F.floor(F.col("hour") / 24))
        .join(history, ["district", "hour"], "left")
        .join(exposure, "day", "left")
        .join(hourly_counts, ["district", "hour"], "left")
        .fillna(0)
    )
    forecast = (
        F.try_divide("typical", "weeks")
        * (F.col("seen") + PRIOR_RIDES)
        / (F.col("typical") + PRIOR_RIDES)
    )
    return _with_baseline_rides(grid).select(
        "district",
        F.timestamp_seconds((start_hour + F.col("hour")) * HOUR).alias("hour_start"),
        F.col("count").alias("actual_rides"),
        F.zeroifnull(forecast).alias("forecast_rides"),
    )


def _weighted_history(
    past_counts: DataFrame, outlier_cap: Column
) -> tuple[DataFrame, DataFrame]:
    """Return ride counts (`seen`) per district and hour of week, and exposure (`weeks`) per day of week.

    Both decay exponentially with age. A day is observed if any district had rides, so a district's missing
    hours on that day count as zero.
    """
    day = F.floor(F.col("hour") / 24)
    age_days = past_counts.agg(F.max(day)).scalar() - day
    weighted = past_counts.withColumns(
        {
            "recency": F.pow(0.5, age_days / HALF_LIFE_DAYS),
            "hour": F.pmod("hour", F.lit(HOURS_PER_WEEK)),
            "day": F.pmod(day, F.lit(7)),
            "date": day,
        }
    )
    exposure = (
        weighted.select("day", "date", "recency")
        .distinct()
        .groupBy("day")
        .agg(F.sum("recency").alias("weeks"))
    )
    capped = weighted.join(exposure, "day").withColumn(
        "count", F.least("count", outlier_cap)
    )
    return (
        capped.groupBy("district", "hour").agg(
            F.sum(F.col("count") * F.col("recency")).alias("seen")
        ),
        exposure,
    )


def _outlier_cap(factor: float, num_stddevs: float) -> Column:
    """Return a cap on hourly rides based on the same hour in other weeks, or null if history is insufficient.

    This keeps one-off spikes, such as a concert or a heavily duplicated trip, from being forecast to recur weekly.
    """
    weighted_rides = F.col("count") * F.col("recency")
    other_weeks = F.col("weeks") - F.col("recency")
    other_rides = (
        F.sum(weighted_rides).over(Window.partitionBy("district", "hour"))
        - weighted_rides
    )
    expected_rides = F.when(other_weeks >= 0.5, other_rides / other_weeks)
    return factor * expected_rides + num_stddevs * F.sqrt(expected_rides + 1)


def _with_baseline_rides(grid: DataFrame) -> DataFrame:
    """Add `typical`, the expected ride count per district and hour under the citywide weekly pattern."""
    hour_window = Window.partitionBy("hour")
    district_share = F.try_divide(
        "district_seen", F.sum("district_seen").over(hour_window)
    )
    grid_with_totals = grid.withColumn(
        "district_seen", F.sum("seen").over(Window.partitionBy("district"))
    )
    return grid_with_totals.withColumn(
        "typical", F.sum("seen").over(hour_window) * district_share
    )
