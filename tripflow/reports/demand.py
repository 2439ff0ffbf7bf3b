"""Demand by time and location. Trips are pre-aggregated, so window sizes depend on the calendar, not trip volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import (
    DAY_NAMES,
    calendar_date,
    day_name,
    day_of_week,
    hour_of_day,
    hour_start,
)
from tripflow.operators.areas import with_area
from tripflow.operators.metrics import MEAN_COLUMNS, metrics_by
from tripflow.schemas import DROPOFF, PICKUP, WEEKDAY
from tripflow.sources.scratch import materialize


def daily_trend(trips: DataFrame) -> DataFrame:
    """Compute daily trip metrics with a rolling 7-day ride count and a week-over-week ride ratio."""
    daily = metrics_by(trips, calendar_date(PICKUP).alias("pickup_date"))
    # An unpartitioned window is safe here because there is only one row per date.
    date_window = Window.orderBy(F.unix_date("pickup_date"))
    return daily.withColumns(
        {
            "rides_7d": F.sum("total_rides").over(date_window.rangeBetween(-6, 0)),
            "rides_week_ratio": F.col("total_rides")
            / F.max("total_rides").over(date_window.rangeBetween(-7, -7)),
        }
    )


def weekday_hour_grid(trips: DataFrame) -> DataFrame:
    """Pivot ride counts by weekday for all 24 hours and add each hour's busiest day."""
    day_columns = [name.lower() for name in DAY_NAMES]
    counts = trips.groupBy("pickup_hour").agg(
        *(
            F.count_if(F.col(WEEKDAY) == weekday).alias(name)
            for weekday, name in enumerate(day_columns, start=1)
        )
    )
    hours = trips.sparkSession.range(0, 24, numPartitions=1).select(
        F.col("id").cast("int").alias("pickup_hour")
    )
    max_rides = F.greatest(*day_columns)
    peak_day = F.when(
        max_rides > 0, day_name(F.array_position(F.array(*day_columns), max_rides))
    )
    return (
        hours.join(counts, "pickup_hour", "left")
        .fillna(0)
        .withColumn("peak_day", peak_day)
    )


def district_cube(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute trip metrics by pickup district, weekday and hour, including all subtotals.

    `rollup_level` is a bitmask of the rolled-up dimensions: 4 for district, 2 for weekday and 1 for hour.
    The cube expands its input eightfold, so trips are pre-aggregated by ZIP, weekday and hour.
    """
    zip_totals = trips.groupBy("pickup_zip", WEEKDAY, "pickup_hour").agg(
        F.count("*").alias("rides"),
        *(F.sum(column).alias(column) for column in MEAN_COLUMNS.values()),
    )
    dimensions = ("district", WEEKDAY, "pickup_hour")
    cube = (
        with_area(zip_totals, areas, "pickup_zip", {"district": "district"})
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.sum("rides").alias("total_rides"),
            F.sum("fare_amount").alias("total_fare"),
            *(
                (F.sum(column) / F.sum("rides")).alias(name)
                for name, column in MEAN_COLUMNS.items()
            ),
        )
    )
    return cube.select(
        "rollup_level", *dimensions, "total_rides", "total_fare", *MEAN_COLUMNS
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) per ZIP and hour of day, with a running total from midnight."""
    endpoints = F.array(
        F.struct(
            F.col("pickup_zip").alias("zip"), hour_of_day(PICKUP).alias("hour_of_day")
        ),
        F.struct(
            F.col("dropoff_zip").alias("zip"), hour_of_day(DROPOFF).alias("hour_of_day")
        ),
    )
    return (
        trips.select(F.posexplode(endpoints).alias("side", "end"))
        .select("side", "end.*")
        .dropna(subset="zip")
        .groupBy("zip", "hour_of_day")
        .agg(
            F.count_if(F.col("side") == 0).alias("pickups"),
            F.count_if(F.col("side") == 1).alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
        .withColumn(
            "running_inflow",
            F.sum("net_inflow").over(Window.partitionBy("zip").orderBy("hour_of_day")),
        )
    )


def daily_series(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Return zero-filled rides and fares for every listed area and service date, with consecutive `idle_days`."""
    daily = materialize(
        trips.groupBy(
            F.col("pickup_zip").alias("zip"), calendar_date(PICKUP).alias("pickup_date")
        ).agg(F.count("*").alias("rides"), F.sum("fare_amount").alias("total_fare"))
    )
    service_dates = daily.select(F.array_sort(F.collect_set("pickup_date"))).scalar()
    calendars = areas.select("zip", service_dates.alias("dates"))
    date_spine = calendars.select(
        "zip", F.posexplode("dates").alias("day", "pickup_date")
    )
    last_active_day = F.max(F.when(F.col("rides") > 0, F.col("day"))).over(
        Window.partitionBy("zip").orderBy("day")
    )
    return (
        date_spine.join(daily, ["zip", "pickup_date"], "left")
        .withColumns({name: F.zeroifnull(name) for name in ("rides", "total_fare")})
        .withColumn("idle_days", F.col("day") - F.coalesce(last_active_day, F.lit(-1)))
        .drop("day")
    )


def detect_demand_spikes(
    trips: DataFrame, min_rides: int = 3, num_stddevs: float = 4
) -> DataFrame:
    """Find clock hours in which a ZIP's pickups far exceed its baseline for that hour of the week.

    The baseline is the mean over all dates of that weekday with service in any ZIP, so hours without pickups count
    as zero. Counts are assumed to be Poisson distributed, so the standard deviation is the square root of the mean.
    """
    hourly = materialize(
        trips.groupBy("pickup_zip", hour_start(PICKUP).alias("hour_start")).agg(
            F.count("*").alias("rides")
        )
    ).withColumn("weekday", day_of_week("hour_start"))
    service_date_counts = hourly.groupBy("weekday").agg(
        F.count_distinct(calendar_date("hour_start")).alias("dates")
    )
    hour_of_week_window = Window.partitionBy(
        "pickup_zip", "weekday", hour_of_day("hour_start")
    )
    rides = F.col("rides")
    expected = F.col("expected_rides")
    return (
        hourly.dropna(subset="pickup_zip")
        .withColumn("all_rides", F.sum("rides").over(hour_of_week_window))
        .filter(rides >= min_rides)
        .join(service_date_counts, "weekday")
        .select(
            "pickup_zip",
            "hour_start",
            "rides",
            (F.col("all_rides") / F.col("dates")).alias("expected_rides"),
        )
        .filter(rides > expected + num_stddevs * F.sqrt(expected))
    )
