"""Reports on routes, which are ordered pairs of valid pickup and dropoff ZIPs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.measures import speed_mph
from tripflow.functions.times import HOUR, MINUTE, epoch_seconds, time_bucket
from tripflow.operators.areas import with_area, with_districts
from tripflow.operators.cleaning import filter_valid_routes
from tripflow.operators.joins import join_salted
from tripflow.operators.metrics import metrics_by
from tripflow.operators.quantiles import medians
from tripflow.operators.scans import assign_overlapping_blocks, with_running_aggregates
from tripflow.schemas import DROPOFF, MINUTES, PICKUP, ROUTE, WEEKDAY
from tripflow.sources.scratch import materialize

BLOCK_SECONDS = 6 * HOUR


def compute_origin_destination_metrics(trips: DataFrame) -> DataFrame:
    """Compute trip metrics per route, including the ride count of the reverse route."""
    two_way_rides = F.sum("total_rides").over(
        Window.partitionBy(F.least(*ROUTE), F.greatest(*ROUTE))
    )
    rides = F.col("total_rides")
    return_rides = F.when(F.col("pickup_zip") == F.col("dropoff_zip"), rides).otherwise(
        two_way_rides - rides
    )
    return filter_valid_routes(metrics_by(trips, *ROUTE)).withColumn(
        "return_rides", return_rides
    )


def find_top_destinations(
    trips: DataFrame, areas: DataFrame, top_n: int = 3
) -> DataFrame:
    """Find the `top_n` most frequent destinations per pickup ZIP, with their area names and ride shares."""
    origin_window = Window.partitionBy("pickup_zip")
    ranked = (
        filter_valid_routes(trips)
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("rides"))
        .withColumn(
            "destination_rank",
            F.row_number().over(origin_window.orderBy(F.desc("rides"), "dropoff_zip")),
        )
        .withColumn("ride_share", F.col("rides") / F.sum("rides").over(origin_window))
        .filter(F.col("destination_rank") <= top_n)
    )
    enriched = with_area(ranked, areas, "dropoff_zip", {"dropoff_area": "area_name"})
    return enriched.select(
        "pickup_zip",
        "destination_rank",
        "dropoff_zip",
        "dropoff_area",
        "rides",
        "ride_share",
    )


def summarize_district_flows(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate rides, fares and overall speed by pickup and dropoff district; unknown districts are kept as null."""
    return (
        with_districts(trips, areas)
        .groupBy("pickup_district", "dropoff_district")
        .agg(
            F.count("*").alias("total_rides"),
            F.sum("fare_amount").alias("total_fare"),
            speed_mph(F.sum("trip_distance"), F.sum(MINUTES)).alias("overall_mph"),
        )
    )


def compute_congestion_index(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Compute the median ratio of trip duration to the route's median duration, per hour of the week."""
    hour_of_week = [WEEKDAY, "pickup_hour"]
    durations = filter_valid_routes(trips).select(*ROUTE, *hour_of_week, MINUTES)
    route_medians = materialize(
        medians(durations, ROUTE, MINUTES).filter(F.col("size") >= min_trips)
    )
    joined = join_salted(
        durations,
        route_medians,
        ROUTE,
        route_medians.withColumnRenamed("size", "count"),
    )
    ratios = joined.withColumn("ratio", F.col(MINUTES) / F.col("median"))
    return medians(ratios, hour_of_week, "ratio").withColumnsRenamed(
        {"size": "trips", "median": "congestion_index"}
    )


def compute_poolable_share(
    trips: DataFrame, max_gap_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute the share of trips per pickup ZIP that start within `max_gap_seconds` of another on the same route.

    To avoid a self-join, trips are counted per route and second, and each row is compared only with the nearest
    earlier and later rows that have a different trip ID. These are the rows on either side of its run, where a run
    is a sequence of a route's consecutive rows that all contain the same single trip ID.
    """
    single_trip_id = F.when(F.min("trip_id") == F.max("trip_id"), F.min("trip_id"))
    counts = (
        filter_valid_routes(trips)
        .groupBy(*ROUTE, epoch_seconds(PICKUP).alias("second"))
        .agg(F.count("*").alias("trips"), single_trip_id.alias("only_id"))
    )
    block_seconds = max(BLOCK_SECONDS, max_gap_seconds)
    blocks = assign_overlapping_blocks(
        counts, "second", block_seconds, back=max_gap_seconds, ahead=max_gap_seconds
    )

    route_window = Window.partitionBy(*ROUTE, "block").orderBy("second")
    is_run_start = ~(
        F.lag("only_id").over(route_window) == F.col("only_id")
    ).eqNullSafe(True)
    runs = blocks.withColumns(
        {
            "run_start": F.when(is_run_start, F.col("second")),
            "previous_run_end": F.when(
                is_run_start, F.lag("second").over(route_window)
            ),
        }
    )
    previous_run_end = F.last("previous_run_end", ignorenulls=True).over(route_window)
    # Use lead over the same window, since a different ordering would sort and buffer all of a task's rows again.
    next_run_start = F.expr("lead(run_start) IGNORE NULLS").over(route_window)
    gap = F.least(F.col("second") - previous_run_end, next_run_start - F.col("second"))
    is_poolable = F.isnull("only_id") | (gap <= max_gap_seconds)
    return (
        runs.withColumn("poolable", F.when(is_poolable, F.col("trips")).otherwise(0))
        .filter("is_home")
        .groupBy("pickup_zip")
        .agg(F.sum("trips").alias("trips"), F.sum("poolable").alias("poolable"))
        .withColumn("poolable_share", F.col("poolable") / F.col("trips"))
    )


def with_previous_duration(trips: DataFrame) -> DataFrame:
    """As-of join each trip with a valid route to the latest trip on that route completed by its pickup time.

    Ties go to the shorter trip. Pickups and dropoffs form one timeline per route, in which the latest dropoff is
    forward-filled. Trips are joined back afterwards, so any number of them may share a route and timestamp.
    """
    routed = filter_valid_routes(trips).select(
        "trip_id", *ROUTE, PICKUP, DROPOFF, F.col(MINUTES).alias("minutes")
    )
    endpoints = F.array(
        F.struct(
            F.col(PICKUP).alias("at"), F.lit(None).cast("double").alias("finished_in")
        ),
        F.struct(F.col(DROPOFF).alias("at"), F.col("minutes").alias("finished_in")),
    )
    timeline = materialize(
        routed.select(*ROUTE, F.inline(endpoints))
        .groupBy(*ROUTE, "at")
        .agg(
            F.min("finished_in").alias("finished_in"),
            F.count_if(F.isnull("finished_in")).alias("pickups"),
        )
    )
    aggregates = {
        "previous_dropoff": (F.max, F.when(F.isnotnull("finished_in"), F.col("at"))),
        "previous_minutes": (
            lambda minutes: F.max_by(minutes, "previous_dropoff"),
            "finished_in",
        ),
    }
    as_of_pickup = (
        with_running_aggregates(
            timeline, ROUTE, ["at"], aggregates, block=time_bucket("at", BLOCK_SECONDS)
        )
        .filter(F.col("pickups") > 0)
        .select(*ROUTE, F.col("at").alias(PICKUP), *aggregates)
    )
    key_counts = timeline.select(
        *ROUTE, F.col("at").alias(PICKUP), F.col("pickups").alias("count")
    )
    return join_salted(routed, as_of_pickup, [*ROUTE, PICKUP], key_counts).select(
        "trip_id", *ROUTE, PICKUP, "minutes", "previous_dropoff", "previous_minutes"
    )
