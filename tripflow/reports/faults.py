"""Reports on anomalous trips that pass the quality rules, and on drift in the fare distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.rules import MAX_PLAUSIBLE_MINUTES, MAX_PLAUSIBLE_MPH
from tripflow.functions.times import epoch_seconds, week_start
from tripflow.operators.areas import with_straight_miles
from tripflow.operators.cleaning import filter_finite, filter_valid_routes
from tripflow.operators.intervals import find_overlapping_pairs
from tripflow.operators.joins import join_salted
from tripflow.operators.quantiles import values_at_ranks
from tripflow.operators.scans import with_running_aggregates
from tripflow.schemas import DROPOFF, MINUTES, PICKUP, ROUTE, SPEED
from tripflow.sources.scratch import materialize

MIN_STRAIGHT_LINE_RATIO = 0.5


def find_implausible_trips(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Find trips with an excessive speed or duration, or a distance too short to connect their two areas."""
    too_short = (
        F.col("trip_distance") < F.col("straight_miles") * MIN_STRAIGHT_LINE_RATIO
    )
    return (
        with_straight_miles(filter_finite(trips), areas)
        .select(
            "trip_id",
            "trip_distance",
            F.col(MINUTES).alias("minutes"),
            "straight_miles",
            (F.col(SPEED) > MAX_PLAUSIBLE_MPH).alias("too_fast"),
            (F.col(MINUTES) > MAX_PLAUSIBLE_MINUTES).alias("too_long"),
            too_short.eqNullSafe(True).alias("too_short"),
        )
        .filter(F.col("too_fast") | F.col("too_long") | F.col("too_short"))
    )


def find_fare_outliers(
    trips: DataFrame, min_trips: int = 12, iqr_multiplier: float = 3
) -> DataFrame:
    """Find trips whose fare is more than `iqr_multiplier` interquartile ranges outside their route's quartiles."""
    fares = filter_valid_routes(filter_finite(trips)).select(
        "trip_id", *ROUTE, "fare_amount"
    )
    ranks = {
        "q1": lambda size: F.ceil(size / 4),
        "q3": lambda size: F.ceil(3 * size / 4),
    }
    quartiles = materialize(
        values_at_ranks(fares, ROUTE, "fare_amount", ranks).filter(
            F.col("size") >= min_trips
        )
    )
    fare = F.col("fare_amount")
    q1 = F.col("q1")
    q3 = F.col("q3")
    return (
        join_salted(
            fares, quartiles, ROUTE, quartiles.withColumnRenamed("size", "count")
        )
        .filter(
            (fare > q3 + iqr_multiplier * (q3 - q1))
            | (fare < q1 - iqr_multiplier * (q3 - q1))
        )
        .select(*fares.columns, "q1", "q3")
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Find pairs of distinct trips from the same cab that overlap in time."""
    intervals = trips.dropna(subset="cab_id").select(
        "cab_id",
        "trip_id",
        epoch_seconds(PICKUP).alias("start"),
        epoch_seconds(DROPOFF).alias("end"),
    )
    return find_overlapping_pairs(intervals, ["cab_id"], "trip_id")


def compute_fare_drift(trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each week's fares and the previous week's."""
    fare_counts = (
        filter_finite(trips)
        .groupBy(week_start(PICKUP).alias("week"), "fare_amount")
        .count()
    )
    # Each week appears in two comparisons: once as the current week and once as the previous week.
    week, count = F.col("week"), F.col("count")
    paired_counts = materialize(
        fare_counts.withColumn(
            "week_start", F.explode(F.array(week, F.date_add(week, 7)))
        )
        .groupBy("week_start", "fare_amount")
        .agg(
            F.sum(F.when(week == F.col("week_start"), count).otherwise(0)).alias(
                "current"
            ),
            F.sum(F.when(week < F.col("week_start"), count).otherwise(0)).alias(
                "previous"
            ),
        )
    )
    sample_sizes = (
        paired_counts.groupBy("week_start")
        .agg(F.sum("current").alias("trips"), F.sum("previous").alias("previous_trips"))
        .filter((F.col("trips") > 0) & (F.col("previous_trips") > 0))
    )
    aggregates = {name: (F.sum, name) for name in ("current", "previous")}
    cumulative_counts = with_running_aggregates(
        paired_counts, ["week_start"], ["fare_amount"], aggregates
    )
    cdf_diff = F.abs(
        F.col("current") / F.col("trips") - F.col("previous") / F.col("previous_trips")
    )
    return (
        cumulative_counts.join(materialize(sample_sizes), "week_start")
        .groupBy("week_start", "trips", "previous_trips")
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )
