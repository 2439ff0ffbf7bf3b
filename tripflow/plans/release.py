"""Anonymize trips for public release by generalizing time and location to achieve k-anonymity."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import DAY, HOUR, time_bucket
from tripflow.operators.areas import with_districts
from tripflow.operators.joins import join_salted
from tripflow.schemas import PICKUP, ROUTE
from tripflow.sources.scratch import materialize
from tripflow.sources.tables import Store, Table

MIN_TRIPS = 3

# Generalization levels from finest to coarsest: (time bucket in seconds, pickup and dropoff location columns).
LEVELS = {
    "zip": (HOUR, ROUTE),
    "district": (HOUR, ("pickup_district", "dropoff_district")),
    "city": (DAY, ()),
}


def anonymize_trips(
    trips: DataFrame, areas: DataFrame, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Drop IDs and generalize each trip to the finest time and location shared by at least `min_trips` distinct trips.

    Each level considers only trips not released at a finer level; trips left after the last level are suppressed.
    Levels are assigned using one row per hour and route with at most `min_trips` trip IDs, which is enough to tell
    whether any union of these rows meets the threshold. The trips are joined to the level assignments only once.
    """
    bucketed_trips = trips.select(
        "trip_id",
        *ROUTE,
        time_bucket(PICKUP, HOUR).alias("hour"),
        "trip_distance",
        "fare_amount"
    )
    bucketed_trips = bucketed_trips.withColumn("cell", F.struct("hour", *ROUTE))
    row_number = F.row_number().over(Window.partitionBy("cell").orderBy("trip_id"))
    capped_ids = (
        bucketed_trips.select("cell", "trip_id")
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= min_trips)
    )
    cells = (
        capped_ids.groupBy("cell")
        .agg(F.collect_list("trip_id").alias("ids"))
        .select("cell", "cell.*", "ids")
    )
    pending_cells = materialize(with_districts(cells, areas))
    assignments = []

    for level, (bucket_seconds, location_names) in LEVELS.items():
        period_start = F.timestamp_seconds(
            F.floor(F.col("hour") * HOUR / bucket_seconds) * bucket_seconds
        ).alias("period_start")
        location_cols = [F.col(name) for name in location_names] or [
            F.lit(None).cast("string")
        ] * 2
        group_key = F.struct(
            period_start,
            location_cols[0].alias("pickup_place"),
            location_cols[1].alias("dropoff_place"),
        ).alias("group")
        group_members = pending_cells.select(group_key, F.explode("ids").alias("id"))
        group_sizes = group_members.groupBy("group").agg(
            F.count_distinct("id").alias("n")
        )
        cells_with_counts = materialize(
            pending_cells.select("*", group_key).join(group_sizes, "group")
        )
        assignments.append(
            cells_with_counts.filter(F.col("n") >= min_trips).select(
                "cell", F.lit(level).alias("detail"), "group.*"
            )
        )
        pending_cells = cells_with_counts.filter(F.col("n") < min_trips).drop(
            "group", "n"
        )

    measures = bucketed_trips.select("cell", "trip_distance", "fare_amount")
    anonymized_trips = join_salted(
        measures, reduce(DataFrame.union, assignments), ["cell"]
    )
    return anonymized_trips.select(
        "detail",
        "period_start",
        "pickup_place",
        "dropoff_place",
        "trip_distance",
        "fare_amount",
    )


def write_release(
    trips: DataFrame, areas: DataFrame, store: Store, min_trips: int = MIN_TRIPS
) -> Table:
    """Write the anonymized trips, including only the columns that may be published."""
    table = store.table(
        "public_trips",
        "Trips without ids, with time and place coarsened for outside use.",
    )
    table.overwrite(anonymize_trips(trips, areas, min_trips))
    return table
