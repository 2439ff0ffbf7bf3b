"""K-means clustering of trips and areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.cleaning import filter_finite
from tripflow.operators.kmeans import kmeans, nearest_centroid
from tripflow.schemas import MINUTES
from tripflow.sources.scratch import materialize

_MEASURES = {
    "miles_step": "trip_distance",
    "minutes_step": MINUTES,
    "fare_step": "fare_amount",
}
# Before clustering, trips are quantized to a grid with this many steps per standard deviation.
_STEPS_PER_STDDEV = 16
# The service day starts at this hour, so trips just after midnight count as late in the day.
_FIRST_HOUR = 5


def segment_trips(trips: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a `segment` by clustering standardized log distance, duration and fare, numbered from 1 by mean distance.

    K-means is initialized from distance quantiles and runs on the non-empty cells of a fine grid, weighted by
    trip count. This uses every trip but needs only three scans in total, rather than one per iteration.
    Trips are then assigned to the nearest centroid with a column expression, without a shuffle.
    """
    trips = filter_finite(trips)
    log_features = {name: F.log(column) for name, column in _MEASURES.items()}
    stats = trips.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in log_features.values())
    ).first()
    grid_coords = {
        name: F.rint((value - (mean or 0.0)) / (stddev or 1.0) * _STEPS_PER_STDDEV)
        for (name, value), (mean, stddev) in zip(
            log_features.items(), stats, strict=True
        )
    }
    quantized_trips = trips.withColumns(grid_coords)
    cells = materialize(
        quantized_trips.groupBy(*grid_coords)
        .agg(F.count("*").alias("weight"), F.sum("trip_distance").alias("miles"))
        .withColumn("point", F.array(*grid_coords))
    )
    centroids = kmeans(
        cells,
        _weighted_quantile_bucket(cells, "miles_step", num_segments),
        num_segments,
        tolerance=0.5,
    )
    segment = _ordered_cluster_id(cells, centroids, F.sum("miles") / F.sum("weight"))
    return quantized_trips.withColumn("point", F.array(*grid_coords)).select(
        *trips.columns, segment.alias("segment")
    )


def cluster_hourly_profiles(
    trips: DataFrame, k: int = 4, min_trips: int = 24
) -> DataFrame:
    """Cluster pickup ZIPs by their hourly trip distribution, numbering the `k` clusters by smallest ZIP.

    K-means is initialized from quantiles of mean pickup hour within the service day and runs to convergence.
    """
    hour, rides = F.col("pickup_hour"), F.col("count")
    hourly_shares = F.array(
        *(
            F.sum(F.when(hour == h, rides).otherwise(0)) / F.sum(rides)
            for h in range(24)
        )
    )
    profiles = materialize(
        trips.groupBy("pickup_zip", hour)
        .count()
        .groupBy("pickup_zip")
        .agg(
            F.sum(rides).alias("trips"),
            F.max_by(hour, F.struct(rides, -hour)).alias("peak_hour"),
            F.round(
                F.sum(F.pmod(hour - _FIRST_HOUR, 24) * rides) / F.sum(rides), 2
            ).alias("lateness"),
            hourly_shares.alias("point"),
            F.lit(1).alias("weight"),
        )
        .filter(F.isnotnull("pickup_zip") & (F.col("trips") >= min_trips))
    )
    centroids = kmeans(
        profiles, _weighted_quantile_bucket(profiles, "lateness", k), k, tolerance=1e-9
    )
    cluster = _ordered_cluster_id(profiles, centroids, F.min("pickup_zip"))
    return profiles.select("pickup_zip", "trips", "peak_hour", cluster.alias("cluster"))


def _weighted_quantile_bucket(
    points: DataFrame, column: str, num_buckets: int
) -> Column:
    """Assign points to quantile buckets of roughly equal weight. `column` must have low cardinality."""
    quantiles = [bucket / num_buckets for bucket in range(1, num_buckets + 1)]
    (boundaries,) = points.agg(F.percentile(column, quantiles, F.col("weight"))).first()
    return sum((F.col(column) > boundary).cast("int") for boundary in boundaries or [0])


def _ordered_cluster_id(
    points: DataFrame, centroids: list[list[float]], order_by: Column
) -> Column:
    """Return each `point`'s cluster ID, numbered from 1 by the ascending aggregate `order_by` over `points`."""
    cluster = nearest_centroid(F.col("point"), centroids)["cluster"]
    ranked = (
        points.groupBy(cluster.alias("cluster"))
        .agg(order_by.alias("order"))
        .orderBy("order", "cluster")
        .collect()
    )
    return F.array_position(
        F.lit([row.cluster for row in ranked]).cast("array<int>"), cluster
    ).cast("int")
