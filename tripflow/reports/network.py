"""Graph analytics with areas as nodes. Trips are aggregated to one row per route before any algorithm iterates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.areas import filter_between_known_areas, with_area
from tripflow.operators.cleaning import filter_valid_routes
from tripflow.operators.communities import refine_communities
from tripflow.operators.graphs import page_rank, pointer_components, shortest_paths
from tripflow.operators.quantiles import medians
from tripflow.schemas import MINUTES, ROUTE
from tripflow.sources.scratch import materialize

_ITERATIONS_PER_PASS = 5


def compute_area_pagerank(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute each area's PageRank on the passenger flow graph, with edges weighted by ride count."""
    return page_rank(_build_flow_edges(trips, areas)).withColumnRenamed("node", "zip")


def find_fastest_paths(
    trips: DataFrame, areas: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Find the shortest travel time from the busiest area to each reachable area, using median route durations."""
    routes = materialize(
        medians(filter_between_known_areas(trips, areas), ROUTE, MINUTES).toDF(
            "src", "dst", "size", "weight"
        )
    )
    busiest = (
        routes.groupBy("src")
        .agg(F.sum("size").alias("pickups"))
        .orderBy(F.desc("pickups"), "src")
        .first()
    )
    origin = F.lit(busiest.src if busiest else None).cast("string")
    origins = (
        routes.filter(F.col("src") == origin)
        .select(F.col("src").alias("node"))
        .distinct()
    )
    return shortest_paths(routes.filter(F.col("size") >= min_trips), origins).select(
        F.col("node").alias("zip"),
        origin.alias("origin_zip"),
        F.col("distance").alias("travel_minutes"),
    )


def find_catchments(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Link each area to its most frequent destination and return the connected components as catchments."""
    top_destinations = (
        _build_flow_edges(trips, areas)
        .groupBy(F.col("src").alias("node"))
        .agg(F.min_by("dst", F.struct(-F.col("weight"), "dst")).alias("favourite"))
    )
    pointers = (
        areas.select(F.col("zip").alias("node"))
        .join(top_destinations, "node", "left")
        .select("node", F.coalesce("favourite", "node").alias("next"))
    )
    return pointer_components(pointers).toDF("zip", "catchment", "catchment_size")


def detect_service_zones(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Find zones that most trips stay within, using community detection seeded with the official districts."""
    edges = _build_flow_edges(trips, areas)
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("node"), "weight")
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("trip_ends"))
    seed_label = F.coalesce(
        F.concat(F.lit("district "), "district"), F.concat(F.lit("zip "), "node")
    )
    districts = with_area(nodes, areas, "node", {"district": "district"}).select(
        "node", seed_label.alias("community")
    )
    zones = refine_communities(edges, districts)
    zone_names = zones.groupBy("community").agg(F.min("node").alias("name"))
    assignments = nodes.join(zones, "node").join(zone_names, "community")
    return assignments.select(
        F.col("node").alias("zip"), "trip_ends", F.col("name").alias("community")
    )


def balance_od_matrix(trips: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Scale the origin-destination matrix to account for trips with only one valid ZIP.

    Uses iterative proportional fitting. Each cell is its observed ride count multiplied by a pickup ZIP factor
    and a dropoff ZIP factor, so only the factors need updating between iterations.
    """
    counts = materialize(
        trips.groupBy(*ROUTE).agg(F.count("*").alias("observed_rides"))
    )
    cells = filter_valid_routes(counts)
    target = F.sum("observed_rides").alias("target")
    marginals = {
        side: counts.join(cells.select(side), side, "left_semi")
        .groupBy(side)
        .agg(target)
        for side in ROUTE
    }
    total_pickups, total_dropoffs = (
        marginals[side].agg(F.sum("target")).scalar() for side in ROUTE
    )
    cells = materialize(
        cells.join(
            marginals["pickup_zip"].withColumnRenamed("target", "pickup_zip_target"),
            "pickup_zip",
        )
        .join(marginals["dropoff_zip"], "dropoff_zip")
        .withColumn(
            "dropoff_zip_target", F.col("target") * (total_pickups / total_dropoffs)
        )
        .drop("target")
    )

    def fit_factors(side: str, other_side: str, other_factors: DataFrame) -> DataFrame:
        scaled_total = F.sum(F.col("observed_rides") * F.col(f"{other_side}_factor"))
        factor = F.max(f"{side}_target") / scaled_total
        return (
            cells.join(other_factors, other_side)
            .groupBy(side)
            .agg(factor.alias(f"{side}_factor"))
        )

    dropoff_factors = cells.select(
        "dropoff_zip", F.lit(1.0).alias("dropoff_zip_factor")
    ).distinct()
    for iteration in range(1, num_iterations + 1):
        pickup_factors = fit_factors("pickup_zip", "dropoff_zip", dropoff_factors)
        if iteration % _ITERATIONS_PER_PASS == 0 or iteration == num_iterations:
            pickup_factors = materialize(pickup_factors)
        dropoff_factors = fit_factors("dropoff_zip", "pickup_zip", pickup_factors)

    balanced_rides = (
        F.col("observed_rides")
        * F.col("pickup_zip_factor")
        * F.col("dropoff_zip_factor")
    )
    return (
        cells.join(pickup_factors, "pickup_zip")
        .join(dropoff_factors, "dropoff_zip")
        .select(*ROUTE, "observed_rides", balanced_rides.alias("balanced_rides"))
    )


def _build_flow_edges(trips: DataFrame, areas: DataFrame) -> DataFrame:
    route_counts = filter_between_known_areas(trips.groupBy(*ROUTE).count(), areas)
    return materialize(
        route_counts.select(*ROUTE, "count").toDF("src", "dst", "weight")
    )
