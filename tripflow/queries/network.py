"""Graph queries on the network of trips between areas."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.queries.inputs import read_areas, read_trips
from tripflow.reports import network


def zip_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's PageRank in the passenger flow graph."""
    return network.compute_area_pagerank(
        read_trips(spark, data_dir), read_areas(spark, data_dir)
    )


def fastest_zip_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest typical travel time from the busiest area to every reachable area."""
    return network.find_fastest_paths(
        read_trips(spark, data_dir), read_areas(spark, data_dir)
    )


def zip_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into catchments by linking each area to its most frequent destination."""
    return network.find_catchments(
        read_trips(spark, data_dir), read_areas(spark, data_dir)
    )


def zip_flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service zones (communities) that partition the trip graph at least as well as the official districts."""
    return network.detect_service_zones(
        read_trips(spark, data_dir), read_areas(spark, data_dir)
    )


def balanced_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides per route, scaled to account for trips with only one valid ZIP."""
    return network.balance_od_matrix(read_trips(spark, data_dir))
