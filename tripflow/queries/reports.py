"""Queries on demand, routes, the fleet and the distribution of fares."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.queries.inputs import read_areas, read_trips
from tripflow.reports import demand, distributions, fleet, routes


def daily_metrics_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trip metrics with a trailing 7-day window and a week-over-week ratio."""
    return demand.daily_trend(read_trips(spark, data_dir))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ride counts into a matrix of pickup hour by weekday."""
    return demand.weekday_hour_grid(read_trips(spark, data_dir))


def metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip metrics by district, weekday and hour, including all subtotals."""
    return demand.district_cube(
        read_trips(spark, data_dir), read_areas(spark, data_dir)
    )


def zip_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow per ZIP to show cab surpluses and shortages over the day."""
    return demand.net_flow(read_trips(spark, data_dir))


def zip_daily_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series for each area in the lookup table, with its zero-ride streaks."""
    return demand.daily_series(read_trips(spark, data_dir), read_areas(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a ZIP's pickups were far above its baseline."""
    return demand.detect_demand_spikes(read_trips(spark, data_dir))


def route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip metrics by route, including the ride count for the reverse route."""
    return routes.compute_origin_destination_metrics(read_trips(spark, data_dir))


def top_destinations_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most frequent destinations for each pickup ZIP."""
    return routes.find_top_destinations(
        read_trips(spark, data_dir), read_areas(spark, data_dir)
    )


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rides, fares and overall speed between districts."""
    return routes.summarize_district_flows(
        read_trips(spark, data_dir), read_areas(spark, data_dir)
    )


def hourly_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trip slowdown relative to route baselines for each hour of the week."""
    return routes.compute_congestion_index(read_trips(spark, data_dir))


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each ZIP's rides that had another ride on the same route within five minutes."""
    return routes.compute_poolable_share(read_trips(spark, data_dir))


def last_route_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with the duration of the last completed trip on its route, an estimate available at pickup."""
    return routes.with_previous_duration(read_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day, for fleet sizing."""
    return fleet.compute_peak_concurrency(read_trips(spark, data_dir))


def cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cab's trips into shifts, with earnings and occupied time."""
    return fleet.sessionize_shifts(read_trips(spark, data_dir))


def wait_for_next_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cab idle time between a dropoff and the next pickup, by dropoff ZIP."""
    return fleet.summarize_waits_by_dropoff_zip(read_trips(spark, data_dir))


def empty_leg_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count, duration and distance of empty legs from one district to the next pickup in another."""
    return fleet.summarize_empty_legs(
        read_trips(spark, data_dir), read_areas(spark, data_dir)
    )


def distance_band_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip frequency and fare per mile by distance band."""
    return distributions.summarize_fares_by_distance(read_trips(spark, data_dir))


def weekday_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians and tail percentiles of fare, distance, duration and speed per weekday."""
    return distributions.compute_percentiles_by_weekday(read_trips(spark, data_dir))


def clipped_weekday_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed per weekday after removing outliers by sigma clipping."""
    return distributions.compute_sigma_clipped_speed(read_trips(spark, data_dir))
