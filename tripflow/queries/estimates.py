"""Approximate queries that trade a small, documented error for bounded memory use."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.queries.inputs import read, read_areas, read_trips
from tripflow.reports import estimates
from tripflow.sources.tables import create_scratch_store


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips, cabs and routes per day to within a few percent."""
    return estimates.estimate_daily_distinct_counts(read_trips(spark, data_dir))


def approx_zip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of fare and duration per pickup ZIP to within a fraction of a percentile."""
    return estimates.estimate_quantiles_by_zip(read_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least one in 500 rides, with estimated counts."""
    return estimates.find_frequent_routes(read_trips(spark, data_dir))


def approx_rolling_active_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cabs per district over the trailing 7 and 28 days from stored daily sketches."""
    store = create_scratch_store(spark, "sketches")
    sketches = estimates.store_cab_sketches(
        read_trips(spark, data_dir), read_areas(spark, data_dir), store
    )
    return estimates.estimate_rolling_active_cabs(sketches.read())


def sampled_weekday_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rides and fares per weekday from a 10% sample."""
    return estimates.estimate_weekday_totals(read(spark, data_dir))
