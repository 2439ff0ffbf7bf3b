"""Data quality queries on the source data."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans.quarantine import split_by_validity
from tripflow.queries.inputs import (
    LEASED_TRIPS,
    TEXT_TRIPS,
    read,
    read_areas,
    read_trips,
)
from tripflow.reports import faults, quality
from tripflow.sources.tables import create_scratch_store


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid rows to separate tables, and return the invalid rows with the rules they fail."""
    _, quarantine = split_by_validity(
        read(spark, data_dir), create_scratch_store(spark, "quarantine")
    )
    return quarantine.read()


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures of each quality rule by arrival date."""
    return quality.count_rule_failures_by_arrival(read(spark, data_dir))


def cab_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cab's rate of invalid and implausible rows with the fleet's to find meters that need service."""
    return quality.count_faults_by_cab(read(spark, data_dir))


def leased_cab_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each leased cab's fault rate with the rate across all leased cabs to find worn meters."""
    return quality.count_faults_by_cab(read(spark, data_dir, LEASED_TRIPS))


def zip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw ZIPs by cleaning status, with the most frequent value for each status."""
    return quality.count_zip_statuses(
        read(spark, data_dir), read_areas(spark, data_dir)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six raw trip columns: nulls, distinct values, range and mean."""
    return quality.profile_columns(read(spark, data_dir))


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips in the source that has no primary key, ignoring formatting differences."""
    return quality.find_duplicate_groups(read(spark, data_dir, TEXT_TRIPS))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival lag of each day's trips to show when that day's metrics become reliable."""
    return quality.summarize_arrival_lags(read_trips(spark, data_dir))


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips that are too fast, too long, or too short for their pickup and dropoff areas."""
    return faults.find_implausible_trips(
        read_trips(spark, data_dir), read_areas(spark, data_dir)
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    return faults.find_fare_outliers(read_trips(spark, data_dir))


def overlapping_cab_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips by the same cab that overlap in time."""
    return faults.find_overlapping_trips(read_trips(spark, data_dir))


def weekly_fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the fare distribution."""
    return faults.compute_fare_drift(read_trips(spark, data_dir))
