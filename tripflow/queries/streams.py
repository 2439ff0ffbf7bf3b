"""Queries that run a streaming job over all available input and return its stored result."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.cleaning import valid_trips
from tripflow.plans.corrections import TripLedger
from tripflow.queries.inputs import CORRECTIONS, read, read_areas, stream
from tripflow.schemas import DROPOFF, PICKUP
from tripflow.sources.tables import create_scratch_store
from tripflow.streaming import aggregates, histories


def stream_gold_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weekday report incrementally, without rereading earlier trips."""
    return aggregates.update_weekday_report(
        stream(spark, data_dir), create_scratch_store(spark, "totals")
    )


def stream_hourly_zip_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming rides and fares by pickup ZIP and clock hour."""
    return aggregates.update_hourly_demand(
        stream(spark, data_dir), create_scratch_store(spark, "demand")
    )


def stream_sliding_district_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic speed per district over a one-hour window that slides every 15 minutes."""
    store = create_scratch_store(spark, "speed")
    return aggregates.update_district_speed(
        stream(spark, data_dir), read_areas(spark, data_dir), store
    )


def stream_reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row rejection rate per arrival hour and flag hours with a high rate."""
    return aggregates.update_reject_rates(
        stream(spark, data_dir), create_scratch_store(spark, "rejects")
    )


def stream_cab_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each cab's running totals and last known position."""
    return aggregates.update_cab_states(
        stream(spark, data_dir), create_scratch_store(spark, "cabs")
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered trips, regardless of how late a duplicate arrives."""
    return histories.drop_redeliveries(
        stream(spark, data_dir), create_scratch_store(spark, "deliveries")
    )


def stream_cab_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cab's trips, splitting on gaps of more than 90 minutes between pickups."""
    return histories.update_cab_sessions(
        stream(spark, data_dir), create_scratch_store(spark, "sessions")
    )


def stream_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections stream into the trip ledger and return the valid trips."""
    ledger = TripLedger(create_scratch_store(spark, "ledger"))
    ledger.add_deliveries(read(spark, data_dir))
    histories.apply_corrections(stream(spark, data_dir, CORRECTIONS), ledger)
    return valid_trips(ledger.trips()).select(
        "trip_id", PICKUP, DROPOFF, "trip_distance", "fare_amount", "last_change_id"
    )


def stream_match_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join corrections to the preceding deliveries and report the fare change and correction delay."""
    store = create_scratch_store(spark, "matches")
    return histories.match_corrections(
        stream(spark, data_dir), stream(spark, data_dir, CORRECTIONS), store
    )
