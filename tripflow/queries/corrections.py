"""Queries that reconcile trip versions and sources, or export trips to downstream consumers."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.times import calendar_date, month_start
from tripflow.operators.cleaning import filter_finite, valid_trips
from tripflow.operators.metrics import metrics_by, weekday_report
from tripflow.operators.sampling import stratified_sample
from tripflow.operators.versions import get_latest_deliveries
from tripflow.plans import consolidation, corrections, exports, release
from tripflow.queries.inputs import (
    ARCHIVED_TRIPS,
    CORRECTIONS,
    TEXT_TRIPS,
    TRIPS,
    read,
    read_areas,
    read_trips,
)
from tripflow.schemas import PICKUP
from tripflow.sources.scratch import generate_scratch_path
from tripflow.sources.tables import create_scratch_store

AUDIT_INSTANT = datetime(2024, 3, 1, tzinfo=UTC)


def latest_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each trip and the number of times the trip was delivered."""
    return get_latest_deliveries(read(spark, data_dir))


def merge_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with one row per trip, then merge in the back-office updates, inserts and deletes."""
    ledger = corrections.TripLedger(create_scratch_store(spark, "ledger"))
    ledger.add_deliveries(read(spark, data_dir))
    ledger.apply(read(spark, data_dir, CORRECTIONS))
    return ledger.trips().drop("last_change_id")


def trip_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each trip with its validity period (SCD Type 2)."""
    store = create_scratch_store(spark, "history")
    return corrections.write_change_history(
        read(spark, data_dir), read(spark, data_dir, CORRECTIONS), store
    ).read()


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rides and fares per weekday before and after corrections."""
    return corrections.build_restatement(
        read(spark, data_dir), read(spark, data_dir, CORRECTIONS)
    )


def weekday_report_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = AUDIT_INSTANT
) -> DataFrame:
    """Compute the gold weekday report as of `instant` to reproduce published figures."""
    return weekday_report(
        valid_trips(read(spark, data_dir).filter(F.col("received_at") < instant))
    )


def restated_report_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = AUDIT_INSTANT
) -> DataFrame:
    """Compute the weekday report as of `instant`, with trips deduplicated and corrections known by then applied."""
    snapshot = corrections.trips_as_of(
        read(spark, data_dir), read(spark, data_dir, CORRECTIONS), instant
    )
    return weekday_report(valid_trips(snapshot))


def monthly_metrics_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the typed, text and archived sources into one cleaned table, and compare their monthly metrics."""
    sources = {
        name: read(spark, data_dir, name)
        for name in (TRIPS, TEXT_TRIPS, ARCHIVED_TRIPS)
    }
    table = consolidation.combine_sources(
        sources, create_scratch_store(spark, "sources")
    )
    return metrics_by(table.read(), "source", month_start(PICKUP).alias("pickup_month"))


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each date in the archive against the main source to validate the archive before a backfill."""
    return consolidation.reconcile(
        read(spark, data_dir), read(spark, data_dir, ARCHIVED_TRIPS)
    )


def archive_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the cleaned table with missing trips from the archive, and count existing and inserted rows per date."""
    table = consolidation.combine_sources(
        {TRIPS: read(spark, data_dir)}, create_scratch_store(spark, "backfill")
    )
    consolidation.backfill(table, read(spark, data_dir, ARCHIVED_TRIPS), ARCHIVED_TRIPS)
    is_inserted = F.col("source") == ARCHIVED_TRIPS
    return (
        table.read()
        .groupBy(calendar_date(PICKUP).alias("pickup_date"))
        .agg(
            F.count_if(~is_inserted).alias("existing_rows"),
            F.count_if(is_inserted).alias("inserted_rows"),
            F.sum("fare_amount").alias("total_fare"),
        )
    )


def trips_sorted_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all raw rows sorted by pickup weekday, and return them with their positions in the export."""
    export_dir = generate_scratch_path(spark, "export")
    exports.export_by_weekday(read(spark, data_dir), export_dir)
    return exports.read_in_export_order(spark, export_dir)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample covering every pickup ZIP, for use in development."""
    trips = filter_finite(read_trips(spark, data_dir)).select(
        "trip_id", "pickup_zip", PICKUP, "fare_amount"
    )
    return stratified_sample(trips, ["pickup_zip"], one_in=100)


def public_trip_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trips for public release, without IDs and with time and location generalized to k-anonymity (k=3)."""
    store = create_scratch_store(spark, "release")
    return release.write_release(
        read_trips(spark, data_dir), read_areas(spark, data_dir), store
    ).read()
