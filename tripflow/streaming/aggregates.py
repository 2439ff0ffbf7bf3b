"""Streaming aggregates, maintained in Spark's state store and written to a table after each micro-batch.

None uses a watermark: trips arrive weeks late, and a single bad timestamp in 2031 would advance the watermark
past all real trips. The state still stays small because it has one row per key, not per trip. Windows
never close, so their state is kept on disk in RocksDB rather than on the executor heap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.measures import speed_mph
from tripflow.functions.rules import fails, passes_rules
from tripflow.functions.times import UTC, month_start
from tripflow.operators.areas import with_area
from tripflow.operators.cleaning import enrich, valid_trips
from tripflow.operators.merging import upsert
from tripflow.operators.metrics import weekday_report
from tripflow.schemas import DROPOFF, GOLD_DESCRIPTION, MINUTES, PICKUP
from tripflow.session import setting
from tripflow.sources.sinks import prepare_sink_table, process_batches
from tripflow.sources.tables import Store, Table

ALERT_MIN_REJECTED = 3
ALERT_RATE_DENOMINATOR = 10
CAB_BUCKETS = 8

_STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def update_weekday_report(
    raw: DataFrame, store: Store, zone: str = UTC, extra_rule: str = "true"
) -> DataFrame:
    """Update the weekday report incrementally; the state holds unrounded sums and counts."""
    table = store.table("live_weekday_metrics", GOLD_DESCRIPTION)
    report_df = weekday_report(valid_trips(raw, zone).filter(extra_rule))
    prepare_sink_table(table, report_df)
    process_batches(
        report_df, table, lambda batch_df, _: table.overwrite(batch_df), "complete"
    )
    return table.read()


def update_hourly_demand(raw: DataFrame, store: Store) -> DataFrame:
    """Update ride counts and total fares per pickup ZIP over one-hour tumbling windows."""
    demand_df = (
        valid_trips(raw)
        .groupBy(F.window(PICKUP, "1 hour"), "pickup_zip")
        .agg(F.count("*").alias("rides"), F.sum("fare_amount").alias("total_fare"))
    )
    table = store.table(
        "hourly_zip_demand", "Rides and fares per pickup ZIP and hour.", "month"
    )
    return _upsert_window_aggregate(demand_df, table, ["pickup_zip"])


def update_district_speed(
    raw: DataFrame, areas_df: DataFrame, store: Store
) -> DataFrame:
    """Update overall speed per pickup district over one-hour dropoff windows that slide every 15 minutes."""
    speeds_df = (
        with_area(valid_trips(raw), areas_df, "pickup_zip", {"district": "district"})
        .dropna(subset="district")
        .groupBy(F.window(DROPOFF, "1 hour", "15 minutes"), "district")
        .agg(
            F.count("*").alias("rides"),
            speed_mph(F.sum("trip_distance"), F.sum(MINUTES)).alias("overall_mph"),
        )
    )
    table = store.table(
        "district_speed",
        "Rides and overall speed per district and sliding hour.",
        "month",
    )
    return _upsert_window_aggregate(speeds_df, table, ["district"])


def update_reject_rates(raw: DataFrame, store: Store) -> DataFrame:
    """Update the reject rate per arrival hour, flagging an alert when both the rate and the count are high."""
    total_count = F.col("total_rows")
    rejected_count = F.col("rejected_rows")
    rates_df = (
        enrich(raw)
        .groupBy(F.window("received_at", "1 hour"))
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(fails(passes_rules())).alias("rejected_rows"),
        )
        .withColumn("reject_rate", rejected_count / total_count)
        .withColumn(
            "alert",
            (rejected_count >= ALERT_MIN_REJECTED)
            & (rejected_count * ALERT_RATE_DENOMINATOR > total_count),
        )
    )
    table = store.table("reject_rates", "Rejected rows per hour of arrival.", "month")
    return _upsert_window_aggregate(rates_df, table, [])


def update_cab_states(raw: DataFrame, store: Store) -> DataFrame:
    """Update each cab's totals and latest trip, chosen by dropoff time rather than arrival time."""
    last_trip = F.struct(
        F.col(DROPOFF).alias("last_dropoff"),
        F.col("trip_id").alias("last_trip_id"),
        F.col("dropoff_zip").alias("last_zip"),
    )
    states_df = (
        valid_trips(raw)
        .dropna(subset="cab_id")
        .groupBy("cab_id")
        .agg(
            F.count("*").alias("trips"),
            F.sum("fare_amount").alias("total_fare"),
            F.max(last_trip).alias("last"),
        )
        .select(
            "cab_id",
            "trips",
            "total_fare",
            "last.last_trip_id",
            "last.last_dropoff",
            "last.last_zip",
        )
    )
    table = store.table(
        "cab_states", "Totals and last known position of each cab.", "bucket"
    )
    return _upsert_aggregate(
        states_df, table, ["cab_id"], F.pmod(F.hash("cab_id"), F.lit(CAB_BUCKETS))
    )


def _upsert_window_aggregate(
    windowed_df: DataFrame, table: Table, keys: Sequence[str]
) -> DataFrame:
    aggregate_df = windowed_df.select(
        F.col("window.start").alias("window_start"), "*"
    ).drop("window")
    spark = windowed_df.sparkSession
    with setting(
        spark,
        _STATE_STORE_PROVIDER_SETTING,
        spark.conf.get(_STATE_STORE_PROVIDER_SETTING, _ROCKSDB_PROVIDER),
    ):
        return _upsert_aggregate(
            aggregate_df, table, ["window_start", *keys], month_start("window_start")
        )


def _upsert_aggregate(
    aggregate_df: DataFrame, table: Table, keys: Sequence[str], partition_expr: Column
) -> DataFrame:
    """Upsert the rows updated by each micro-batch into `table`. Replaying a batch is idempotent."""
    updates_df = aggregate_df.withColumn(table.partition, partition_expr)
    prepare_sink_table(table, updates_df)
    process_batches(
        updates_df, table, lambda batch_df, _: upsert(table, batch_df, keys), "update"
    )
    return table.read().drop(table.partition)
