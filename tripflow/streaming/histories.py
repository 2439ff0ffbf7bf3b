"""Streaming jobs that must retain per-trip state indefinitely.

A state store cannot hold that much, and it sends all rows for a key to one task. These jobs keep their state
in a table instead: each micro-batch is reduced, then combined with only the partitions that it can affect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    epoch_seconds,
    time_bucket,
    week_start,
)
from tripflow.operators.cleaning import valid_trips
from tripflow.operators.joins import join_salted
from tripflow.operators.merging import append_missing, merge, publish_staged, upsert
from tripflow.operators.sessions import sessionize
from tripflow.operators.versions import IDS_PER_BLOCK, effective_changes, trip_block
from tripflow.plans.corrections import TripLedger
from tripflow.schemas import PICKUP, TRIP_COLUMNS
from tripflow.sources import files
from tripflow.sources.scratch import materialized
from tripflow.sources.sinks import prepare_sink_table, process_batches
from tripflow.sources.tables import Store, Table

SESSION_GAP_SECONDS = 90 * MINUTE

# A correction matches a delivery if it was made within these bounds before or after the delivery's arrival.
MATCH_SECONDS_BEFORE = HOUR
MATCH_SECONDS_AFTER = 7 * DAY
_MATCH_SECONDS = MATCH_SECONDS_BEFORE + MATCH_SECONDS_AFTER
_MATCH_KEYS = ["trip_id", "period"]


def drop_redeliveries(
    raw: DataFrame, store: Store, ids_per_block: int = IDS_PER_BLOCK
) -> DataFrame:
    """Deduplicate and append trips, regardless of how late a duplicate arrives.

    The deduplication key is the trip ID plus the six trip columns. Replaying a batch is idempotent.
    """
    table = _get_first_deliveries_table(store)
    deliveries_df = raw.select(
        "trip_id", *TRIP_COLUMNS, trip_block(ids_per_block).alias("trip_block")
    )
    prepare_sink_table(table, deliveries_df)
    process_batches(
        deliveries_df,
        table,
        lambda batch_df, _: append_missing(table, batch_df, "trip_id"),
    )
    return table.read().drop("trip_block")


def purge_from_dedup_state(store: Store, trip_ids_df: DataFrame) -> None:
    """Delete the given trip IDs from the `drop_redeliveries` table, rewriting only the affected partitions."""
    table = _get_first_deliveries_table(store)
    publish_staged(table)
    if not any(files.iter_parquet_files(store.spark, table.location)):
        return

    def get_rows_to_purge() -> DataFrame:
        return table.read().join(trip_ids_df, "trip_id", "left_semi")

    if not get_rows_to_purge().isEmpty():
        merge(
            table,
            get_rows_to_purge(),
            lambda stored_df, _: stored_df.join(trip_ids_df, "trip_id", "left_anti"),
        )
        # A merge does not overwrite partitions that would become empty, so move those out of the table.
        purged_folder = table.new_aside_folder()
        schema = table.read().schema
        for (block,) in (
            get_rows_to_purge().select(table.partition).distinct().collect()
        ):
            files.move(
                store.spark,
                *(
                    f"{folder}/{table.partition}={block}"
                    for folder in (table.location, purged_folder)
                ),
            )
        table.declare(schema)


def update_cab_sessions(
    raw: DataFrame, store: Store, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Update each cab's activity sessions; a late trip may extend a session or merge two.

    Stored sessions are split at week boundaries, so a batch rewrites only the weeks that contain its trips.
    The returned DataFrame merges sessions across those boundaries.
    """
    table = store.table(
        "cab_sessions",
        "Each cab's spells of activity, cut at the start of each week.",
        "week",
    )
    cab_week_keys = ("cab_id", "week")
    intervals_df = (
        valid_trips(raw)
        .dropna(subset="cab_id")
        .select(
            "cab_id",
            week_start(PICKUP).alias("week"),
            F.col(PICKUP).alias("first_pickup"),
            F.col(PICKUP).alias("last_pickup"),
            F.lit(1).cast("bigint").alias("trips"),
            F.col("fare_amount").alias("total_fare"),
        )
    )

    def build_sessions(df: DataFrame, *keys: str) -> DataFrame:
        return sessionize(
            df,
            keys,
            "first_pickup",
            "last_pickup",
            gap_seconds,
            ["trips", "total_fare"],
        )

    def merge_sessions(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return build_sessions(stored_df.unionByName(new_df), *cab_week_keys)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(
            table,
            build_sessions(batch_df, *cab_week_keys),
            cab_week_keys,
            merge_sessions,
            delivery=batch_id,
        )

    prepare_sink_table(table, intervals_df)
    process_batches(intervals_df, table, merge_batch)
    return build_sessions(table.read(), "cab_id")


def apply_corrections(corrections_df: DataFrame, ledger: TripLedger) -> None:
    """Apply each new micro-batch of corrections to the ledger. Replaying a batch is idempotent."""
    process_batches(
        corrections_df, ledger.table, lambda batch_df, _: ledger.apply(batch_df)
    )


def match_corrections(
    raw: DataFrame, corrections_df: DataFrame, store: Store
) -> DataFrame:
    """Join corrections to their trip deliveries, regardless of which arrives first.

    Events are partitioned by time period and batch, and a match is written by the batch in which its second
    event arrives. A batch reads only the periods that its rows can match, however old those rows are.
    """
    arrivals_table = store.table(
        "match_arrivals",
        "Deliveries and corrections by period of time.",
        "period",
        "batch",
    )
    matches_table = store.table(
        "matched_corrections",
        "Corrections beside the deliveries that they follow.",
        "batch",
    )
    deliveries_df = raw.select(
        "trip_id", F.col("received_at").alias("at"), "fare_amount"
    )
    changes_df = effective_changes(corrections_df).select(
        "trip_id",
        F.col("changed_at").alias("at"),
        "fare_amount",
        "change_id",
        "change_type",
    )
    # A delivery falls in one period. A correction is stored in both periods that could contain its delivery.
    first_period = F.floor(
        (F.unix_seconds("at") - MATCH_SECONDS_AFTER) / _MATCH_SECONDS
    )
    deliveries_df = deliveries_df.withColumn(
        "period", time_bucket("at", _MATCH_SECONDS)
    )
    changes_df = changes_df.withColumn(
        "period", F.explode(F.array(first_period, first_period + 1))
    )
    events_df = deliveries_df.unionByName(changes_df, allowMissingColumns=True)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_table.overwrite_partitions(
            arrivals_table.clustered(batch_df).withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            )
        )
        stored_df = arrivals_table.read()
        is_new = F.col("batch") == batch_id
        is_change = F.isnotnull("change_type")
        batch_periods = (
            stored_df.filter(is_new)
            .select("period", is_change.alias("by_change"))
            .distinct()
            .collect()
        )
        history_df = stored_df.filter(F.col("batch") < batch_id)

        def get_candidate_events(for_changes: bool) -> DataFrame:
            return history_df.filter(
                F.col("period").isin(
                    [
                        row.period
                        for row in batch_periods
                        if row.by_change == for_changes
                    ]
                )
            )

        new_trips_df = stored_df.filter(is_new & ~is_change)
        old_trips_df = get_candidate_events(True).filter(~is_change)
        # Corrections are few. Materializing them tells Spark their size, so it can join without shuffling deliveries.
        with materialized(
            stored_df.filter(is_new)
            .union(get_candidate_events(False))
            .filter(is_change)
        ) as candidate_changes_df:
            matches_table.overwrite_batch(
                batch_id,
                _join_deliveries_to_changes(new_trips_df, candidate_changes_df).union(
                    _join_deliveries_to_changes(
                        old_trips_df, candidate_changes_df.filter(is_new)
                    )
                ),
            )

    prepare_sink_table(arrivals_table, events_df)
    matches_table.declare(
        _filter_to_match_window(
            deliveries_df.alias("trip").join(changes_df.alias("change"), _MATCH_KEYS)
        ).schema
    )
    process_batches(events_df, arrivals_table, match_batch)
    return matches_table.read().drop("batch")


def _get_first_deliveries_table(store: Store) -> Table:
    return store.table(
        "first_deliveries", "Raw trips without redelivered copies.", "trip_block"
    )


def _join_deliveries_to_changes(
    deliveries_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Join on trip ID and period, so that a frequently reused ID joins only to corrections in the same period."""
    return _filter_to_match_window(
        join_salted(
            deliveries_df.alias("trip"),
            changes_df.alias("change"),
            _MATCH_KEYS,
            both_sides=True,
        )
    )


def _filter_to_match_window(joined_df: DataFrame) -> DataFrame:
    delay_micros = F.unix_micros("change.at") - F.unix_micros("trip.at")
    return joined_df.filter(
        delay_micros.between(
            -MATCH_SECONDS_BEFORE * MICROS_PER_SECOND,
            MATCH_SECONDS_AFTER * MICROS_PER_SECOND,
        )
    ).select(
        "trip_id",
        "change.change_id",
        "change.change_type",
        F.col("trip.fare_amount").alias("old_fare"),
        F.col("change.fare_amount").alias("new_fare"),
        (epoch_seconds("change.at") - epoch_seconds("trip.at")).alias("delay_seconds"),
    )
