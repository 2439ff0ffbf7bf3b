"""Back-office corrections: the corrected trip table, per-trip change history and report restatement."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators import versions
from tripflow.operators.cleaning import valid_trips
from tripflow.operators.merging import is_loaded, publish_staged, upsert
from tripflow.operators.scans import with_running_aggregates
from tripflow.schemas import TRIP_COLUMNS, WEEKDAY
from tripflow.sources.scratch import cached, materialize, materialized
from tripflow.sources.tables import Store, Table

# Sort order for selecting a trip's latest version. Nulls sort first, so corrections always take precedence over
# deliveries. Deliveries are ordered by arrival time, with the trip columns as tiebreakers.
_VERSION_ORDER = (*versions.CHANGE_ORDER, "change_type", "received_at", *TRIP_COLUMNS)
_BASE_ROWS_PER_PENDING_ROW = 20


class TripLedger:
    """A merge-on-read table with one row per trip, built from source deliveries and corrections.

    Each row keeps its version columns, and deleted trips remain as tombstones, so merges are idempotent
    and order-independent.

    A merge appends its latest versions to a pending table, so its cost scales with the input size, and reads
    apply those changes to the base table. A block of trip IDs is compacted once it has at least `compact_from`
    pending rows and they amount to at least 5% of its base rows. Choose `ids_per_block` so that a block fills
    a few large files, and do not change it after the table is created.
    """

    def __init__(
        self,
        store: Store,
        ids_per_block: int = versions.IDS_PER_BLOCK,
        compact_from: int = 100_000,
    ):
        self.table = store.table(
            "trip_ledger",
            "The version of each trip at its block's last rewrite.",
            "trip_block",
        )
        self.pending = store.table(
            "trip_ledger_pending",
            "Changes that have yet to reach the ledger.",
            "trip_block",
        )
        self._ids_per_block = ids_per_block
        self._compact_from = compact_from

    def add_deliveries(self, raw_df: DataFrame) -> None:
        """Merge source rows, keeping the latest delivery of each trip unless a correction supersedes it."""
        change_column_types = {
            "changed_at": "timestamp",
            "change_id": "bigint",
            "change_type": "string",
        }
        self._merge(
            raw_df.withColumns(
                {
                    name: F.lit(None).cast(dtype)
                    for name, dtype in change_column_types.items()
                }
            ),
            in_source=True,
        )

    def apply(self, corrections: DataFrame) -> None:
        """Apply updates, inserts and deletes."""
        changes = versions.effective_changes(corrections).withColumn(
            "received_at", F.lit(None).cast("timestamp")
        )
        self._merge(changes, in_source=False)

    def trips(self) -> DataFrame:
        """Return the current version of each non-deleted trip, with its `outcome` and `last_change_id`."""
        outcome = (
            F.when(F.isnull("change_id"), "unchanged")
            .when(F.col("in_source"), "updated")
            .otherwise("inserted")
        )
        df = self.table.read()
        if self.pending.is_written():
            self.pending.register(df.schema)
            changes = self.pending.read()
            is_affected = F.col("trip_block").isin(_distinct_blocks(changes))
            df = df.filter(~is_affected).unionByName(
                _apply_changes(df.filter(is_affected), self._winners(changes))
            )
        return df.filter(_is_not_deleted()).select(
            "trip_id",
            *TRIP_COLUMNS,
            outcome.alias("outcome"),
            F.col("change_id").alias("last_change_id"),
        )

    def _merge(self, df: DataFrame, in_source: bool) -> None:
        changes = self._winners(df.withColumn("in_source", F.lit(in_source)))
        publish_staged(self.table)
        if not is_loaded(self.table):
            self._rewrite(changes)
            return
        self.table.register(changes.schema)
        with cached(changes):
            self.pending.append(self.pending.clustered(changes))
            affected_blocks = _distinct_blocks(changes)
        pending_counts = {
            block: n
            for block, n in _count_rows_by_block(self.pending, affected_blocks).items()
            if n >= self._compact_from
        }
        base_counts = _count_rows_by_block(self.table, list(pending_counts))
        if blocks_to_compact := [
            block
            for block, n in pending_counts.items()
            if n * _BASE_ROWS_PER_PENDING_ROW >= base_counts.get(block, 0)
        ]:
            self._compact(blocks_to_compact)

    def _compact(self, blocks: list[int]) -> None:
        """Merge the blocks' pending changes into the base table. Changes left in both, as after a crash, are harmless."""
        with materialized(
            self._winners(self.pending.read().filter(F.col("trip_block").isin(blocks)))
        ) as changes:
            self._rewrite(changes)
            # Dynamic partition overwrite only replaces partitions present in the data, so keep one row per block.
            self.pending.overwrite_partitions(changes.dropDuplicates(["trip_block"]))

    def _rewrite(self, changes: DataFrame) -> None:
        upsert(
            self.table,
            changes,
            ["trip_id"],
            lambda existing_df, new_df: self._winners(existing_df.unionByName(new_df)),
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("trip_id")
            .agg(
                F.max(F.struct(*_VERSION_ORDER)).alias("winner"),
                F.bool_or("in_source").alias("in_source"),
            )
            .select(
                "trip_id",
                "winner.*",
                "in_source",
                versions.trip_block(self._ids_per_block).alias("trip_block"),
            )
        )


def _apply_changes(base_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest version of each trip across two DataFrames that are each unique on `trip_id`.

    A full outer join would always shuffle the base, so new trips are found by ID and its other columns are read once.
    """
    version = F.struct(*_VERSION_ORDER)
    incoming_df = changes.select(
        "trip_id", version.alias("offer"), F.col("in_source").alias("delivered")
    )
    updated_df = base_df.join(incoming_df, "trip_id", "left").select(
        "trip_id",
        F.greatest(version, "offer").alias("winner"),
        F.greatest("in_source", "delivered").alias("in_source"),
        "trip_block",
    )
    inserted_df = changes.join(
        base_df.select("trip_id").join(changes, "trip_id", "left_semi"),
        "trip_id",
        "left_anti",
    )
    return updated_df.select(
        "trip_id", "winner.*", "in_source", "trip_block"
    ).unionByName(inserted_df)


def _distinct_blocks(df: DataFrame) -> list[int]:
    """Collect the distinct `trip_block` values. The result size is bounded by `versions.MAX_BLOCKS`."""
    return [row.trip_block for row in df.select("trip_block").distinct().collect()]


def _count_rows_by_block(table: Table, blocks: list[int]) -> dict[int, int]:
    if not (blocks and table.is_written()):
        return {}
    return dict(
        table.read()
        .filter(F.col("trip_block").isin(blocks))
        .groupBy("trip_block")
        .count()
        .collect()
    )


def build_change_history(raw_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return every version of each trip with its validity interval (SCD Type 2). Version 0 is the source record."""
    changes = (
        versions.effective_changes(corrections)
        .select("trip_id", *versions.CHANGE_ORDER, "change_type", "fare_amount")
        .distinct()
    )
    running_count = {"version": (F.sum, F.lit(1))}
    corrected_df = materialize(
        with_running_aggregates(
            changes, ["trip_id"], versions.CHANGE_ORDER, running_count
        ).select(
            "trip_id",
            F.col("version").cast("int"),
            "change_id",
            "change_type",
            F.when(_is_not_deleted(), F.col("fare_amount")).alias("fare_amount"),
            F.col("changed_at").alias("valid_from"),
        )
    )
    source_df = versions.get_latest_deliveries(raw_df).select(
        "trip_id",
        F.lit(0).alias("version"),
        F.lit("source").alias("change_type"),
        "fare_amount",
    )
    end_times = corrected_df.select(
        "trip_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return (
        corrected_df.unionByName(source_df, allowMissingColumns=True)
        .join(end_times, ["trip_id", "version"], "left")
        .withColumn("is_live", F.isnull("valid_to") & _is_not_deleted())
    )


def write_change_history(
    raw_df: DataFrame, corrections: DataFrame, store: Store
) -> Table:
    """Write the change history to a table for auditing."""
    table = store.table(
        "trip_history", "Every version of each trip with the period in which it held."
    )
    table.overwrite(build_change_history(raw_df, corrections))
    return table


def trips_as_of(
    raw_df: DataFrame, corrections: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time view of the raw trips, using deliveries and corrections up to and including `as_of`."""
    paired_df = _pair_before_and_after(
        raw_df.filter(F.col("received_at") <= as_of),
        corrections.filter(F.col("changed_at") <= as_of),
    )
    return paired_df.filter(F.isnotnull("after")).select("trip_id", "after.*")


def build_restatement(raw_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Aggregate valid rides and fares by pickup weekday, before and after corrections."""
    unpivoted_df = _pair_before_and_after(raw_df, corrections).unpivot(
        [], ["before", "after"], "side", "trip"
    )
    fares = {
        side: F.when(F.col("side") == side, F.col("fare_amount"))
        for side in ("before", "after")
    }
    # A trip missing from one side unpivots to a row of nulls, which the quality rules filter out.
    return (
        valid_trips(unpivoted_df.select("side", "trip.*"))
        .groupBy(WEEKDAY)
        .agg(
            *(F.count(fare).alias(f"rides_{side}") for side, fare in fares.items()),
            *(
                F.zeroifnull(F.sum(fare)).alias(f"fare_{side}")
                for side, fare in fares.items()
            ),
        )
    )


def _pair_before_and_after(raw_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each trip as structs `before` and `after` corrections, with null where the trip does not exist."""
    trip = F.struct(*TRIP_COLUMNS)
    source_df = versions.get_latest_deliveries(raw_df).select(
        "trip_id", trip.alias("before")
    )
    corrected_df = versions.get_latest_changes(corrections).select(
        "trip_id", "change_type", trip.alias("corrected")
    )
    after = F.when(F.isnull("change_type"), F.col("before")).when(
        _is_not_deleted(), F.col("corrected")
    )
    return source_df.join(corrected_df, "trip_id", "full").select(
        "trip_id", "before", after.alias("after")
    )


def _is_not_deleted() -> Column:
    return ~F.col("change_type").eqNullSafe(versions.DELETE)
