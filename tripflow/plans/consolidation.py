"""Silver tables consolidated from multiple sources or deliveries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import calendar_date
from tripflow.operators.cleaning import to_silver
from tripflow.operators.merging import merge
from tripflow.schemas import DROPOFF, PICKUP
from tripflow.sources.scratch import materialize
from tripflow.sources.tables import Store, Table

# Composite key for matching trips across sources that have no shared ID.
TRIP_MATCH_KEYS = (PICKUP, DROPOFF, "trip_distance")


def combine_sources(sources: Mapping[str, DataFrame], store: Store) -> Table:
    """Union the valid trips from all sources into one silver table, tagging each row with its `source`."""
    table = store.table(
        "all_trips", "Valid trips of several sources in the cleaned schema."
    )
    silver_dfs = (
        to_silver(raw_df).withColumn("source", F.lit(name))
        for name, raw_df in sources.items()
    )
    table.overwrite(reduce(DataFrame.unionByName, silver_dfs))
    return table


def reconcile(main_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Compare the valid trips of two sources for each pickup date in `other_df`.

    Trips are deduplicated on the match keys, keeping the highest fare, and counted as same fare, different fare,
    or present in only one source. `fare_gap` is the sum of the other fare minus the main fare over matched trips.
    """
    other_trips = to_silver(other_df).select(
        *TRIP_MATCH_KEYS, F.col("fare_amount").alias("other_fare")
    )
    main_trips = _filter_to_matching_dates(to_silver(main_df), other_trips).select(
        *TRIP_MATCH_KEYS, F.col("fare_amount").alias("main_fare")
    )
    main_fare = F.col("main_fare")
    other_fare = F.col("other_fare")
    return (
        main_trips.unionByName(other_trips, allowMissingColumns=True)
        .groupBy(*TRIP_MATCH_KEYS)
        .agg(F.max(main_fare).alias("main_fare"), F.max(other_fare).alias("other_fare"))
        .groupBy(calendar_date(PICKUP).alias("pickup_date"))
        .agg(
            F.count_if(main_fare == other_fare).alias("same_fare"),
            F.count_if(main_fare != other_fare).alias("different_fare"),
            F.count_if(other_fare.isNull()).alias("only_in_main"),
            F.count_if(main_fare.isNull()).alias("only_in_other"),
            F.zeroifnull(F.sum(other_fare - main_fare)).alias("fare_gap"),
        )
    )


def backfill(table: Table, raw_df: DataFrame, source: str) -> None:
    """Append a source's valid trips that are missing from a table created by `combine_sources`.

    Incoming rows are deduplicated on the match keys, keeping the highest fare. Existing rows are never
    updated, so the backfill is idempotent and safe to retry after a failure.
    """
    silver_df = to_silver(raw_df)
    other_columns = [
        name
        for name in silver_df.columns
        if name not in (*TRIP_MATCH_KEYS, "fare_amount")
    ]
    deduplicated_df = materialize(
        silver_df.groupBy(*TRIP_MATCH_KEYS)
        .agg(F.max(F.struct("fare_amount", *other_columns)).alias("_best"))
        .select(*TRIP_MATCH_KEYS, "_best.*")
    )
    existing_df = _filter_to_matching_dates(table.read(), deduplicated_df)
    missing_df = deduplicated_df.join(
        existing_df.select(*TRIP_MATCH_KEYS).distinct(),
        list(TRIP_MATCH_KEYS),
        "left_anti",
    )
    table.append(missing_df.select(*silver_df.columns, F.lit(source).alias("source")))


def date_partitioned_table(store: Store) -> Table:
    """Return the silver table partitioned by pickup date."""
    return store.table(
        "trips_by_date", "Valid trips, one folder per UTC pickup date.", "pickup_date"
    )


def merge_by_date(table: Table, raw_df: DataFrame, delivery: str) -> None:
    """Merge a delivery's valid trips into a `date_partitioned_table`, rewriting only the affected partitions.

    Rewriting prevents late-arriving rows from accumulating as small files. Trips have no unique key, so the
    `delivery` name serves as the idempotency key.
    """
    trips = to_silver(raw_df).withColumn("pickup_date", calendar_date(PICKUP))
    merge(table, trips, DataFrame.unionByName, delivery)


def snapshot_date_totals(table: Table) -> DataFrame:
    """Snapshot a `date_partitioned_table` for `diff_date_totals`: row count, total fare and last file per date."""
    return materialize(
        table.read()
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("rows"),
            F.sum("fare_amount").alias("fare"),
            F.max("_metadata.file_name").alias("file"),
        )
    )


def diff_date_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `snapshot_date_totals` results by date. A date is flagged `rewritten` if its files are new."""
    return (
        after.alias("after")
        .join(before.alias("before"), "pickup_date", "left")
        .select(
            "pickup_date",
            F.zeroifnull("before.rows").alias("rows_before"),
            F.col("after.rows").alias("rows_after"),
            F.col("after.fare").alias("total_fare"),
            (~F.col("after.file").eqNullSafe(F.col("before.file"))).alias("rewritten"),
        )
    )


def _filter_to_matching_dates(trips: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter trips to the pickup dates in `reference_df`, to avoid shuffling rows that cannot match."""
    dates = materialize(
        reference_df.select(calendar_date(PICKUP).alias("_day")).distinct()
    )
    return trips.join(dates, calendar_date(PICKUP) == F.col("_day"), "left_semi")
