"""Post-load inspection of the layers: row counts, previews and validation checks that raise on failure."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.rules import fails, passes_rules
from tripflow.operators.cleaning import enrich, valid_trips
from tripflow.plans.layers import Layers, exclude_erased
from tripflow.schemas import (
    GOLD_SCHEMA,
    ROUTE,
    SILVER_SCHEMA,
    TRIP_COLUMNS,
    WEEKDAY,
    get_column_types,
)
from tripflow.sources.literals import create_small_dataframe
from tripflow.sources.scratch import materialize
from tripflow.targets import Target

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class LayerValidationError(RuntimeError):
    """Raised when the layers are inconsistent with each other, the source or the cleaning rules."""

    def __init__(self, errors: list[str]):
        super().__init__("The layers failed validation: " + "; ".join(errors) + ".")


class RowCounts(NamedTuple):
    """Row counts per layer. After a complete run, `gold_rides` equals `silver_rows`."""

    bronze_rows: int
    silver_rows: int
    gold_rows: int
    gold_rides: int


def get_row_counts(layers: Layers) -> RowCounts:
    """Count the rows in each layer. The bronze and silver counts only read Parquet metadata."""
    gold_counts = (
        layers.gold.read().agg(F.count("*"), F.zeroifnull(F.sum("total_rides"))).first()
    )
    return RowCounts(
        layers.bronze.read().count(), layers.silver.read().count(), *gold_counts
    )


def weekday_counts(layers: Layers) -> DataFrame:
    """Return bronze and silver row counts and gold rides and fares per pickup weekday, defaulting to 0."""
    layer_dfs = [
        enrich(layers.bronze.read(), layers.target.time_zone).select(
            WEEKDAY, F.lit(1).alias("bronze_rows")
        ),
        layers.silver.read().select(WEEKDAY, F.lit(1).alias("silver_rows")),
        _read_gold_metrics(layers),
    ]
    return _sum_by_weekday(layer_dfs)


def snapshot_silver(layers: Layers) -> DataFrame:
    """Snapshot silver for `diff_silver_snapshots` as row counts (`copies`) by weekday and row digest."""
    digest = F.unhex(F.md5(F.to_json(F.struct(*SILVER_SCHEMA.names), _JSON_OPTIONS)))
    return materialize(
        layers.silver.read()
        .groupBy(WEEKDAY, digest.alias("digest"))
        .agg(F.count("*").alias("copies"))
    )


def diff_silver_snapshots(
    layers: Layers, before: DataFrame | None, after: DataFrame
) -> DataFrame:
    """Count the silver rows added and removed between two snapshots, alongside current gold rides and fares.

    Every weekday with a valid trip in bronze is included, even if the extra rule filters out all of its trips.
    """
    signed_counts = (
        after
        if before is None
        else after.union(before.withColumn("copies", -F.col("copies")))
    )
    added, removed = (F.greatest(sign * F.col("gain"), F.lit(0)) for sign in (1, -1))
    deltas = signed_counts.groupBy(WEEKDAY, "digest").agg(F.sum("copies").alias("gain"))
    return _sum_by_weekday(
        [
            valid_trips(layers.bronze.read(), layers.target.time_zone).select(WEEKDAY),
            deltas.select(
                WEEKDAY, added.alias("added_rows"), removed.alias("removed_rows")
            ),
            _read_gold_metrics(layers),
        ]
    )


def get_storage_stats(layers: Layers) -> DataFrame:
    """Return the row count, total fare, file count and size in bytes of the streaming bronze and silver tables."""
    summaries = []
    for layer in ("bronze", "silver"):
        table = layers.by_name()[layer]
        file_sizes = table.data_files().select("size")
        combined_df = (
            table.read()
            .select("fare_amount")
            .unionByName(file_sizes, allowMissingColumns=True)
        )
        summary = combined_df.select(
            F.lit(layer).alias("layer"),
            F.count_if(F.isnull("size")).alias("row_count"),
            F.zeroifnull(F.sum("fare_amount")).alias("total_fare"),
            F.count("size").alias("data_files"),
            F.zeroifnull(F.sum("size")).alias("data_bytes"),
        )
        summaries.append(summary)
    return reduce(DataFrame.union, summaries)


def preview(layers: Layers, rows: int = 10) -> DataFrame:
    """Return up to `rows` arbitrary rows from each layer, serialized as JSON because the schemas differ."""
    preview_rows = []
    for layer, table in layers.by_name().items():
        # `take` stops scanning once it has enough rows, whereas a limit inside a plan opens every file.
        sample = table.read().select(F.to_json(F.struct("*"), _JSON_OPTIONS)).take(rows)
        preview_rows += [
            (layer, row_number, row[0])
            for row_number, row in enumerate(sample, start=1)
        ]
    return create_small_dataframe(
        layers.gold.spark, preview_rows, "layer string, row_no int, row_json string"
    )


def validate(layers: Layers) -> DataFrame:
    """Validate the layers and return one summary row for each. Raise `LayerValidationError` if any check fails."""
    bronze, silver, gold = (table.read() for table in layers.by_name().values())
    if errors := _find_schema_errors(bronze, silver, gold):
        raise LayerValidationError(errors)

    summary = materialize(_summarize(bronze, silver, gold, layers.target))
    stats = {row.layer: row for row in summary.collect()}
    source_count = exclude_erased(
        layers, layers.target.source.read(layers.bronze.spark)
    ).count()
    if stats["bronze"].row_count != source_count:
        errors.append(
            f"bronze has {stats['bronze'].row_count} rows, but the source has {source_count}"
        )
    for upstream, layer in (("bronze", "silver"), ("silver", "gold")):
        if stats[layer].valid_trips != stats[upstream].valid_trips:
            errors.append(
                f"{layer} accounts for {stats[layer].valid_trips} valid trips, "
                f"but {upstream} has {stats[upstream].valid_trips}"
            )
        if stats[layer].bad_rows:
            errors.append(f"{layer} has {stats[layer].bad_rows} bad rows")
    if errors:
        raise LayerValidationError(errors)
    return summary


def _read_gold_metrics(layers: Layers) -> DataFrame:
    return (
        layers.gold.read()
        .select(WEEKDAY, "total_rides", "total_fare")
        .toDF(WEEKDAY, "gold_rides", "gold_fare")
    )


def _sum_by_weekday(dfs: list[DataFrame]) -> DataFrame:
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return combined_df.groupBy(WEEKDAY).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns[1:])
    )


def _find_schema_errors(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> list[str]:
    errors = [
        f"bronze lacks the column {name}"
        for name in TRIP_COLUMNS
        if name not in bronze.columns
    ]
    for layer, df, expected in (
        ("silver", silver, SILVER_SCHEMA),
        ("gold", gold, GOLD_SCHEMA),
    ):
        if get_column_types(df.schema) != get_column_types(expected):
            errors.append(
                f"{layer} has the columns {df.schema.simpleString()}, not {expected.simpleString()}"
            )
    return errors


def _summarize(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame, target: Target
) -> DataFrame:
    def summarize_layer(
        layer: str, df: DataFrame, trip_count: Column, fare: Column, is_bad: Column
    ) -> DataFrame:
        return df.select(
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(trip_count)).alias("valid_trips"),
            F.count_if(is_bad).alias("bad_rows"),
            F.round(F.zeroifnull(F.sum(fare)), 2).alias("valid_fare"),
        )

    is_valid = passes_rules() & F.expr(target.extra_rule)
    is_invalid = fails(is_valid)
    valid_trip = F.when(is_valid, 1)
    valid_fare = F.when(is_valid, F.col("fare_amount"))
    has_invalid_zip = F.concat_ws("", *ROUTE).rlike("[^0-9]")
    rides = F.col("total_rides")
    summaries = [
        summarize_layer(
            "bronze",
            enrich(bronze, target.time_zone),
            valid_trip,
            valid_fare,
            is_invalid,
        ),
        summarize_layer(
            "silver", silver, valid_trip, valid_fare, is_invalid | has_invalid_zip
        ),
        summarize_layer(
            "gold",
            gold,
            rides,
            F.col("total_fare"),
            F.isnull("day_name") | fails(rides > 0),
        ),
    ]
    return reduce(DataFrame.unionByName, summaries)
