"""Star schema of cleaned trips for reporting tools: a fact table with foreign keys to date and area dimensions.

Dimensions are append-only and are written before the facts that reference them. This keeps keys stable and
preserves referential integrity if a load is interrupted at any point.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import calendar_date, day_name
from tripflow.operators.cleaning import valid_trips
from tripflow.operators.joins import join_null_safe, join_salted
from tripflow.operators.scans import with_running_aggregates
from tripflow.schemas import MINUTES, PICKUP, ROUTE
from tripflow.sources import files
from tripflow.sources.scratch import materialized
from tripflow.sources.tables import Store

_ENDPOINTS = ("pickup", "dropoff")


class TripStarSchema:
    """The trip fact table and its two dimensions in one store. Dates and hours refer to the pickup time in UTC."""

    def __init__(self, store: Store):
        self.facts = store.table(
            "fact_trips", "One row per valid trip, by load.", "load_number"
        )
        self.dates = store.table(
            "dim_date", "One row per date on which a loaded trip began."
        )
        self.areas = store.table(
            "dim_area",
            "One row per listed or loaded ZIP, and one for trips without a ZIP.",
        )

    def load(self, load_number: int, raw_df: DataFrame, area_lookup: DataFrame) -> None:
        """Load the valid trips in `raw_df`, along with any new dates and areas. Completed loads are skipped.

        An area keeps the name and district it had in `area_lookup` when first inserted, or nulls if it was missing.
        """
        success_marker = f"{self.facts.folder}/finished/{load_number}"
        if files.exists(self.facts.spark, success_marker):
            return
        trips = valid_trips(raw_df).withColumn("date", calendar_date(PICKUP))
        with materialized(
            trips.select("date", F.explode(F.array(*ROUTE)).alias("zip")).distinct()
        ) as date_zip_pairs:
            self._add_dates(date_zip_pairs.select("date").distinct())
            self._add_areas(date_zip_pairs.select("zip"), area_lookup)

        measures = ["pickup_hour", "trip_distance", "fare_amount", MINUTES]
        # A cleaned ZIP is never empty, so the empty string is a safe null sentinel in a regular equi-join.
        facts = trips.select("trip_id", _date_key(), *ROUTE, *measures).fillna(
            "", list(ROUTE)
        )
        for endpoint in _ENDPOINTS:
            area_keys = (
                self.areas.read()
                .select("zip", "area_key")
                .fillna("")
                .toDF(f"{endpoint}_zip", f"{endpoint}_area_key")
            )
            facts = join_salted(facts, area_keys, [f"{endpoint}_zip"])
        self.facts.overwrite_batch(
            load_number,
            facts.select(
                "trip_id", "date_key", *_endpoint_columns("area_key"), *measures
            ),
        )
        files.touch(self.facts.spark, success_marker)

    def trips(self) -> DataFrame:
        """Return the stored facts joined with the day name and the pickup and dropoff ZIP and district."""
        joined_df = self.facts.read().join(
            self.dates.read().select("date_key", "day_name"), "date_key"
        )
        area_cols = ("area_key", "zip", "district")
        for endpoint in _ENDPOINTS:
            areas = self.areas.read().select(
                [F.col(name).alias(f"{endpoint}_{name}") for name in area_cols]
            )
            joined_df = joined_df.join(areas, f"{endpoint}_area_key")
        load_number = F.col("load_number").cast("int")
        return joined_df.select(
            load_number,
            "trip_id",
            "date_key",
            "day_name",
            *_endpoint_columns(*area_cols),
            "trip_distance",
            "fare_amount",
        )

    def _add_dates(self, dates: DataFrame) -> None:
        weekday = F.dayofweek("date")
        date_parts = {
            "year": F.year("date"),
            "month": F.month("date"),
            "day_of_week": weekday,
        }
        date_rows = dates.select(_date_key(), "date").withColumns(
            date_parts | {"day_name": day_name(weekday)}
        )
        self.dates.declare(date_rows.schema)
        self.dates.append(date_rows.join(self.dates.read(), "date_key", "left_anti"))

    def _add_areas(self, trip_zips: DataFrame, area_lookup: DataFrame) -> None:
        """Append new areas, assigning sequential surrogate keys in ZIP order after the maximum existing key."""
        null_zip = trip_zips.sparkSession.range(1).select(F.lit(None).cast("string"))
        zips = trip_zips.union(area_lookup.select("zip")).union(null_zip).distinct()
        area_rows = zips.join(
            area_lookup.select("zip", "area_name", "district"), "zip", "left"
        )
        self.areas.declare(
            area_rows.withColumn("area_key", F.lit(0).cast("long")).schema
        )
        existing_areas = self.areas.read()
        max_key = existing_areas.agg(F.zeroifnull(F.max("area_key"))).first()[0]
        new_areas = with_running_aggregates(
            join_null_safe(area_rows, existing_areas, ["zip"], "left_anti"),
            [],
            ["zip"],
            {"area_key": (F.sum, F.lit(1))},
        )
        self.areas.append(new_areas.withColumn("area_key", F.col("area_key") + max_key))


def _date_key() -> Column:
    return (F.year("date") * 10_000 + F.month("date") * 100 + F.day("date")).alias(
        "date_key"
    )


def _endpoint_columns(*names: str) -> list[str]:
    return [f"{endpoint}_{name}" for endpoint in _ENDPOINTS for name in names]
