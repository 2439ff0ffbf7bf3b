"""Impute the dropoff district for trips with a missing or invalid dropoff ZIP."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.areas import with_area, with_districts
from tripflow.sources.scratch import materialize

# Grouping keys for each backoff level, from least to most specific. `band` is a distance bucket.
LEVELS = (
    ("city",),
    ("city", "origin"),
    ("city", "origin", "band"),
    ("city", "origin", "band", "origin_zip"),
)
# Prior strength: a group's own trips outweigh its parent level once it has this many.
PRIOR_TRIPS = 4
_BINS_PER_DOUBLING = 2


@dataclass(frozen=True)
class DistrictModel:
    """A backoff model with one lookup table per level, mapping trip features to the most likely dropoff district."""

    areas: DataFrame
    choices: tuple[DataFrame, ...]

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_district` from the most specific level that matches the trip."""
        df = _with_features(
            with_area(trips, self.areas, "pickup_zip", {"pickup_district": "district"})
        )
        prediction_cols = [f"_choice{depth}" for depth in range(len(LEVELS))]
        # The top level is a single citywide prediction.
        df = df.withColumn(
            prediction_cols[0], self.choices[0].agg(F.max("choice")).scalar()
        )
        for join_keys, lookup, name in zip(
            LEVELS[1:], self.choices[1:], prediction_cols[1:], strict=True
        ):
            df = df.join(
                lookup.withColumnRenamed("choice", name), list(join_keys), "left"
            )
        return df.select(
            *trips.columns,
            F.coalesce(*reversed(prediction_cols)).alias("predicted_district"),
        )


def fit_district_model(trips: DataFrame, areas: DataFrame) -> DistrictModel:
    """Fit dropoff district frequencies by origin and distance, smoothing each level towards its parent."""
    labelled_df = _with_features(with_districts(trips, areas)).dropna(
        subset="dropoff_district"
    )
    counts = materialize(
        labelled_df.groupBy(*LEVELS[-1], "dropoff_district").agg(
            F.count("*").alias("evidence")
        )
    )
    lookups, distribution = [], None
    for keys in LEVELS:
        evidence = counts.select(*keys, "dropoff_district", "evidence")
        if distribution is not None:
            prior = counts.select(*keys).distinct().join(distribution, list(keys[:-1]))
            evidence = evidence.unionByName(
                prior.withColumn("evidence", F.col("share") * PRIOR_TRIPS).drop("share")
            )
        share = F.col("evidence") / F.sum("evidence").over(Window.partitionBy(*keys))
        distribution = materialize(
            evidence.groupBy(*keys, "dropoff_district")
            .agg(F.sum("evidence").alias("evidence"))
            .select(*keys, "dropoff_district", share.alias("share"))
        )
        # Round shares to nine decimals so tie-breaking does not depend on floating-point summation order.
        top_district = F.max_by(
            "dropoff_district", F.struct(F.round("share", 9), "dropoff_district")
        )
        lookups.append(distribution.groupBy(*keys).agg(top_district.alias("choice")))
    return DistrictModel(areas, tuple(lookups))


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "city": F.lit(True),
            "origin": F.coalesce("pickup_district", F.lit("")),
            "band": F.floor(F.log2("trip_distance") * _BINS_PER_DOUBLING),
            "origin_zip": F.coalesce("pickup_zip", F.lit("")),
        }
    )
