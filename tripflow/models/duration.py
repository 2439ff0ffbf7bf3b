"""Predict trip duration from features available at pickup."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.measures import clamp
from tripflow.functions.rules import DEFAULT_FIT_LIMITS, FitLimits
from tripflow.operators.cleaning import filter_plausible
from tripflow.schemas import MINUTES, WEEKDAY
from tripflow.sources.scratch import materialize

# Fallback pace in minutes per mile when there is no training data.
DEFAULT_PACE = 5.0
# Distance is clamped to this range when computing pace, to avoid extrapolating the fitted curve.
MILES_RANGE = (0.05, 50.0)
# Predictions are clamped to this range.
MINUTES_RANGE = (1 / 60, 24 * 60.0)

_CATEGORIES = ("pickup_hour", WEEKDAY, "pickup_district", "dropoff_district")
_UNKNOWN = "(unknown)"
_BANDS_PER_LOG_UNIT = 4


@dataclass(frozen=True)
class DurationModel:
    """A model of log pace (minutes per mile): quadratic in log distance, plus hour, weekday and district effects.

    It stores only numeric parameters, so inference is a native Spark expression.
    """

    intercept: float
    slopes: Mapping[str, float]
    effects: Mapping[str, Mapping[str, float]]
    miles_range: tuple[float, float] = MILES_RANGE

    def minutes(self, minutes_range: tuple[float, float] = MINUTES_RANGE) -> Column:
        """Predict a finite, positive duration, even for unseen category levels. Requires district columns."""
        features = _numeric_features(self.miles_range)
        log_pace = sum(
            (slope * features[name] for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )
        for category, level_effects in self.effects.items():
            lookup = F.create_map(
                *(F.lit(item) for item in chain(*level_effects.items()))
            )
            log_pace += F.zeroifnull(
                F.try_element_at(lookup, _category_level(category))
            )
        return clamp(F.col("trip_distance") * F.exp(log_pace), *minutes_range)

    def predict(
        self, trips: DataFrame, minutes_range: tuple[float, float] = MINUTES_RANGE
    ) -> DataFrame:
        """Add `predicted_minutes`. Requires the district columns from `with_districts`."""
        return trips.withColumn("predicted_minutes", self.minutes(minutes_range))


def fit_duration_model(
    trips: DataFrame,
    limits: FitLimits = DEFAULT_FIT_LIMITS,
    miles_range: tuple[float, float] = MILES_RANGE,
) -> DurationModel:
    """Fit a ridge regression to all trips within `limits`. Requires the district columns from `with_districts`.

    Trips are pre-aggregated by categorical features and distance bucket, so the size of the training set does
    not depend on the number of trips. Each row is weighted by the square root of its count, so a heavily
    duplicated trip cannot dominate the fit.
    """
    features = _numeric_features(miles_range)
    training_df = materialize(
        filter_plausible(trips, limits)
        .groupBy(
            *_CATEGORIES,
            F.floor(features["log_miles"] * _BANDS_PER_LOG_UNIT).alias("band"),
        )
        .agg(
            F.sqrt(F.count("*")).alias("weight"),
            F.avg(F.log(F.col(MINUTES) / F.col("trip_distance"))).alias("label"),
            *(F.avg(value).alias(name) for name, value in features.items()),
        )
        .withColumns({category: _category_level(category) for category in _CATEGORIES})
    )
    if training_df.isEmpty():
        return DurationModel(math.log(DEFAULT_PACE), {}, {}, miles_range)

    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in _CATEGORIES] for suffix in ("index", "vector")
    )
    # The encoder drops the extra index added by handleInvalid="keep", so every observed level has a coefficient.
    stages = [
        StringIndexer(
            inputCols=list(_CATEGORIES), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=[*features, *vector_cols], outputCol="features"),
        LinearRegression(weightCol="weight", regParam=1e-3),
    ]
    indexer, *_, regression = Pipeline(stages=stages).fit(training_df).stages
    coefficients = iter(regression.coefficients.toArray().tolist())
    slopes = {name: next(coefficients) for name in features}
    effects = {
        category: {level: next(coefficients) for level in levels}
        for category, levels in zip(_CATEGORIES, indexer.labelsArray, strict=True)
    }
    return DurationModel(regression.intercept, slopes, effects, miles_range)


def _numeric_features(miles_range: tuple[float, float]) -> dict[str, Column]:
    log_miles = F.log(clamp(F.col("trip_distance"), *miles_range))
    return {"log_miles": log_miles, "log_miles_squared": log_miles * log_miles}


def _category_level(category: str) -> Column:
    return F.coalesce(
        F.nullif(F.col(category).cast("string"), F.lit("")), F.lit(_UNKNOWN)
    )
