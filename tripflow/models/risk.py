"""Score trips by the probability of a back-office correction."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.measures import clamp
from tripflow.functions.rules import (
    MAX_PLAUSIBLE_MINUTES,
    MAX_PLAUSIBLE_MPH,
    MIN_PLAUSIBLE_MPH,
    DEFAULT_FIT_LIMITS,
    FitLimits,
)
from tripflow.models.tariff import Tariff, fit_tariff
from tripflow.operators.joins import join_salted
from tripflow.operators.versions import effective_changes
from tripflow.schemas import MINUTES, SPEED
from tripflow.sources.scratch import materialize

# Metered fares are multiples of this amount; any other fare was entered manually.
FARE_STEP = 0.5
_STEPS_PER_LOG_UNIT = 10


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression on per-trip features that indicate an incorrect fare or a faulty meter."""

    tariff: Tariff
    intercept: float
    weights: Mapping[str, float]

    def score(self, trips: DataFrame) -> DataFrame:
        """Add `risk`, the estimated probability of a correction."""
        features = _risk_features(self.tariff)
        terms = (weight * features[name] for name, weight in self.weights.items())
        return trips.withColumn(
            "risk", 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        )


class NotConvergedError(RuntimeError):
    """Raised when the optimizer reaches its iteration limit before converging."""


def get_corrected_trip_ids(corrections: DataFrame) -> DataFrame:
    """Return each distinct `trip_id` with an update or delete, materialized so Spark has size statistics."""
    return materialize(effective_changes(corrections).select("trip_id").distinct())


def with_corrected_flag(trips: DataFrame, corrected_ids: DataFrame) -> DataFrame:
    """Add a `corrected` flag that is true for trips in `corrected_ids` (see `get_corrected_trip_ids`)."""
    flagged_ids = corrected_ids.withColumn("corrected", F.lit(True))
    return join_salted(trips, flagged_ids, ["trip_id"], how="left").fillna(
        {"corrected": False}
    )


def fit_risk_model(
    trips: DataFrame,
    corrected_ids: DataFrame,
    limits: FitLimits = DEFAULT_FIT_LIMITS,
    max_iterations: int = 10_000,
) -> RiskModel:
    """Fit a classifier with `corrected_ids` as the positive class. Raise `NotConvergedError` on non-convergence.

    Fitting the tariff needs no labels, so the single label join carries only IDs and features. The features have
    low cardinality, so trips are aggregated into a small weighted training set before optimization.
    """
    tariff = fit_tariff(trips, limits)
    features = _risk_features(tariff)
    labelled_df = with_corrected_flag(
        trips.withColumns(features).select("trip_id", *features), corrected_ids
    )
    training_df = materialize(
        labelled_df.groupBy(
            *features, F.col("corrected").cast("double").alias("label")
        ).count()
    )
    labels = {row.label for row in training_df.select("label").distinct().collect()}
    if len(labels) < 2:
        return RiskModel(tariff, math.inf if labels == {1.0} else -math.inf, {})
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=max_iterations, tol=1e-7
    )
    model = regression.fit(
        training_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    if model.summary.totalIterations >= max_iterations:
        raise NotConvergedError(
            f"The risk model had not converged after {max_iterations} iterations."
        )
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return RiskModel(tariff, model.intercept, weights)


def _risk_features(tariff: Tariff) -> dict[str, Column]:
    """Return the model's feature expressions, each in the range [0, 1]."""

    def discretize(log_ratio: Column) -> Column:
        return (
            F.floor(clamp(log_ratio, 0.0, 1.0) * _STEPS_PER_LOG_UNIT)
            / _STEPS_PER_LOG_UNIT
        )

    features = {
        "above_tariff": discretize(tariff.log_ratio()),
        "below_tariff": discretize(-tariff.log_ratio()),
        "typed_fare": F.col("fare_amount") % FARE_STEP != 0,
        "too_fast": F.col(SPEED) > MAX_PLAUSIBLE_MPH,
        "too_slow": F.col(SPEED) < MIN_PLAUSIBLE_MPH,
        "too_long": F.col(MINUTES) > MAX_PLAUSIBLE_MINUTES,
        "unusable_zip": F.isnull("pickup_zip") | F.isnull("dropoff_zip"),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
