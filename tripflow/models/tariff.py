"""Estimate the tariff (base fare, per-mile rate and per-minute rate) from observed fares."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.rules import (
    MAX_PLAUSIBLE_MINUTES,
    DEFAULT_FIT_LIMITS,
    FitLimits,
)
from tripflow.functions.times import month_start
from tripflow.operators.cleaning import filter_finite, filter_plausible
from tripflow.schemas import MINUTES, PICKUP

# Distance and duration count as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Tariff:
    """Coefficients of a linear model for the expected fare."""

    base_fare: float
    per_mile: float
    per_minute: float

    def log_ratio(self) -> Column:
        """Return log(actual fare / expected fare): 0 if equal, about 0.7 if doubled."""
        expected = (
            self.base_fare
            + self.per_mile * F.col("trip_distance")
            + self.per_minute * F.col(MINUTES)
        )
        return F.log("fare_amount") - F.log(F.greatest(expected, F.lit(0.01)))


def fit_prices(trips: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Return least-squares prices and their `rmse` per group, with nulls where there is no unique solution.

    With two regressors, the closed-form solution needs only means and covariances from a single aggregation.
    """
    miles = "trip_distance"
    minutes = MINUTES
    fare = "fare_amount"
    variance, covariance = F.var_pop, F.covar_pop
    variance_product = variance(miles) * variance(minutes)
    determinant = variance_product - covariance(miles, minutes) ** 2
    safe_determinant = F.when(
        determinant > _COLLINEARITY_TOLERANCE * variance_product, determinant
    )

    def solve_coefficient(regressor: str, other_regressor: str) -> Column:
        cross_term = covariance(other_regressor, fare) * covariance(miles, minutes)
        return (
            covariance(regressor, fare) * variance(other_regressor) - cross_term
        ) / safe_determinant

    per_mile = solve_coefficient(miles, minutes)
    per_minute = solve_coefficient(minutes, miles)
    residual_variance = (
        variance(fare)
        - per_mile * covariance(miles, fare)
        - per_minute * covariance(minutes, fare)
    )
    return trips.groupBy(*group_keys).agg(
        F.count("*").alias("trips"),
        (F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.sqrt(F.abs(residual_variance)).alias("rmse"),
    )


def fit_monthly_prices(trips: DataFrame, min_trips: int = 100) -> DataFrame:
    """Fit effective prices for each month with at least `min_trips` trips, excluding meters left running."""
    training_df = filter_finite(trips).filter(F.col(MINUTES) <= MAX_PLAUSIBLE_MINUTES)
    return fit_prices(training_df, month_start(PICKUP).alias("pickup_month")).filter(
        F.col("trips") >= min_trips
    )


def fit_tariff(trips: DataFrame, limits: FitLimits = DEFAULT_FIT_LIMITS) -> Tariff:
    """Fit one tariff to all trips within `limits`. Fall back to a flat fare of 1 if there is no unique solution."""
    prices = fit_prices(
        filter_plausible(trips, limits).filter(F.col("fare_amount") <= limits.max_fare)
    ).first()
    if prices.base_fare is None:
        return Tariff(1.0, 0.0, 0.0)
    return Tariff(prices.base_fare, prices.per_mile, prices.per_minute)
