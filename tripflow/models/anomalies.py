"""Anomaly scoring to detect bad trip records that fixed quality rules miss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.measures import is_finite
from tripflow.functions.rules import DEFAULT_FIT_LIMITS, FitLimits
from tripflow.models.duration import fit_duration_model
from tripflow.models.tariff import fit_tariff
from tripflow.operators.areas import with_districts, with_straight_miles
from tripflow.operators.cleaning import filter_finite
from tripflow.schemas import MINUTES
from tripflow.sources.scratch import materialize

FACTORS = ("fare", "duration", "distance", "route")
# Sentinel above any score that finite inputs can produce.
UNMEASURABLE_SCORE = 1e6

# Added to both distances, because centroid distance is unreliable within an area or between adjacent areas.
_AREA_MILES = 1.0
# The 10th and 90th percentiles of a normal distribution lie this many standard deviations apart.
_STDDEVS_P10_TO_P90 = 2.563
# Lower bound on the spread, so deviations of a few percent are never anomalous even in low-variance data.
_MIN_SPREAD = 0.05
_BINS_PER_LOG_UNIT = 200
_HOURS_PER_PERIOD = 4


def score_anomalies(
    trips: DataFrame, areas: DataFrame, limits: FitLimits = DEFAULT_FIT_LIMITS
) -> DataFrame:
    """Add `anomaly_score` and its largest contributor, `main_factor`. Typical trips score below 3.

    The score is the Euclidean norm of four robust z-scores: fare versus the tariff, duration versus the
    duration model, distance versus the straight-line distance between areas, and route rarity for the
    time of day.

    Trips with a NaN or infinite fare or distance are excluded from fitting and get `UNMEASURABLE_SCORE`. The
    input is read once, joined to the areas and materialized, so pass only the columns needed in the result.
    """
    enriched_trips = materialize(
        with_straight_miles(with_districts(trips, areas), areas)
    )
    residuals_df = _with_log_residuals(enriched_trips, limits)
    scales = _robust_scales(filter_finite(residuals_df))
    deviations = {}
    for factor in FACTORS:
        median, spread = scales.get(factor, (0.0, _MIN_SPREAD))
        z_score = (F.col(factor) - median) / spread
        # The route factor is one-sided, as only rare routes are anomalous; the others are two-sided.
        deviations[factor] = F.greatest(
            z_score if factor == "route" else F.abs(z_score), F.lit(0.0)
        )

    score = F.sqrt(sum(F.col(factor) * F.col(factor) for factor in FACTORS))
    main_factor = F.coalesce(
        *(F.when(F.col(factor) == F.greatest(*FACTORS), factor) for factor in FACTORS)
    )
    non_finite_factor = F.when(~is_finite("fare_amount"), "fare").when(
        ~is_finite("trip_distance"), "distance"
    )
    return residuals_df.withColumns(deviations).select(
        *trips.columns,
        F.when(non_finite_factor.isNull(), score)
        .otherwise(UNMEASURABLE_SCORE)
        .alias("anomaly_score"),
        F.coalesce(non_finite_factor, main_factor).alias("main_factor"),
    )


def _with_log_residuals(trips: DataFrame, limits: FitLimits) -> DataFrame:
    """Add one column per factor containing log(observed / expected), or null if unknown."""
    route_keys = ["pickup_district", "period", "dropoff_district"]
    trips = trips.withColumn(
        "period", F.floor(F.col("pickup_hour") / _HOURS_PER_PERIOD)
    )
    rarity = F.log(
        F.sum("count").over(Window.partitionBy("pickup_district")) / F.col("count")
    )
    rarity_df = materialize(
        filter_finite(trips)
        .groupBy(route_keys)
        .count()
        .select(*route_keys, rarity.alias("route"))
    )
    straight_miles = F.when(is_finite("straight_miles"), F.col("straight_miles"))
    residuals = {
        "fare": fit_tariff(trips, limits).log_ratio(),
        "duration": F.log(F.col(MINUTES) / fit_duration_model(trips, limits).minutes()),
        "distance": F.log(
            (F.col("trip_distance") + _AREA_MILES) / (straight_miles + _AREA_MILES)
        ),
    }
    return trips.join(rarity_df, route_keys, "left").withColumns(residuals)


def _robust_scales(residuals_df: DataFrame) -> dict[str, tuple[float, float]]:
    """Estimate each factor's median and robust standard deviation from a histogram of a few thousand bins."""
    bins = (
        residuals_df.select(F.posexplode(F.array(*FACTORS)).alias("factor", "gap"))
        .groupBy(
            "factor",
            (F.rint(F.col("gap") * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT).alias(
                "gap"
            ),
        )
        .count()
    )
    deciles = (
        bins.groupBy("factor")
        .agg(F.percentile("gap", [0.1, 0.5, 0.9], F.col("count")).alias("found"))
        .dropna()
    )
    return {
        FACTORS[factor_index]: (
            median,
            max((p90 - p10) / _STDDEVS_P10_TO_P90, _MIN_SPREAD),
        )
        for factor_index, (p10, median, p90) in deciles.collect()
    }
