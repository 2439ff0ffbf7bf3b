"""Data quality rules that determine which trips are loaded into the cleaned table."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.schemas import DROPOFF, MINUTES, PICKUP, SPEED

# Trips outside these limits are still valid, but suggest a faulty meter.
MIN_PLAUSIBLE_MPH = 1
MAX_PLAUSIBLE_MPH = 80
MAX_PLAUSIBLE_MINUTES = 180
MAX_PLAUSIBLE_FARE = 1000


@dataclass(frozen=True)
class FitLimits:
    """Bounds on model training data. Trips outside them are excluded from training but still scored."""

    min_mph: float = MIN_PLAUSIBLE_MPH
    max_mph: float = MAX_PLAUSIBLE_MPH
    max_minutes: float = MAX_PLAUSIBLE_MINUTES
    max_fare: float = MAX_PLAUSIBLE_FARE


DEFAULT_FIT_LIMITS = FitLimits()


def quality_rules() -> dict[str, Column]:
    """Return the predicates a valid trip must satisfy, keyed by name. Null fails a rule; NaN counts as positive."""
    return {
        "fare": F.col("fare_amount") > 0,
        "distance": F.col("trip_distance") > 0,
        "duration": F.col(MINUTES) > 0,
        "pickup": F.col(PICKUP).isNotNull(),
        "dropoff": F.col(DROPOFF).isNotNull(),
        "order": F.col(DROPOFF) > F.col(PICKUP),
    }


def passes_rules() -> Column:
    """Return true for valid trips and false or null otherwise, in a form that allows Parquet predicate pushdown."""
    return reduce(and_, quality_rules().values())


def is_plausible(limits: FitLimits = DEFAULT_FIT_LIMITS) -> Column:
    """Check that speed and duration are within `limits`, to exclude faulty odometers and meters left running."""
    return F.col(SPEED).between(limits.min_mph, limits.max_mph) & (
        F.col(MINUTES) <= limits.max_minutes
    )


def fails(rule: Column) -> Column:
    """Return true where `rule` is false or null."""
    return ~rule.eqNullSafe(True)


def failed_rules() -> Column:
    """Return the comma-separated names of the rules a trip fails, or an empty string for a valid trip."""
    return F.concat_ws(
        ",", *(F.when(fails(rule), name) for name, rule in quality_rules().items())
    )
