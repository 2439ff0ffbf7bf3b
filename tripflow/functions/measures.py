"""Measures derived from trip timestamps and distance."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.times import epoch_seconds


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed minutes from `start` to `end`, truncating both to whole seconds before subtracting."""
    return (epoch_seconds(end) - epoch_seconds(start)) / 60


def speed_mph(miles: Column | str, minutes: Column | str) -> Column:
    """Return the speed in mph: null for a zero duration, negative if the timestamps are reversed."""
    return F.try_divide(miles, minutes) * 60


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def is_finite(value: Column | str) -> Column:
    """Check that `value` is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf
