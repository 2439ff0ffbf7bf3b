"""Timestamp parsing and calendar field extraction.

Spark's built-in `hour`, `to_date` and casts use the session time zone. These expressions take the time zone as
an argument instead, so a job produces the same tables on every cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

UTC = "UTC"

# Unit conversions. MINUTE, HOUR and DAY are in seconds.
MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# English day names, in the order of Spark's weekday numbers 1 to 7.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Regex fragments for an ISO 8601 timestamp.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string, assuming UTC if it has no offset. Return null for malformed or invalid values.

    The format is validated first because a plain cast would interpret `10:15` as that time today.
    """
    trimmed = F.trim(text)

    def matches(pattern: str) -> Column:
        return trimmed.rlike(rf"\A{pattern}\z")

    normalized = (
        F.when(
            matches(_DATE_PATTERN + _TIME_PATTERN + _SECONDS_PATTERN + _OFFSET_PATTERN),
            trimmed,
        )
        .when(
            matches(_DATE_PATTERN + _TIME_PATTERN + _SECONDS_PATTERN),
            F.concat(trimmed, F.lit("Z")),
        )
        .when(matches(_DATE_PATTERN), F.concat(trimmed, F.lit("T00:00:00Z")))
        .when(matches(_DATE_PATTERN + _TIME_PATTERN), F.concat(trimmed, F.lit(":00Z")))
        .when(
            matches(_DATE_PATTERN + _TIME_PATTERN + _OFFSET_PATTERN),
            F.regexp_replace(trimmed, rf"{_OFFSET_PATTERN}\z", ":00$0"),
        )
    )
    return normalized.try_cast("timestamp")


def cast_to_timestamp(value: Column, data_type: DataType) -> Column:
    """Cast a column of the given type to `timestamp`, treating naive values as UTC and numbers as epoch seconds."""
    if isinstance(data_type, TimestampType):
        return value
    if isinstance(data_type, TimestampNTZType | DateType):
        since_epoch = value.cast("timestamp_ntz") - F.lit("1970-01-01").cast(
            "timestamp_ntz"
        )
        return F.timestamp_seconds(since_epoch.cast("decimal(20,6)"))
    if isinstance(data_type, NumericType):
        return value.try_cast("timestamp")
    return parse_timestamp(value.cast("string"))


def epoch_seconds(instant: Column | str) -> Column:
    """Return the seconds since the Unix epoch, truncating any fraction."""
    return F.unix_timestamp(instant)


def time_bucket(instant: Column | str, seconds: int) -> Column:
    """Return the index of the `seconds`-wide bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / seconds)


def hour_start(instant: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(instant, HOUR) * HOUR)


def calendar_date(instant: Column | str, zone: str = UTC) -> Column:
    """Return the date in `zone`."""
    return F.date_from_unix_date(
        time_bucket(_to_local_time(instant, zone), DAY).cast("int")
    )


def month_start(instant: Column | str, zone: str = UTC) -> Column:
    """Return the first day of the month in `zone`."""
    return F.trunc(calendar_date(instant, zone), "month")


def week_start(instant: Column | str, zone: str = UTC) -> Column:
    """Return the Monday of the week in `zone`."""
    return F.trunc(calendar_date(instant, zone), "week")


def hour_of_day(instant: Column | str, zone: str = UTC) -> Column:
    """Return the hour in `zone`, from 0 to 23."""
    return F.pmod(time_bucket(_to_local_time(instant, zone), HOUR), F.lit(24)).cast(
        "int"
    )


def day_of_week(instant: Column | str, zone: str = UTC) -> Column:
    """Return the weekday in `zone`, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(calendar_date(instant, zone))


def day_name(weekday: Column) -> Column:
    """Return the English name of a weekday number, or null if it is outside 1 to 7."""
    return F.get(
        F.lit(list(DAY_NAMES)), F.when(weekday.between(1, 7), weekday.cast("int") - 1)
    )


def _to_local_time(instant: Column | str, zone: str) -> Column | str:
    return instant if zone == UTC else F.from_utc_timestamp(instant, zone)
