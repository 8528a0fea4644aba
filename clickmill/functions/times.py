"""Time arithmetic in UTC. Nothing here depends on the session's time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def epoch_seconds(rows: DataFrame, column: str) -> Column:
    """Seconds since 1970, rounded down. A time without a zone is read as UTC."""
    if isinstance(rows.schema[column].dataType, TimestampNTZType):
        # A cast to an instant would pass through the session's zone and its clock changes.
        days = F.unix_date(F.to_date(column)).cast("long")
        return (
            days * DAY
            + F.hour(column) * HOUR
            + F.minute(column) * MINUTE
            + F.second(column)
        )
    return F.unix_seconds(column)


def period_number(time: Column | str, seconds: int) -> Column:
    """Which period of the given length, counted from 1970, holds the time."""
    return F.floor(F.unix_seconds(time) / seconds)


def utc_date(time: Column | str) -> Column:
    """The UTC calendar date of a time."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """The UTC hour of the day, 0 to 23."""
    return F.pmod(period_number(time, HOUR), F.lit(24)).cast("int")


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """Elapsed microseconds; negative when ``later`` comes first."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def whole_minutes(seconds: Column) -> Column:
    """Seconds as minutes with the fraction cut off, so 1,859 seconds are 30 minutes."""
    return (seconds / MINUTE).cast("long")
