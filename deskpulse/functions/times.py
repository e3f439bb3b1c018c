"""Date and time arithmetic on UTC timestamps stored as `timestamp_ntz`.

`date_trunc`, `timestamp_diff` and `unix_seconds` interpret these timestamps in the session time zone, which shifts
results around DST transitions. The functions in this module are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    dayofweek,
    expr,
    hour,
    lit,
    make_dt_interval,
    sequence,
    trunc,
    weekday,
)

from deskpulse.functions.columns import ColumnLike, as_column, integer_divide

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000


def literal(time: datetime | None) -> Column:
    """Convert a naive `datetime` to a `timestamp_ntz` literal. Plain `lit` would apply the system time zone."""
    return lit(time and time.isoformat()).cast("timestamp_ntz")


def seconds(num_seconds: Column | int) -> Column:
    """Convert seconds to an interval that can be added to a timestamp or compared with a timestamp difference."""
    return expr("INTERVAL '0 00:00:01' DAY TO SECOND") * num_seconds


def seconds_since_year_one(time: ColumnLike) -> Column:
    """Return the whole seconds elapsed since 0001-01-01, which is a Monday."""
    return (as_column(time) - literal(datetime.min)).cast("long")


def truncate_to_second(time: ColumnLike) -> Column:
    """Truncate a timestamp to the second."""
    return literal(datetime.min) + seconds(seconds_since_year_one(time))


def period_number(time: ColumnLike, period_seconds: int) -> Column:
    """Return the index of the tumbling window of length `period_seconds` that contains the timestamp."""
    return integer_divide(seconds_since_year_one(time), period_seconds)


def whole_seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return `end` minus `start` in seconds, truncating both to the second first."""
    return seconds_since_year_one(end) - seconds_since_year_one(start)


def exact_seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return `end` minus `start` in seconds as a decimal, so sums have no rounding error."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return `end` minus `start` in seconds as a double."""
    return exact_seconds_between(start, end).cast("double")


def to_date(time: ColumnLike) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def start_of_day(date: ColumnLike) -> Column:
    """Convert a date to a timestamp at midnight."""
    return as_column(date).cast("timestamp_ntz")


def week_start(time: ColumnLike = "created_at") -> Column:
    """Return the Monday of the week containing the timestamp."""
    return trunc(to_date(time), "week").alias("week_start")


def week_starts_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return an array of Mondays from the week of `start` to the week of `end`, inclusive."""
    return sequence(week_start(start), week_start(end), expr("INTERVAL 7 DAYS"))


def hour_start(time: ColumnLike = "created_at") -> Column:
    """Truncate a timestamp to the hour."""
    return (start_of_day(to_date(time)) + make_dt_interval(hours=hour(time))).alias(
        "hour_start"
    )


def weekday_from_monday(time: ColumnLike = "created_at") -> Column:
    """Return the day of the week, from Monday (0) to Sunday (6)."""
    return weekday(to_date(time)).alias("day_of_week")


def weekday_from_sunday(time: ColumnLike = "created_at") -> Column:
    """Return the day of the week, from Sunday (0) to Saturday (6)."""
    return (dayofweek(to_date(time)) - 1).alias("day_of_week")


def iso_weekday(time: ColumnLike = "created_at") -> Column:
    """Return the ISO day of the week, from Monday (1) to Sunday (7)."""
    return (weekday(to_date(time)) + 1).alias("day_of_week_iso")


def hour_of_day(time: ColumnLike = "created_at") -> Column:
    """Return the hour of the day, from 0 to 23."""
    return hour(time).alias("hour_of_day")


def to_local_time(time: ColumnLike, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in `time_zone`."""
    return convert_timezone(lit("UTC"), lit(time_zone), time)
