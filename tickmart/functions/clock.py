"""Date and time helpers. All lake timestamps are timezone-naive Seoul local time."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SEOUL = timezone(timedelta(hours=9))

# Trading session bounds in minutes since midnight: 09:00 to 15:30, inclusive.
MARKET_OPEN_MINUTE = 9 * 60
MARKET_CLOSE_MINUTE = 15 * 60 + 30


def to_seoul_time(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` (default: now) to naive Seoul time. Naive input is treated as Seoul time."""
    dt = dt or datetime.now(SEOUL)
    return dt.astimezone(SEOUL).replace(tzinfo=None) if dt.tzinfo else dt


def days_between(start: datetime, end: datetime) -> list[date]:
    """Return the calendar dates from ``start`` to ``end``, inclusive."""
    return [
        date.fromordinal(day) for day in range(start.toordinal(), end.toordinal() + 1)
    ]


def timestamp_ntz_lit(dt: datetime | None = None) -> Column:
    """Return ``dt`` (default: now) as a ``timestamp_ntz`` literal in Seoul time."""
    return F.lit(to_seoul_time(dt).isoformat()).cast("timestamp_ntz")


def add_minutes(time: Column, minutes: Column | int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), time)


def minute_of_day(time: Column) -> Column:
    return F.hour(time) * 60 + F.minute(time)


def floor_time(time: Column, minutes: int) -> Column:
    """Round ``time`` down to a multiple of ``minutes`` since midnight."""
    minute = minute_of_day(time)
    return add_minutes(
        time.cast("date").cast("timestamp_ntz"), minute - minute % minutes
    )


def ceil_time(time: Column, minutes: int) -> Column:
    """Round ``time`` up to a multiple of ``minutes`` since midnight."""
    return add_minutes(
        floor_time(time - F.expr("INTERVAL 1 MICROSECOND"), minutes), minutes
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def is_weekday(day: Column) -> Column:
    return F.weekday(day) < 5


def in_market_hours(time: Column) -> Column:
    """Check whether ``time`` is in weekday trading hours, at minute precision (15:30:59 counts)."""
    return is_weekday(time) & minute_of_day(time).between(
        MARKET_OPEN_MINUTE, MARKET_CLOSE_MINUTE
    )


def within_lookback(time: Column, window_end: Column, minutes: Column | int) -> Column:
    """Check whether ``time`` is in the ``minutes`` up to ``window_end``, both bounds inclusive."""
    return time.between(add_minutes(window_end, -minutes), window_end)


def iso_text(value: Column) -> Column:
    """Format a date or timestamp as ISO 8601, with six fractional digits unless all are zero."""
    text = F.translate(value.cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def compact_text(value: Column) -> Column:
    """Format a date as ``YYYYMMDD`` or a timestamp as ``YYYYMMDDTHHmmss``."""
    return F.translate(F.substring(value.cast("string"), 1, 19), " -:", "T")
