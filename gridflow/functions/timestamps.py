"""Timestamp helpers. Readings use timezone-naive wall-clock times, so no result depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    lit,
    minute,
    month,
    weekday,
    when,
    year,
)

# Spark's casts also accept padded, partial and zone-qualified strings, so validate the exact format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` string as a date; null for any other input."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def is_clock_time(text: Column) -> Column:
    """Check whether the string is an `HH:mm` time between 00:00 and 23:59."""
    return text.rlike(rf"\A{_TIME_PATTERN}\z")


def parse_timestamp(date: Column, time: Column) -> Column:
    """Combine `yyyy-MM-dd` and `HH:mm` strings into a timestamp; null if either is missing or invalid."""
    text = concat(date, lit(" "), time)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Extract the five calendar features of a timestamp. Monday is day 0 of the week."""
    return {
        "year": year(ts),
        "month": month(ts),
        "day": dayofmonth(ts),
        "hour": F.hour(ts),
        "day_of_week": weekday(ts),
    }


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock minutes from `start` to `end`."""
    return (end - start).cast("interval minute").cast("bigint")


def hour_start(ts: Column) -> Column:
    """Truncate a reading's timestamp to the hour. `date_trunc` would convert through the session time zone."""
    return ts - minute(ts).cast("interval minute")


def timestamp_at_hour(date: Column, hour: Column) -> Column:
    return date.cast("timestamp_ntz") + hour.cast("interval hour")
