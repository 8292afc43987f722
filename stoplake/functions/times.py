"""Date and time features of a stop. Stops are recorded in local wall-clock time, so no time zone applies."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stoplake.functions.constants import literal_array
from stoplake.schema import MONTHS, UNKNOWN, WEEKDAYS

_TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def literal_date(value: datetime.date) -> Column:
    """Return a date literal. Unlike ``lit``, this bypasses the JVM's time zone and legacy calendar."""
    return F.to_date(F.lit(value.isoformat()))


def month_number(date: Column) -> Column:
    """Return the year and month as a sortable ``yyyyMM`` integer, such as 202403, or 0 for null."""
    return F.zeroifnull(F.year(date) * 100 + F.month(date))


def null_if_invalid_time(time_str: Column) -> Column:
    """Return the string if it is a valid time in strict ``HH:mm:ss`` format, otherwise null."""
    return F.when(time_str.rlike(_TIME_PATTERN), time_str)


def extract_hour(time_str: Column) -> Column:
    """Extract the hour from a valid ``HH:mm:ss`` string."""
    return F.substring(time_str, 1, 2).cast("tinyint")


def time_of_day(hour: Column) -> Column:
    """Map an hour to its time-of-day label, or ``Unknown`` for null."""
    return (
        F.when(hour.isNull(), UNKNOWN)
        .when(hour.between(5, 11), "Morning")
        .when(hour.between(12, 16), "Afternoon")
        .when(hour.between(17, 20), "Evening")
        .otherwise("Night")
    )


def weekday_name(date: Column) -> Column:
    """Return the full English weekday name for a date."""
    return F.get(literal_array(WEEKDAYS), F.weekday(date))


def month_name(month: Column) -> Column:
    """Map months 1 to 12 to ``Jan`` through ``Dec``, and other numbers to null."""
    return F.get(literal_array(MONTHS), month - 1)


def combine_date_time(date: Column, time_str: Column) -> Column:
    """Combine a date and an ``HH:mm:ss`` string into a ``timestamp_ntz``. Returns null if the time is invalid."""
    hours, minutes, seconds = (
        F.substring(time_str, start, 2).cast("int") for start in (1, 4, 7)
    )
    since_midnight = F.make_dt_interval(hours=hours, mins=minutes, secs=seconds)
    return F.when(
        time_str.rlike(_TIME_PATTERN), date.cast("timestamp_ntz") + since_midnight
    )
