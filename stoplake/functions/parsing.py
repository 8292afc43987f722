"""Parse raw strings into typed values. Invalid input returns null, regardless of time zone or ANSI mode.

Strip numbers and times first, in a separate projection: these expressions reference their input several times, and
Spark would otherwise repeat the strip for each reference.
"""

import math
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from stoplake.functions.constants import is_one_of
from stoplake.functions.text import lower
from stoplake.functions.times import literal_date

# Spark's casts also accept values such as '41d' and '2020-1', so every cast is guarded by a regex.
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_PLAIN_NUMBER_PATTERN = r"\A-?\d{1,9}(?:\.\d{1,20})?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_US_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"
_LENIENT_TIME_PATTERN = r"\A(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"


def parse_flag(text: Column, yes: Sequence[str], no: Sequence[str]) -> Column:
    """Parse a boolean using the lower-case ``yes`` and ``no`` tokens, ignoring case and surrounding whitespace."""
    # Fast path: nearly every value is an exact ``no`` token or the first one capitalised, so skip the strip and lookup.
    is_exact_no = is_one_of(text, (no[0].title(), *no))
    token_index = F.when(is_exact_no, 1).otherwise(
        F.find_in_set(lower(text), F.lit(",".join([*no, *yes])))
    )
    return F.nullifzero(token_index) > len(no)


def parse_bounded_number(text: Column, min_value: float, max_value: float) -> Column:
    """Parse a double between ``min_value`` and ``max_value``, inclusive."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_NUMBER_PATTERN) & number.between(min_value, max_value), number
    )


def finite_number(text: Column) -> Column:
    """Parse a finite double."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def exact_number(text: Column, decimal_type: str) -> Column:
    """Parse a number as ``decimal_type``, rounding half away from zero. Returns null on overflow."""
    # Handle extreme exponents as doubles, since expanding them as decimals takes unbounded time.
    magnitude = F.when(text.rlike(_NUMBER_PATTERN), F.abs(text.try_cast("double")))
    is_safe_to_cast = text.rlike(_PLAIN_NUMBER_PATTERN) | (
        F.abs(F.log10(magnitude)) <= 40
    )
    return F.when(is_safe_to_cast, text).when(magnitude < 1, "0").try_cast(decimal_type)


def whole_number(text: Column, integer_type: str) -> Column:
    """Parse as ``integer_type``, rounding half away from zero (``2015.0`` is 2015). Returns null on overflow."""
    return exact_number(text, "decimal(18,0)").try_cast(integer_type)


def iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_export_date(
    text: Column, max_year: int, extra_formats: Iterable[str] = ()
) -> Column:
    """Parse a date with ``parse_date``, returning null for dates after ``max_year``."""
    # Clamp to the first out-of-range date so that the input is parsed only once.
    cutoff_date = literal_date(date(max_year + 1, 1, 1))
    return F.nullif(F.least(parse_date(text, extra_formats), cutoff_date), cutoff_date)


def parse_date(text: Column, extra_formats: Iterable[str] = ()) -> Column:
    """Parse a date as month/day/year, ISO, or one of the Spark date patterns in ``extra_formats``."""
    year_first = F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    return F.coalesce(
        F.when(text.rlike(_US_DATE_PATTERN), year_first.try_cast("date")),
        iso_date(text),
        *(F.try_to_date(text, pattern) for pattern in extra_formats),
    )


def clock_time(text: Column) -> Column:
    """Normalise a 24-hour time to ``HH:mm:ss``, accepting dot separators and missing leading zeros."""
    time_str = F.replace(text, F.lit("."), F.lit(":"))
    padded = F.when(F.length(time_str) == len("HH:mm:ss"), time_str).otherwise(
        F.regexp_replace(time_str, r"\b\d\b", "0$0")
    )
    return F.when(time_str.rlike(_LENIENT_TIME_PATTERN), padded)


def embedded_time(text: Column) -> Column:
    """The first ``dd:dd:dd`` anywhere in the text, as in ``0 days 07:05:00``."""
    return F.regexp_substr(text, F.lit(r"\d\d:\d\d:\d\d"))
