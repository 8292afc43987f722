"""Aggregates and ratios for reports. A flag may be a boolean (cleaned data) or 1/0 (the warehouse)."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In a pre-aggregated DataFrame, the number of identical rows that each row represents; see ``operators.tallies``.
ROW_WEIGHT_COLUMN = "_tally"


def is_set(flag: str) -> Column:
    """Check whether the flag is true or 1. The cast is optimised away, so Parquet predicate pushdown still applies."""
    return F.col(flag).cast("int") == 1


def flag_label(flag: str) -> Column:
    """Convert a flag to the chart label ``true``, ``false`` or, if missing, ``nan``."""
    value = F.col(flag).cast("int")
    return F.when(value == 1, "true").when(value == 0, "false").otherwise("nan")


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Count all rows, or those matching ``condition``, using row weights if ``df`` has them."""
    if ROW_WEIGHT_COLUMN in df.columns:
        return sum_or_zero(
            ROW_WEIGHT_COLUMN
            if condition is None
            else F.when(condition, F.col(ROW_WEIGHT_COLUMN))
        )
    return F.count("*") if condition is None else F.count_if(condition)


def count_flagged(flag: str) -> Column:
    """Count rows with the flag set, ignoring row weights. Returns 0 if there are none."""
    return F.count_if(is_set(flag))


def sum_flag(df: DataFrame, flag: str) -> Column:
    """Count rows with the flag set, using any row weights. Returns null rather than 0 if the flag is always null."""
    indicator = is_set(flag).cast("int")
    return F.sum(
        indicator * F.col(ROW_WEIGHT_COLUMN)
        if ROW_WEIGHT_COLUMN in df.columns
        else indicator
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.zeroifnull(F.sum(column))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to roll counts up to a coarser grain."""
    return [F.sum(column).alias(column) for column in columns]


def weighted_mode(value: str, weight: str = "total") -> Column:
    """Return the non-null value with the highest weight, or the lowest such value on a tie. Expects one row per value."""
    return F.min(F.when(F.isnotnull(value), F.struct(F.negative(weight), value)))[value]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals, truncating the result. Returns null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullifzero(F.lit(divisor)))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide integers or decimals, rounding half away from zero without floating-point error.

    The denominator must not be negative. Returns null if it is 0.
    """
    scale = 10**decimals
    scaled_ratio = integer_divide(
        F.abs(numerator) * Decimal(2 * scale) + denominator, 2 * denominator
    )
    return F.when(numerator < 0, -scaled_ratio).otherwise(scaled_ratio) / scale


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimals: 1 of 32 is 3.13."""
    return rounded_ratio(100 * part, total, 2)
