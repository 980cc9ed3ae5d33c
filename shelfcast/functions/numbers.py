"""Column expressions for rounding, exact integer arithmetic and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(value: Column) -> Column:
    """Cast a BIGINT to decimal so that multiplying two of them cannot overflow."""
    return value.cast("decimal(19, 0)")


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of two non-negative numbers, or null if the divisor is 0."""
    return F.when(F.lit(divisor) != 0, F.call_function("div", dividend, F.lit(divisor)))


def scale_floor(units: Column, numerator: Column, denominator: Column | int) -> Column:
    """Return ``floor(units * numerator / denominator)`` using exact arithmetic."""
    return floor_divide(
        to_wide_decimal(units) * to_wide_decimal(numerator), denominator
    )


def non_negative(value: Column | str) -> Column:
    """Replace negative values and nulls with 0."""
    return F.greatest(value, F.lit(0))


def clamp(value: Column, upper_bound: Column | str) -> Column:
    """Clamp ``value`` between 0 and ``upper_bound``."""
    return F.least(non_negative(value), upper_bound)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def bitmap_bucket(value: Column) -> Column:
    """Return a grouping key that buckets integers into ranges of 64 consecutive values."""
    return F.shiftright(value, 6)


def bitmap_distinct_count(value: Column) -> Column:
    """Return the exact distinct count within one ``bitmap_bucket``, shuffling one bit per value instead of a row."""
    return F.bit_count(
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63))
        )
    )


def round_to_units(prediction: Column | str) -> Column:
    """Round a prediction to whole units using half-even rounding."""
    return F.rint(prediction).cast("bigint")


def mean_half_even(summed: Column, count: Column) -> Column:
    """Return the mean of integers, rounded half-even to two decimal places. Decimal division keeps ties exact."""
    return F.bround(to_wide_decimal(summed) / to_wide_decimal(count), 2).cast("double")


def mean_half_up(summed: Column, count: Column) -> Column:
    """Like ``mean_half_even``, but round ties away from zero."""
    return F.round(to_wide_decimal(summed) / to_wide_decimal(count), 2).cast("double")


def format_thousands(value: Column | str) -> Column:
    return F.format_number(value, 0)


def format_two_decimals(value: Column) -> Column:
    return F.when(value.isNotNull(), F.format_string("%.2f", value))
