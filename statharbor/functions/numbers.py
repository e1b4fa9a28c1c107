"""Strict numeric parsing of dirty text, and numerically stable sums that can be compared for ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, rint, when

DECIMALS = 6
EPSILON = 1e-9
_FIXED_POINT_SCALE = 1 << 20

# Spark's own casts also accept "NaN", "Infinity", "1d", hexadecimal floats and control characters.
_INTEGER = r"\A\s*+[+-]?+[0-9]++\s*+\z"
_DECIMAL = r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
_DIGITS = r"\A[0-9]++\z"


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer as `data_type`; null on invalid input or overflow."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def to_double(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent; null otherwise."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def is_digits(text: Column) -> Column:
    """Check whether the text consists only of one or more ASCII digits."""
    return text.rlike(_DIGITS)


def digits_to_long(text: Column) -> Column:
    """Parse digits with no sign or whitespace as a bigint; null on invalid input or overflow."""
    return when(is_digits(text), text.try_cast("bigint"))


def floor_divide(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down for negative numbers too."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def round_metric(value: Column) -> Column:
    """Round to the precision at which totals and differences are published."""
    return F.round(value, DECIMALS)


def rounded_sum(value: Column) -> Column:
    """Aggregate to a rounded sum, or null if there are no non-null values.

    Integers sum exactly in a double. Each value is split into an integer part, a fixed-point fraction and a
    negligible remainder, so that row order does not affect ties between large groups.
    """
    integer_part = rint(value)
    scaled_fraction = (value - integer_part) * _FIXED_POINT_SCALE
    fraction = (
        F.sum(rint(scaled_fraction)) + F.sum(scaled_fraction - rint(scaled_fraction))
    ) / _FIXED_POINT_SCALE
    return round_metric(F.sum(integer_part) + fraction)


def snap_to_zero(value: Column) -> Column:
    """Replace values within `EPSILON` of zero with 0 to remove floating-point noise."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)
