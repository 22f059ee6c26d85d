"""Column expressions for validating and cleaning measurements."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# The lowest and highest air temperature, in degrees Celsius, that the quality rules accept.
MIN_TEMPERATURE_C = -100.0
MAX_TEMPERATURE_C = 70.0


def is_valid_temperature(column: str) -> Column:
    """Return true within the accepted range (inclusive), false for NaN, and null for null."""
    return col(column).between(MIN_TEMPERATURE_C, MAX_TEMPERATURE_C)


def valid_temperature_or_null(column: str) -> Column:
    """Return the temperature if it is valid, otherwise null."""
    return when(is_valid_temperature(column), col(column))


def is_finite(column: str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return col(column).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(column: str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(column), col(column))


def is_positive(column: str) -> Column:
    """Return whether a value, such as hourly precipitation, is finite and greater than zero."""
    return (col(column) > 0) & is_finite(column)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_for_comparison(value: Column) -> Column:
    """Round to six decimals so floating-point error does not affect threshold comparisons."""
    return F.round(value, 6)
