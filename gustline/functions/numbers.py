"""Numeric parsing and arithmetic helpers for measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
# Fast path: a cheaper pattern that matches nearly every value. Within the length limit, a double cannot overflow.
_SIMPLE_DECIMAL_PATTERN = r"\A[0123456789.-]+\z"
_MAX_SIMPLE_DECIMAL_LENGTH = 300
# Doubles this large have no fractional part, and scaling them can overflow a long.
_DOUBLE_INTEGER_THRESHOLD = 2.0**53


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces; return null for anything else.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats, and a single
    ``NaN`` would propagate to every mean that includes it.
    """
    number = text.try_cast("double")
    is_finite_decimal = text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf"))
    is_simple_decimal = (
        F.octet_length(text) <= _MAX_SIMPLE_DECIMAL_LENGTH
    ) & text.rlike(_SIMPLE_DECIMAL_PATTERN)
    return F.when(is_simple_decimal | is_finite_decimal, number)


def round_down(value: Column, step: float) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return F.when(
        F.abs(value) < _DOUBLE_INTEGER_THRESHOLD, F.floor(value / step) * float(step)
    ).otherwise(value)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Compute ``ceil(dividend / divisor)`` for non-negative integers without floating-point error."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def has_variance(variance: Column, mean: Column) -> Column:
    """Check whether the variance of computed means exceeds rounding error. For raw values, use ``max > min``."""
    return variance > mean * mean * 1e-14
