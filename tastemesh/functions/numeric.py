"""Numeric helpers that keep floating-point noise out of filters, rankings and results.

Spark sums rows in a nondeterministic order, so the low-order bits of a sum vary between runs.
All comparisons with zero and all rankings use this module to keep results reproducible.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    rint,
    shiftright,
    try_divide,
    when,
)

EPSILON = 1e-9
ERROR_EPSILON = 1e-6
RANKING_DECIMALS = 9


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def snap_to_zero(value: Column | str, tolerance: float = EPSILON) -> Column:
    """Return exactly 0 if the absolute value is below ``tolerance``, otherwise the value."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(as_column(value))


def clamp(
    value: Column | str, lower_bound: Column | str, upper_bound: Column | str
) -> Column:
    return greatest(lower_bound, least(upper_bound, value))


def is_positive(value: Column | str) -> Column:
    return as_column(value) > EPSILON


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def ranking_key(value: Column | str, decimals: int = RANKING_DECIMALS) -> Column:
    """Return a sort key for the value at ``decimals`` decimal places, avoiding the cost of ``round``."""
    return rint(as_column(value) * 10.0**decimals)


def at_least(value: Column | str, threshold: float) -> Column:
    """Check ``value >= threshold`` with both sides rounded to ranking precision."""
    return ranking_key(value) >= ranking_key(lit(threshold))


def absolute_error(predicted: Column | str, actual: Column | str) -> Column:
    return snap_to_zero(F.abs(as_column(predicted) - as_column(actual)), ERROR_EPSILON)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def pair_count(size: Column | str) -> Column:
    """Return the number of unordered pairs among ``size`` elements."""
    size = as_column(size)
    return shiftright(size * (size - 1), 1)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))
