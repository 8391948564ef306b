"""Sum and ratio expressions. Ratios return null instead of an error, infinity or an unreliable value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.values import to_column

# Monetary amounts below this magnitude are rounding error from floating-point addition.
MONEY_TOLERANCE = 0.001


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(to_column(numerator) * 100.0, denominator)


def average_per_case(total: Column | str, case_count: Column | str) -> Column:
    """Return the average per case, or null if there are no cases or the result is not finite."""
    average = F.try_divide(total, case_count)
    return F.when(F.abs(average) < float("inf"), average)


def observed_expected_ratio(
    observed: Column | str, expected: Column | str, min_expected: float = 1.0
) -> Column:
    """Return the observed-to-expected ratio, or null if the expected count is too low for a reliable ratio.

    The expected count is rounded for the threshold check, so ten counts of 0.1 pass in any summation order.
    """
    return F.when(
        F.round(expected, 6) >= min_expected, F.try_divide(observed, expected)
    )


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles, ignoring nulls."""
    return F.aggregate(F.array_compact(values), F.lit(0.0), lambda acc, x: acc + x)


def snap_to_zero(value: Column | str, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with zero, preserving nulls."""
    value = to_column(value)
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
