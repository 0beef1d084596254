"""Ratio and percentage expressions that handle division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(F.col(numerator) * 100.0, F.col(denominator))


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return a percentage of counts, rounded half-even to two decimals. Scaling before dividing keeps ties exact."""
    return F.rint(F.try_divide(F.col(numerator) * 10000.0, F.col(denominator))) / 100


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
