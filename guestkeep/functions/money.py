"""Monetary amounts are summed as integer cents, so that totals never depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount_column: str) -> Column:
    return F.rint(F.col(amount_column) * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert cents to a currency amount. Null (the sum of zero rows) becomes 0."""
    return F.coalesce(cents, F.lit(0)) / 100
