"""Date ranges computed from one DataFrame and pushed down as filters to the scan of another."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestkeep.sources.store import quarter_of

_EPOCH = date(1970, 1, 1).toordinal()


class DaySpan(NamedTuple):
    """An inclusive date range, stored as epoch days so that widening a sentinel such as 9999-12-31 can't overflow."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, date_col: str) -> DaySpan:
        """Return the span from the earliest to the latest date in ``date_col``, or an empty span if ``df`` is empty."""
        first, last = df.agg(
            F.min(F.unix_date(date_col)), F.max(F.unix_date(date_col))
        ).collect()[0]
        return cls(0, -1) if first is None else cls(first, last)

    def widened(self, before: int = 0, after: int = 0) -> DaySpan:
        return DaySpan(self.first - before, self.last + after)

    def holds(self, date_col: str) -> Column:
        return F.col(date_col).between(
            *[F.date_from_unix_date(F.lit(bound)) for bound in self]
        )

    def touches_quarter(self, quarter: int) -> bool:
        first, last = (
            date.fromordinal(min(max(bound + _EPOCH, 1), date.max.toordinal()))
            for bound in self
        )
        return quarter_of(first) <= quarter <= quarter_of(last)
