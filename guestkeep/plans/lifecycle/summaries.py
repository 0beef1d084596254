"""Materialized summaries that avoid rescanning the same partitions in consecutive weekly runs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from guestkeep.sources.scratch import materialize
from guestkeep.sources.store import Part, QuarterPredicate, Store, quarter_of
from guestkeep.sources.tables import Table


class Summary:
    """View of a date-partitioned table that applies ``summarize`` to quarters after that of ``last_cutoff``.

    No run up to that cutoff rewrites those partitions, so their summary is materialized once, on the first read that
    includes any. Earlier quarters and parts appended afterwards are scanned directly.
    """

    def __init__(
        self,
        table: Table,
        last_cutoff: datetime,
        summarize: Callable[[DataFrame], DataFrame],
    ):
        self.table = table
        self._boundary = quarter_of(last_cutoff.date())
        self._condense = summarize
        self._covered: set[Part] = set()
        self._rows: DataFrame | None = None

    def read(
        self, store: Store, quarter_filter: QuarterPredicate | None = None
    ) -> DataFrame:
        parts = store.parts(self.table, quarter_filter)
        if self._rows is None or not self._covered.issubset(parts):
            stable = [
                part
                for part in parts
                if part.quarter is not None and part.quarter > self._boundary
            ]
            if not stable:
                return store.scan(self.table, parts)
            self._rows, self._covered = materialize(
                self._condense(store.scan(self.table, stable))
            ), set(stable)
        unsummarized_df = store.scan(
            self.table, [part for part in parts if part not in self._covered]
        )
        return self._rows.union(unsummarized_df.select(self._rows.columns))
