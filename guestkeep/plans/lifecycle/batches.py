"""Track which of a feed's weekly batches have been applied to a store.

A batch is identified by its date and a digest of its message IDs, so a late-arriving file causes it to be reprocessed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestkeep.session import collect_at_most
from guestkeep.sources.store import Store

MAX_BATCHES = 100_000


@dataclass(frozen=True)
class Batches:
    """A set of batches from the feed ``name``, keyed by batch date."""

    name: str
    feed: DataFrame
    digests: Mapping[date, list[int]]

    @classmethod
    def of(cls, name: str, feed: DataFrame) -> Batches:
        digests = feed.groupBy("batch_date").agg(
            F.array(F.count("*"), F.bit_xor(F.xxhash64("message_id")))
        )
        return cls(
            name,
            feed,
            dict(sorted(collect_at_most(digests, MAX_BATCHES, "batch dates"))),
        )

    @property
    def dates(self) -> list[date]:
        return list(self.digests)

    @property
    def messages(self) -> DataFrame:
        return self.feed.where(F.col("batch_date").isin(self.dates))

    def on(self, batch_date: date) -> Batches:
        return replace(
            self,
            digests={
                day: digest for day, digest in self.digests.items() if day == batch_date
            },
        )

    def new_to(self, store: Store) -> Batches:
        applied = store.notes.get("batches", {}).get(self.name, {})
        return replace(
            self,
            digests={
                day: digest
                for day, digest in self.digests.items()
                if applied.get(str(day)) != digest
            },
        )

    def note_as_applied(self, store: Store) -> None:
        applied = store.notes.setdefault("batches", {}).setdefault(self.name, {})
        applied.update({str(day): digest for day, digest in self.digests.items()})
