"""Row counts and maximum customer IDs for a store's folders. Folders are immutable, so their statistics are cached."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestkeep.sources.store import Part, Store
from guestkeep.sources.tables import Table

# Unknown customer IDs this close to the bigint maximum are placeholders; reserving them would exhaust the ID range.
MIN_PLACEHOLDER_ID = 2**63 - 2**48

Snapshot = Mapping[Table, list[Part]]


class TableStats(NamedTuple):
    rows: int = 0
    highest_customer_id: int | None = None

    def merged(self, other: TableStats) -> TableStats:
        return TableStats(
            self.rows + other.rows,
            max_or_none(self.highest_customer_id, other.highest_customer_id),
        )


def max_or_none(*ids: int | None) -> int | None:
    return max((value for value in ids if value is not None), default=None)


def take_snapshot(store: Store, *tables: Table) -> Snapshot:
    return {table: store.parts(table) for table in tables}


def measure(store: Store, *snapshots: Snapshot) -> list[dict[Table, TableStats]]:
    """Compute statistics for each table in each snapshot, caching them in the store's metadata for the next commit."""
    cached_stats = store.notes.setdefault("extents", {})
    part_stats = {
        (name, key): TableStats(*stats)
        for name in cached_stats
        for key, stats in cached_stats[name].items()
    }
    uncached_parts: dict[Table, list[Part]] = {}
    for table, part in (
        (table, part)
        for snapshot in snapshots
        for table in snapshot
        for part in snapshot[table]
    ):
        if (table.name, _key(part)) not in part_stats:
            uncached_parts.setdefault(table, []).append(part)
            part_stats[table.name, _key(part)] = TableStats()

    if uncached_parts:
        scans = [
            store.scan(table, parts, with_file=True).select(
                F.lit(table.name).alias("table"), "file", "customer_id"
            )
            for table, parts in uncached_parts.items()
        ]
        non_placeholder_id = F.when(
            F.col("customer_id") < MIN_PLACEHOLDER_ID, F.col("customer_id")
        )
        file_stats = (
            reduce(DataFrame.union, scans)
            .groupBy("table", "file")
            .agg(F.count("*"), F.max(non_placeholder_id))
        )
        part_lookups = {
            table.name: store.holder_of(parts)
            for table, parts in uncached_parts.items()
        }
        for name, file, *stats in file_stats.collect():
            cache_key = name, _key(part_lookups[name](file))
            part_stats[cache_key] = part_stats[cache_key].merged(TableStats(*stats))
    for table in uncached_parts:
        current_keys = [
            key
            for key in map(_key, store.parts(table))
            if (table.name, key) in part_stats
        ]
        cached_stats[table.name] = {
            key: part_stats[table.name, key] for key in current_keys
        }

    def aggregate_stats(table: Table, parts: list[Part]) -> TableStats:
        return reduce(
            TableStats.merged,
            (part_stats[table.name, _key(part)] for part in parts),
            TableStats(),
        )

    return [
        {table: aggregate_stats(table, parts) for table, parts in snapshot.items()}
        for snapshot in snapshots
    ]


def _key(part: Part) -> str:
    return f"{part.path} less {len(part.without)} files" if part.without else part.path
