"""Store tables that support upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestkeep.operators.key_filters import (
    build_pushdown_filter,
    named_by,
    not_named_by,
)
from guestkeep.session import shuffle_partitions
from guestkeep.sources import files
from guestkeep.sources.store import Part, Store
from guestkeep.sources.tables import Table

MAX_PENDING_UPSERTS = 8
KEY_BUCKETS = 2**16


class KeyedTable:
    """A merge-on-read table where an upsert replaces all rows for its keys. Each key must have only a few rows.

    An upsert writes only its own rows as a new part, and reads merge the parts with newer ones taking precedence. The
    newest parts are compacted every few upserts. An older part is included only once the newer ones total half its
    size, so small upserts never rewrite a large table. Large parts are sorted by key bucket, so that looking up a few
    keys avoids a full scan.
    """

    def __init__(self, name: str, columns: Mapping[str, str], keys: Sequence[str]):
        self.columns = list(columns)
        self.keys = list(keys)
        self._stored = Table(name, {**columns, "upsert_no": "int", "bucket": "int"})

    def is_empty(self, store: Store) -> bool:
        """Return whether the table has never been written to."""
        return not store.parts(self._stored)

    def read(self, store: Store, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys present in ``keys_of``."""
        return self._overlaid(store, store.parts(self._stored), keys_of)

    def upsert(self, store: Store, df: DataFrame) -> None:
        if self.is_empty(store):
            return self.overwrite(store, df)
        store.append(
            self._stored, self._marked(df, upsert_no=len(store.parts(self._stored)))
        )
        if len(parts := store.parts(self._stored)) > MAX_PENDING_UPSERTS:
            sizes = [files.size(store.spark, store.location(part)) for part in parts]
            compact_from = len(parts) - 1
            while compact_from and sizes[compact_from - 1] <= 2 * sum(
                sizes[compact_from:]
            ):
                compact_from -= 1
            if len(parts) - compact_from > MAX_PENDING_UPSERTS:
                self._write_sorted(
                    store, self._overlaid(store, parts[compact_from:]), compact_from
                )

    def overwrite(self, store: Store, df: DataFrame) -> None:
        self._write_sorted(store, df, kept=0)

    def _overlaid(
        self, store: Store, parts: list[Part], keys_of: DataFrame | None = None
    ) -> DataFrame:
        base_df, upserts_df = (
            store.scan(self._stored, subset) for subset in (parts[:1], parts[1:])
        )
        if keys_of is not None and parts:
            # Parts written before bucketing was introduced have a null bucket and are scanned in full.
            predicate = (
                build_pushdown_filter(keys_of.select(self._bucket()))
                | F.col("bucket").isNull()
            )
            base_df, upserts_df = (
                named_by(df.where(predicate), keys_of, self.keys)
                for df in (base_df, upserts_df)
            )
        if len(parts) <= 1:
            return base_df.select(self.columns)
        recency_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("upsert_no"))
        )
        latest_df = (
            upserts_df.withColumn("recency", recency_rank)
            .where("recency = 1")
            .select(self.columns)
        )
        return (
            not_named_by(base_df, upserts_df, self.keys)
            .select(self.columns)
            .union(latest_df)
        )

    def _write_sorted(self, store: Store, df: DataFrame, kept: int) -> None:
        """Replace all but the first ``kept`` parts with ``df``, sorted by key bucket."""
        tasks = min(shuffle_partitions(store.spark), KEY_BUCKETS)
        bucketed_df = self._marked(df, kept).repartitionById(
            tasks, (F.col("bucket") / KEY_BUCKETS * tasks).cast("int")
        )
        store.drop(self._stored, store.parts(self._stored)[kept:])
        store.append(self._stored, bucketed_df.sortWithinPartitions("bucket"))

    def _marked(self, df: DataFrame, upsert_no: int) -> DataFrame:
        return df.select(
            *self.columns, F.lit(upsert_no).alias("upsert_no"), self._bucket()
        )

    def _bucket(self) -> Column:
        key_cols = [F.col(key).cast(self._stored.columns[key]) for key in self.keys]
        return (
            F.xxhash64(*key_cols)
            .bitwiseAND(KEY_BUCKETS - 1)
            .cast("int")
            .alias("bucket")
        )
