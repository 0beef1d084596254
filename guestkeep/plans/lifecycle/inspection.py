"""Inspect a store's quarantined rows and superseded files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.plans.lifecycle.append import quarantine
from guestkeep.plans.lifecycle.load import load_quarantine
from guestkeep.plans.lifecycle.upsert import merge_quarantine
from guestkeep.session import create_small_df
from guestkeep.sources.store import Store
from guestkeep.sources.tables import GUEST_TABLES, Table


def _existing_store(spark: SparkSession, store_dir: str) -> Store:
    store = Store(spark, store_dir)
    if not store.version:
        raise FileNotFoundError(f"No store at {store_dir}")
    return store


def quarantined_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """List every row rejected by a load, append or merge, with the rejection reason and the full row as JSON."""
    store = _existing_store(spark, store_dir)

    def read_quarantine(table: Table) -> DataFrame:
        *data_cols, reason_col = table.columns
        row_json = F.to_json(F.struct(*data_cols), {"ignoreNullFields": "false"})
        return (
            store.read(table)
            .select(F.lit(table.name), reason_col, row_json)
            .toDF("quarantine", "reason", "row")
        )

    tables = [
        factory(table)
        for factory in (load_quarantine, quarantine, merge_quarantine)
        for table in GUEST_TABLES
    ]
    return reduce(DataFrame.union, map(read_quarantine, tables))


def superseded_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the store's folders and files that contain only expired or rewritten rows.

    Jobs never delete files from earlier runs. To fully enforce retention, remove these once no reader needs them,
    along with the source files that the store was loaded from.
    """
    return create_small_df(
        spark,
        zip(_existing_store(spark, store_dir).superseded_folders()),
        "folder string",
    )
