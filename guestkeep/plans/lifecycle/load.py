"""Store initialization and historical load."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.plans.lifecycle.constraints import with_reasons
from guestkeep.plans.lifecycle.extents import Snapshot, measure, take_snapshot
from guestkeep.session import run_concurrently, create_small_df
from guestkeep.sources.store import Store
from guestkeep.sources.tables import (
    BOOKINGS,
    CUSTOMERS,
    GUEST_TABLES,
    SUPPORT_LOGS,
    Table,
)

LOAD_REPORT = (
    "table_name string, rows_read bigint, rows_rejected bigint, rows_stored bigint"
)


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None, *tables: Table
) -> Store:
    """Open the store at ``store_dir``, initializing any missing ``tables`` from ``data_dir`` as is."""
    store = Store(spark, store_dir)
    if missing_tables := [table for table in tables if not store.has(table)]:
        for table in missing_tables:
            store.adopt(table, data_dir)
        store.publish()
    return store


@cache
def load_quarantine(table: Table) -> Table:
    return Table(f"{table.name}_load_quarantine", {**table.columns, "reason": "string"})


def load_history(store: Store, inputs: Mapping[Table, DataFrame]) -> None:
    """Load customers, then bookings and support logs, skipping tables loaded by a previous run."""
    loaded_names = store.notes.setdefault("history_loaded", [])
    for table in GUEST_TABLES:
        if store.parts(table) and table.name not in loaded_names:
            raise ValueError(
                f"The store at {store.root} already holds {table.name}; history needs an empty store"
            )

    def load_table(table: Table) -> None:
        validated_df = with_reasons(
            inputs[table], table, None if table is CUSTOMERS else store.read(CUSTOMERS)
        )
        store.append_or_refuse(
            table, load_quarantine(table), validated_df, F.col("reason").isNotNull()
        )

    for stage_tables in ([CUSTOMERS], [BOOKINGS, SUPPORT_LOGS]):
        if pending_tables := [
            table for table in stage_tables if table.name not in loaded_names
        ]:
            run_concurrently(
                store.spark, *[partial(load_table, table) for table in pending_tables]
            )
            loaded_names.extend(table.name for table in pending_tables)
            if len(loaded_names) == len(GUEST_TABLES):
                # Publish statistics with the tables so that later jobs don't have to recount rows.
                measure(store, _loaded_tables(store))
            store.publish()


def _loaded_tables(store: Store) -> Snapshot:
    return take_snapshot(store, *GUEST_TABLES, *map(load_quarantine, GUEST_TABLES))


def report_load(store: Store, inputs: Mapping[Table, DataFrame]) -> DataFrame:
    (stats,) = measure(store, _loaded_tables(store))
    input_counts = run_concurrently(
        store.spark, *[inputs[table].count for table in GUEST_TABLES]
    )
    rows = [
        (t.name, n, stats[load_quarantine(t)].rows, stats[t].rows)
        for t, n in zip(GUEST_TABLES, input_counts)
    ]
    return create_small_df(store.spark, rows, LOAD_REPORT)


def historical_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    create_only: bool = False,
) -> DataFrame:
    """Create the three guest tables, run the one-time historical load, and report row counts.

    Rows that violate a constraint are quarantined with a rejection reason. ``create_only`` skips the load.
    """
    store = Store(spark, store_dir)
    if not all(map(store.has, GUEST_TABLES)):
        for table in GUEST_TABLES:
            store.create(table)
        store.publish()
    inputs = {
        table: table.empty(spark) if create_only else table.read_files(spark, data_dir)
        for table in GUEST_TABLES
    }
    if not create_only:
        load_history(store, inputs)
    return report_load(store, inputs)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows a load would reject and their rejection reasons, without loading anything."""
    customers_df = with_reasons(CUSTOMERS.read(spark, data_dir), CUSTOMERS)
    child_validations = [
        partial(
            with_reasons,
            table.read(spark, data_dir),
            table,
            customers_df.where("reason IS NULL"),
        )
        for table in (BOOKINGS, SUPPORT_LOGS)
    ]
    validated_dfs = [
        df.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).cast("string").alias("row_key"),
            "reason",
        )
        for table, df in zip(
            GUEST_TABLES, [customers_df, *run_concurrently(spark, *child_validations)]
        )
    ]
    return reduce(DataFrame.union, validated_dfs).where("reason IS NOT NULL")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of each guest table."""

    def compute_stats(table: Table) -> DataFrame:
        date_col = F.col(table.time_column or "join_date").cast("date")
        return table.read(spark, data_dir).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )

    return reduce(DataFrame.union, map(compute_stats, GUEST_TABLES))
