"""Sync the three feeds into the store that the other jobs read.

The feeds run as one stream, so each micro-batch publishes customers, bookings and support logs together. Applying a
message is idempotent, so neither a replay nor a new checkpoint can create duplicate rows.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.money import from_cents, to_cents
from guestkeep.functions.stays import is_completed
from guestkeep.operators.joins import lookup_join
from guestkeep.operators.key_filters import named_by
from guestkeep.operators.ordering import add_row_numbers
from guestkeep.plans.lifecycle.append import new_uuid
from guestkeep.plans.lifecycle.constraints import value_rejection_reason
from guestkeep.plans.lifecycle.load import load_history
from guestkeep.plans.lifecycle.upsert import merge_rows, refuse
from guestkeep.session import run_concurrently
from guestkeep.sources.keyed import KeyedTable
from guestkeep.sources.scratch import materialize
from guestkeep.sources.store import Store
from guestkeep.sources.tables import (
    BOOKINGS,
    CUSTOMERS,
    FEED_BY_TABLE,
    GUEST_TABLES,
    SUPPORT_LOGS,
    Table,
)
from guestkeep.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

# Any regular id may still arrive in a later message, so generated ids use a much lower range to avoid collisions.
GENERATED_ID_RANGE = range(-3 * 2**61, -5 * 2**60)
ASSIGNED_IDS = KeyedTable(
    "assigned_customer_ids",
    {"message_id": "bigint", "customer_id": "bigint"},
    ["message_id"],
)


def pending_messages_table(table: Table) -> Table:
    """Return the table that buffers valid feed messages for ``table`` until their customer arrives."""
    return Table(f"{FEED_BY_TABLE[table].name}_waiting", FEED_BY_TABLE[table].columns)


def _sync_customers(store: Store, sound: DataFrame) -> None:
    without_id = sound.where("customer_id IS NULL").drop("customer_id")
    unassigned = without_id.join(
        ASSIGNED_IDS.read(store, keys_of=without_id), "message_id", "left_anti"
    )
    assigned, assigned_count = add_row_numbers(
        unassigned, ["message_id"], "customer_id"
    )
    if assigned_count:
        used_ids = (
            store.read(CUSTOMERS)
            .select("customer_id")
            .union(sound.select("customer_id"))
        )
        max_generated_id = (
            used_ids.where(
                F.col("customer_id").between(
                    GENERATED_ID_RANGE[0], GENERATED_ID_RANGE[-1]
                )
            )
            .agg(F.max("customer_id"))
            .first()[0]
        )
        assigned = assigned.withColumn(
            "customer_id",
            F.col("customer_id") + (max_generated_id or GENERATED_ID_RANGE[0]),
        )
        ASSIGNED_IDS.upsert(store, assigned)
    merge_rows(
        store, CUSTOMERS, sound.where("customer_id IS NOT NULL").unionByName(assigned)
    )


def _sync_children(store: Store, table: Table, sound: DataFrame) -> None:
    defaults = {table.key: new_uuid(table), "logged_at": F.col("sent_at")}
    with_defaults = sound.withColumns(
        {
            name: F.coalesce(name, default)
            for name, default in defaults.items()
            if name in table.columns
        }
    )
    pending = with_defaults.unionByName(store.read(pending_messages_table(table)))
    stored_customers = store.read(CUSTOMERS).select(
        "customer_id", F.lit(True).alias("is_known")
    )
    known_customers = named_by(stored_customers, pending, ["customer_id"])
    pending = materialize(
        lookup_join(
            pending, known_customers, ["customer_id"], "left", spread_by="message_id"
        )
    )
    run_concurrently(
        store.spark,
        partial(merge_rows, store, table, pending.where("is_known")),
        partial(
            store.replace,
            pending_messages_table(table),
            pending.where("is_known IS NULL").distinct(),
        ),
    )


def _sync_batch(store: Store, batch: DataFrame) -> None:
    batch = materialize(batch.distinct())
    tables_in_batch = {name for (name,) in batch.select("table").distinct().collect()}
    messages_by_table = {
        table: batch.where(F.col("table") == table.name).select(
            *FEED_BY_TABLE[table].columns, "outcome"
        )
        for table in GUEST_TABLES
    }
    valid_by_table = {
        table: messages.where("outcome IS NULL").drop("outcome")
        for table, messages in messages_by_table.items()
    }
    if CUSTOMERS.name in tables_in_batch:
        _sync_customers(store, valid_by_table[CUSTOMERS])
    child_tables = [
        table
        for table in (BOOKINGS, SUPPORT_LOGS)
        if tables_in_batch & {CUSTOMERS.name, table.name}
    ]
    run_concurrently(
        store.spark,
        *[
            partial(_sync_children, store, table, valid_by_table[table])
            for table in child_tables
        ],
        *[
            partial(refuse, store, table, messages_by_table[table])
            for table in GUEST_TABLES
            if table.name in tables_in_batch
        ],
    )


def summarise_guests(store: Store) -> DataFrame:
    """Return one summary row per stored customer with at least one booking or support log."""
    booking_stats = store.read(BOOKINGS).groupBy("customer_id")
    booking_stats = booking_stats.agg(
        F.count("*").alias("booking_count"),
        F.max(F.when(is_completed(), F.col("check_in_date"))).alias(
            "last_booking_date"
        ),
        F.sum(F.when(is_completed(), to_cents("amount_spent"))).alias("cents"),
    )
    log_stats = store.read(SUPPORT_LOGS).groupBy("customer_id")
    log_stats = log_stats.agg(
        F.count("*").alias("log_count"), F.max("logged_at").alias("last_log_at")
    )
    guests = store.read(CUSTOMERS).join(
        booking_stats.join(log_stats, "customer_id", "full"), "customer_id"
    )
    output_columns = [
        "customer_id",
        "job_category",
        "age",
        "booking_count",
        "log_count",
        "last_log_at",
        "last_booking_date",
    ]
    total_spent = from_cents(F.col("cents")).alias("total_spent")
    return guests.fillna(0, ["booking_count", "log_count"]).select(
        *output_columns, total_spent
    )


def stream_store_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sync customers, bookings and support logs from their feeds into the store, and return a per-guest summary.

    A new store is first backfilled with historical data. The latest-sent message for a key replaces the whole row, and
    messages without a key get a generated one. Bookings and support logs are buffered, with no timeout, until their
    customer is stored. Messages with a missing value or text over the length limit are quarantined.
    """
    store = Store(spark, store_dir)
    loaded_tables = store.notes.get("history_loaded", [])
    if len(loaded_tables) < len(GUEST_TABLES) and (
        loaded_tables or not any(map(store.parts, GUEST_TABLES))
    ):
        load_history(
            store, {table: table.read_files(spark, data_dir) for table in GUEST_TABLES}
        )
    feeds = [
        read_stream(store, data_dir, FEED_BY_TABLE[table], pace).withColumns(
            {
                "table": F.lit(table.name),
                "outcome": value_rejection_reason(
                    table, defaulted=(table.key, "logged_at")
                ),
            }
        )
        for table in GUEST_TABLES
    ]
    messages = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feeds
    )
    run_stream("store_sync", messages, store, _sync_batch, pace, ignores_repeats=True)
    return summarise_guests(store)
