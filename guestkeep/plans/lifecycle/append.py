"""Append feed messages to the stored tables.

Each message's outcome is recorded in a receipt, committed together with the rows. Messages with a receipt are never
reprocessed, so a full or partial replay of a feed is idempotent. Batches that are unchanged since they were applied
are filtered out when the feed is scanned.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.dates import timestamp_ntz_literal
from guestkeep.functions.draws import name_uuid
from guestkeep.operators.joins import lookup_join
from guestkeep.operators.key_filters import named_by
from guestkeep.operators.ordering import add_row_numbers
from guestkeep.plans.lifecycle.batches import Batches
from guestkeep.plans.lifecycle.constraints import (
    DUPLICATE_ID,
    UNKNOWN_CUSTOMER,
    value_rejection_reason,
)
from guestkeep.plans.lifecycle.extents import (
    MIN_PLACEHOLDER_ID,
    max_or_none,
    measure,
    take_snapshot,
)
from guestkeep.plans.lifecycle.load import open_store
from guestkeep.session import run_concurrently
from guestkeep.settings import REFRESH_TIME
from guestkeep.sources import files
from guestkeep.sources.scratch import materialize
from guestkeep.sources.store import Store
from guestkeep.sources.tables import (
    BOOKINGS,
    CUSTOMERS,
    FEED_BY_TABLE,
    SUPPORT_LOGS,
    Table,
)

APPENDED = "appended"


@cache
def quarantine(table: Table) -> Table:
    """Define the feed's quarantine table, which holds rejected messages in full with their outcome."""
    feed = FEED_BY_TABLE[table]
    return Table(
        f"{feed.name}_quarantine",
        {**feed.columns, "outcome": "string"},
        time_column="batch_date",
    )


def receipts_table(table: Table) -> Table:
    """Define the feed's receipts table, which holds each message's outcome, source key and stored key."""
    key_type = table.columns[table.key]
    columns = {
        "message_id": "bigint",
        "outcome": "string",
        table.key: key_type,
        "stored_id": key_type,
    }
    if table is SUPPORT_LOGS:
        columns["stored_at"] = "timestamp_ntz"
    return Table(
        f"{FEED_BY_TABLE[table].name}_receipts",
        {**columns, "batch_date": "date"},
        time_column="batch_date",
    )


def read_batches(spark: SparkSession, data_dir: str, *tables: Table) -> list[Batches]:
    """Read the batches of each table's feed."""
    feeds = [FEED_BY_TABLE[table] for table in tables]
    return run_concurrently(
        spark,
        *[partial(Batches.of, feed.name, feed.read(spark, data_dir)) for feed in feeds],
    )


def _validate_new_messages(
    store: Store, table: Table, batches: Batches, defaulted: tuple[str, ...]
) -> DataFrame:
    """Return the ID, key and rejection reason (``fault``, null if valid) of each message without a receipt."""
    feed = batches.messages
    reason = value_rejection_reason(table, (table.key, *defaulted)).alias("fault")
    messages = feed.select(
        *dict.fromkeys(["message_id", table.key, "customer_id"]), reason
    ).distinct()
    if store.has(receipts_table(table)):
        receipts = store.read(receipts_table(table)).where(
            F.col("batch_date").isin(batches.dates)
        )
        if not receipts.isEmpty():
            messages = messages.join(
                named_by(receipts, feed, ["message_id"]), "message_id", "left_anti"
            )
    if table is CUSTOMERS:
        return messages
    known_customers = store.read(CUSTOMERS).select(
        "customer_id", F.lit(True).alias("is_known")
    )
    messages = lookup_join(
        messages, known_customers, ["customer_id"], "left", spread_by="message_id"
    )
    return messages.withColumn(
        "fault",
        F.coalesce("fault", F.when(F.col("is_known").isNull(), UNKNOWN_CUSTOMER)),
    )


def assign_outcomes(
    store: Store,
    table: Table,
    batches: Batches,
    defaulted: tuple[str, ...] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate new messages and assign each an ``outcome``, accepting the earliest valid message per unused key.

    Outcomes are computed on IDs and keys only, so full messages are shuffled just once. ``stored`` can be passed in
    place of the full table, provided it contains every existing key that the batches reference.
    """
    batches = batches.new_to(store)
    stored = store.read(table) if stored is None else stored
    feed = batches.messages
    validated = _validate_new_messages(store, table, batches, defaulted)
    accepted = (
        validated.where(F.col("fault").isNull() & F.col(table.key).isNotNull())
        .groupBy(table.key)
        .agg(F.min("message_id").alias("message_id"))
        .join(
            named_by(stored.select(table.key), feed, [table.key]),
            table.key,
            "left_anti",
        )
        .select("message_id", F.lit(True).alias("has_key"))
    )
    is_duplicate_key = F.col(table.key).isNotNull() & F.col("has_key").isNull()
    outcome = F.coalesce(
        "fault", F.when(is_duplicate_key, DUPLICATE_ID).otherwise(APPENDED)
    )
    outcomes = validated.join(accepted, "message_id", "left").select(
        "message_id", outcome.alias("outcome")
    )
    return feed.dropDuplicates(["message_id"]).join(outcomes, "message_id")


def _if_appended(source_col: str, default: Column) -> Column:
    return F.when(F.col("outcome") == APPENDED, F.coalesce(source_col, default))


def new_uuid(table: Table) -> Column:
    """Derive a deterministic UUID from the message, so task retries and reruns produce the same ID."""
    return name_uuid(F.lit(table.name), "message_id", "sent_at")


def _stage_batches(
    store: Store,
    table: Table,
    batches: Batches,
    messages: DataFrame,
    column_map: Mapping[str, str],
) -> None:
    is_appended = F.col("outcome") == APPENDED
    accepted = messages.where(is_appended).withColumns(
        {name: F.col(source) for name, source in column_map.items()}
    )
    run_concurrently(
        store.spark,
        lambda: store.append(table, accepted),
        lambda: store.append(quarantine(table), messages.where(~is_appended)),
        lambda: store.append(receipts_table(table), messages),
    )
    batches.note_as_applied(store)


def _max_customer_id(*dfs: DataFrame) -> int | None:
    ids = reduce(DataFrame.union, [df.select("customer_id") for df in dfs])
    return ids.agg(F.max("customer_id")).collect()[0][0]


def reserve_customer_ids(
    store: Store, sign_ups: Batches, *other_feeds: Batches
) -> None:
    """Advance the customer ID high-water mark to cover the IDs in the store's tables and the given feeds.

    The high-water mark never decreases. Assigning IDs above it ensures that a purged customer's ID is never reused
    and that a new customer never inherits orphaned bookings.
    """
    feed_dfs = [
        feed.new_to(store).messages.where(F.col("customer_id") < MIN_PLACEHOLDER_ID)
        for feed in other_feeds
    ]
    max_id, (table_stats,) = run_concurrently(
        store.spark,
        lambda: _max_customer_id(store.read(CUSTOMERS), sign_ups.feed, *feed_dfs),
        lambda: measure(store, take_snapshot(store, BOOKINGS, SUPPORT_LOGS)),
    )
    table_max_ids = [stats.highest_customer_id for stats in table_stats.values()]
    store.notes["highest_customer_id"] = max_or_none(
        store.notes.get("highest_customer_id"), max_id, *table_max_ids
    )


def add_customers(store: Store, batches: Batches, id_offset: int | None = None) -> None:
    """Stage sign-ups, assigning missing IDs in message order after ``id_offset`` (default: the high-water mark)."""
    messages = materialize(assign_outcomes(store, CUSTOMERS, batches))
    high_water_mark = store.notes.get("highest_customer_id")
    id_offset = (high_water_mark or 0) if id_offset is None else id_offset
    needs_id = (F.col("outcome") == APPENDED) & F.col("customer_id").isNull()
    numbered, assigned_count = add_row_numbers(
        messages.where(needs_id), ["message_id"], "stored_id"
    )
    store.notes["highest_customer_id"] = max_or_none(
        high_water_mark, id_offset + assigned_count
    )
    remaining = messages.where(~needs_id).withColumn(
        "stored_id", _if_appended("customer_id", F.lit(None))
    )
    all_messages = remaining.unionByName(
        numbered.withColumn("stored_id", F.col("stored_id") + id_offset)
    )
    _stage_batches(
        store, CUSTOMERS, batches, all_messages, {"customer_id": "stored_id"}
    )


def add_bookings(
    store: Store, batches: Batches, stored: DataFrame | None = None
) -> None:
    """Stage bookings. See :func:`assign_outcomes` for ``stored``."""
    stored_id = _if_appended("booking_id", new_uuid(BOOKINGS))
    messages = assign_outcomes(store, BOOKINGS, batches, stored=stored).withColumn(
        "stored_id", stored_id
    )
    _stage_batches(
        store, BOOKINGS, batches, materialize(messages), {"booking_id": "stored_id"}
    )


def add_support_logs(store: Store, batches: Batches, run_time: datetime) -> None:
    """Stage support notes, defaulting missing timestamps to ``run_time``."""
    stored_cols = {
        "stored_id": _if_appended("interaction_id", new_uuid(SUPPORT_LOGS)),
        "stored_at": _if_appended("logged_at", timestamp_ntz_literal(run_time)),
    }
    messages = materialize(
        assign_outcomes(
            store, SUPPORT_LOGS, batches, defaulted=("logged_at",)
        ).withColumns(stored_cols)
    )
    _stage_batches(
        store,
        SUPPORT_LOGS,
        batches,
        messages,
        {"interaction_id": "stored_id", "logged_at": "stored_at"},
    )


def append_customers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    avoid_all_known_ids: bool = False,
) -> DataFrame:
    """Append new sign-ups to the stored customers, assigning missing IDs, and return each message's outcome.

    The outcome is 'missing_value', 'too_long', 'duplicate_id' or 'appended', whichever applies first. Existing
    customers are never updated, so a correction is rejected as a duplicate. Assigned IDs start after the highest
    customer or sign-up ID. With ``avoid_all_known_ids``, they also skip the IDs of purged customers and orphaned rows.
    """
    store, (sign_ups,) = open_store(
        spark, data_dir, store_dir, CUSTOMERS
    ), read_batches(spark, data_dir, CUSTOMERS)
    if avoid_all_known_ids:
        reserve_customer_ids(store, sign_ups)
        add_customers(store, sign_ups)
    else:
        source_dfs = (
            [CUSTOMERS.read(spark, data_dir)]
            if files.exists(spark, CUSTOMERS.path(data_dir))
            else []
        )
        add_customers(
            store,
            sign_ups,
            _max_customer_id(store.read(CUSTOMERS), sign_ups.feed, *source_dfs) or 0,
        )
    store.publish()
    return store.read(receipts_table(CUSTOMERS)).select(
        "message_id",
        "outcome",
        F.coalesce("customer_id", "stored_id").alias("customer_id"),
        (F.col("customer_id").isNull() & F.col("stored_id").isNotNull()).alias(
            "id_assigned"
        ),
    )


def append_bookings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append incoming bookings to the store, after the sign-ups they may reference, and return each outcome.

    The outcome is 'missing_value', 'too_long', 'unknown_customer', 'duplicate_id' or 'appended', whichever applies
    first. Missing booking IDs are generated. To apply corrections, use ``upsert_bookings``.
    """
    store = open_store(spark, data_dir, store_dir, CUSTOMERS, BOOKINGS)
    sign_ups, bookings = read_batches(spark, data_dir, CUSTOMERS, BOOKINGS)
    reserve_customer_ids(store, sign_ups, bookings)
    add_customers(store, sign_ups)
    add_bookings(store, bookings)
    store.publish()
    return store.read(receipts_table(BOOKINGS)).drop("batch_date")


def append_support_logs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Append incoming support notes to the store, filling in missing IDs and timestamps, and return each outcome.

    The outcome is 'missing_value', 'unknown_customer', 'duplicate_id' or 'appended', whichever applies first. Empty
    and very long texts are stored unchanged.
    """
    store = open_store(spark, data_dir, store_dir, CUSTOMERS, SUPPORT_LOGS)
    add_support_logs(store, *read_batches(spark, data_dir, SUPPORT_LOGS), run_time)
    store.publish()
    return store.read(receipts_table(SUPPORT_LOGS)).drop("batch_date")
