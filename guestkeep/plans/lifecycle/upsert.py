"""Upsert new rows and corrections into the store, keeping the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.operators.key_filters import named_by, not_named_by
from guestkeep.operators.versions import get_latest_records
from guestkeep.plans.lifecycle.constraints import value_rejection_reason
from guestkeep.plans.lifecycle.load import open_store
from guestkeep.session import run_concurrently
from guestkeep.sources.keyed import KeyedTable
from guestkeep.sources.scratch import materialize
from guestkeep.sources.store import Store
from guestkeep.sources.tables import BOOKING_FEED, BOOKINGS, FEED_BY_TABLE, Table


def merged_messages_table(table: Table) -> KeyedTable:
    """Return the table that tracks each merged row's source message, so later runs ignore older messages."""
    columns = {table.key: table.columns[table.key], "message_id": "bigint"}
    return KeyedTable(
        f"{table.name.removesuffix('s')}_merged_messages", columns, [table.key]
    )


def merge_quarantine(table: Table) -> Table:
    """Return the quarantine table for messages rejected by a merge, with their full payload and outcome."""
    columns = {**FEED_BY_TABLE[table].columns, "outcome": "string"}
    return Table(
        f"{table.name.removesuffix('s')}_merge_quarantine",
        columns,
        time_column="batch_date",
    )


def _filter_valid_messages(feed: DataFrame) -> DataFrame:
    return feed.where(value_rejection_reason(BOOKINGS).isNull())


def latest_versions(
    feed: DataFrame,
    columns: Sequence[str] = tuple(BOOKINGS.columns),
    per: Sequence[str] = (),
) -> DataFrame:
    """Return ``message_id`` and ``columns`` from the latest valid message for each booking.

    Columns in ``per`` are added to the deduplication key.
    """
    return get_latest_records(
        _filter_valid_messages(feed).select("message_id", *per, *columns),
        ["booking_id", *per],
        ["message_id"],
    )


def with_corrections(bookings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the bookings with the feed's inserts and updates applied, without writing anything."""
    return not_named_by(
        bookings, _filter_valid_messages(feed), ["booking_id"]
    ).unionByName(latest_versions(feed).drop("message_id"))


def refuse(store: Store, table: Table, judged: DataFrame) -> None:
    """Stage messages with a non-null ``outcome`` for quarantine, skipping duplicates and those already there."""
    rejected_df = judged.where("outcome IS NOT NULL").distinct()
    quarantine_table = merge_quarantine(table)
    store.append(
        quarantine_table,
        rejected_df.join(store.read(quarantine_table), "message_id", "left_anti"),
    )


def merge_rows(store: Store, table: Table, messages: DataFrame) -> DataFrame:
    """Stage an upsert of valid, keyed messages and return the merged table with each row's ``merge_action``.

    Only files containing a matched key are rewritten, and their other rows are copied without a shuffle.
    """
    keys = [table.key]
    version_table = merged_messages_table(table)
    versions_df = version_table.read(store, keys_of=messages).withColumnRenamed(
        "message_id", "merged_id"
    )
    latest_df = get_latest_records(
        messages.select("message_id", *table.columns), keys, ["message_id"]
    )
    upserts_df = materialize(
        latest_df.join(versions_df, keys, "left").where(
            "merged_id IS NULL OR merged_id < message_id"
        )
    )

    # A single match rewrites an entire adopted input, so the lookup fetches full rows in that case. Otherwise it reads
    # only keys, since few files may match. Later steps filter on the matched keys rather than all incoming keys.
    full_rewrite = any(
        part.adopted and part.quarter is None for part in store.parts(table)
    )
    target_df = store.scan(table, store.parts(table), with_file=True)
    matched_df = materialize(
        named_by(
            target_df if full_rewrite else target_df.select(*keys, "file"),
            upserts_df,
            keys,
        )
    )
    touched_files = [file for (file,) in matched_df.select("file").distinct().collect()]
    touched_df, is_laid_out = store.take_files(table, touched_files)
    existing_df = matched_df if full_rewrite else named_by(touched_df, matched_df, keys)
    row_struct = F.struct(*table.columns)
    joined_df = upserts_df.join(
        existing_df.select(*keys, row_struct.alias("old")), keys, "left"
    )
    action = F.when(F.col("old").isNull(), "inserted").when(
        row_struct.eqNullSafe(F.col("old")), "unchanged"
    )

    # Upserted rows are written with an extra merge_action column that isn't in the schema used by other readers.
    table_with_action = replace(
        table, columns={**table.columns, "merge_action": "string"}
    )
    upserted_parts, *_ = run_concurrently(
        store.spark,
        lambda: store.append(
            table_with_action,
            joined_df.withColumn("merge_action", action.otherwise("updated")),
        ),
        lambda: touched_files
        and store.append(
            table, not_named_by(touched_df, matched_df, keys), is_laid_out
        ),
        lambda: version_table.upsert(store, upserts_df),
    )
    unchanged_df = store.scan(
        table, [part for part in store.parts(table) if part not in upserted_parts]
    )
    return store.scan(table_with_action, upserted_parts).unionByName(
        unchanged_df.withColumn("merge_action", F.lit("unchanged"))
    )


def upsert_bookings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert new bookings and corrections, and return all stored bookings with this run's ``merge_action``.

    A booking's most recently sent message replaces its entire row, regardless of arrival order. Messages with missing
    values or strings over the length limit are quarantined. The customer foreign key is not validated.
    """
    store = open_store(spark, data_dir, store_dir, BOOKINGS)
    feed = BOOKING_FEED.read(spark, data_dir)
    merged_df, _ = run_concurrently(
        spark,
        lambda: merge_rows(store, BOOKINGS, _filter_valid_messages(feed)),
        lambda: refuse(
            store,
            BOOKINGS,
            feed.withColumn("outcome", value_rejection_reason(BOOKINGS)),
        ),
    )
    store.publish()
    return merged_df
