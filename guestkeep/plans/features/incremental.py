"""Incremental batch updates of RFM features.

Each batch adds new booking versions to the stored guest totals and retracts the versions they supersede. A maximum
can't be updated by subtraction, so a guest's history is rescanned only when a correction retracts their latest
check-in, latest stay or largest amount without adding an equal or greater value. To look up versions and guest history,
the state holds two column-pruned copies of the bookings, sorted by booking and by guest, so a small batch can skip most
of the data. Each copy is scanned once per run, regardless of the number of batches.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestkeep.operators.key_filters import (
    build_pushdown_filter,
    prefilter_by_keys,
    named_by,
)
from guestkeep.plans.features.rfm import RFM_COLUMNS, features_from_totals
from guestkeep.plans.features.totals import (
    GUEST_TOTALS,
    MAX_COLUMN_TYPES,
    SUM_COLUMNS,
    guest_totals,
)
from guestkeep.plans.lifecycle.batches import Batches
from guestkeep.plans.lifecycle.upsert import latest_versions
from guestkeep.session import run_concurrently, shuffle_partitions
from guestkeep.settings import REFRESH_TIME
from guestkeep.sources.keyed import KeyedTable
from guestkeep.sources.scratch import materialize, short_lived_tables
from guestkeep.sources.store import Store
from guestkeep.sources.tables import BOOKING_FEED, BOOKINGS, CUSTOMERS, Table

_RFM_INPUT_COLUMNS = {
    name: BOOKINGS.columns[name]
    for name in (
        "customer_id",
        "check_in_date",
        "check_out_date",
        "amount_spent",
        "status",
    )
}

FEATURES = KeyedTable("rfm_features", RFM_COLUMNS, ["customer_id"])
TOTALS = KeyedTable("rfm_totals", GUEST_TOTALS.columns, ["customer_id"])
# The version of each booking included in the totals. Rows from the initial load have a null message_id.
VERSIONS = KeyedTable(
    "rfm_versions",
    {"booking_id": "string", "message_id": "bigint", **_RFM_INPUT_COLUMNS},
    ["booking_id"],
)
# Changelog of booking versions, with weight 1 for additions and -1 for retractions.
LEDGER = Table("rfm_ledger", {**_RFM_INPUT_COLUMNS, "weight": "int"})


def initialise_state(store: Store, bookings: DataFrame) -> None:
    """Stage the initial guest totals, plus the version and ledger tables used to apply corrections."""
    partition_keys = ["customer_id", F.xxhash64(*_RFM_INPUT_COLUMNS)]
    entries = bookings.select(*_RFM_INPUT_COLUMNS, F.lit(1).alias("weight"))
    sorted_entries = entries.repartitionByRange(
        shuffle_partitions(store.spark), *partition_keys
    ).sortWithinPartitions("customer_id")

    def initialise_guests() -> None:
        store.replace(LEDGER, sorted_entries)
        # Entries are clustered by guest, so partial aggregation reduces them before the shuffle.
        TOTALS.overwrite(store, guest_totals(store.read(LEDGER)))

    initialise_versions = partial(
        VERSIONS.overwrite, store, bookings.withColumn("message_id", F.lit(None))
    )
    run_concurrently(store.spark, initialise_guests, initialise_versions)


def _newer_versions(store: Store, messages: DataFrame) -> DataFrame:
    """Return each batch's versions that supersede all prior ones, with the replaced version, if any, as ``old``."""

    def supersedes(new_id_col: str, prior_id_col: str) -> Column:
        return F.col(prior_id_col).isNull() | (F.col(prior_id_col) < F.col(new_id_col))

    version = F.struct("message_id", *_RFM_INPUT_COLUMNS)
    # Messages are deduplicated to one row per booking and batch before this window is applied.
    booking_window = Window.partitionBy("booking_id").orderBy("batch_date")
    incoming = (
        latest_versions(
            messages, ["booking_id", *_RFM_INPUT_COLUMNS], per=["batch_date"]
        )
        .withColumn(
            "earlier_id",
            F.max("message_id").over(
                booking_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where(supersedes("message_id", "earlier_id"))
        .withColumn("previous", F.lag(version).over(booking_window))
    )
    stored = VERSIONS.read(store, keys_of=messages).select(
        "booking_id", version.alias("stored")
    )
    changes = incoming.join(stored, "booking_id", "left").where(
        supersedes("message_id", "stored.message_id")
    )
    previous_is_newer = F.col("previous").isNotNull() & supersedes(
        "previous.message_id", "stored.message_id"
    )
    old_version = F.when(previous_is_newer, F.col("previous")).otherwise(
        F.col("stored")
    )
    return changes.select("batch_date", *VERSIONS.columns, old_version.alias("old"))


def _prefilter_ledger(guests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Prefilter the ledger to the given guests. The result may also include other guests' entries."""
    return prefilter_by_keys(
        ledger.where(build_pushdown_filter(guests.select("customer_id"))),
        guests,
        ["customer_id"],
    )


def _make_ledger_reader(store: Store, changes: DataFrame) -> Callable[[], DataFrame]:
    """Return a reader for the current ledger, covering at least the guests whose maxima ``changes`` may lower.

    A maximum can't decrease until it is retracted, so retracting only smaller values never makes it stale.
    """
    retracted = changes.where("old IS NOT NULL").select("old.*")
    retracted_totals = guest_totals(retracted).alias("gone")
    stored_totals = TOTALS.read(store, keys_of=retracted).alias("stored")
    reaches_maximum = reduce(
        operator.or_,
        [F.col(f"gone.{name}") >= F.col(f"stored.{name}") for name in MAX_COLUMN_TYPES],
    )
    has_null_maximum = reduce(
        operator.or_, [F.col(f"stored.{name}").isNull() for name in MAX_COLUMN_TYPES]
    )
    candidate_ids = (
        retracted_totals.join(stored_totals, "customer_id", "left")
        .where(reaches_maximum | has_null_maximum)
        .select("customer_id")
    )
    scanned_parts = store.parts(LEDGER)
    history = materialize(
        _prefilter_ledger(materialize(candidate_ids), store.read(LEDGER))
    )
    return lambda: history.union(
        store.scan(
            LEDGER, [part for part in store.parts(LEDGER) if part not in scanned_parts]
        )
    )


def _compute_updated_totals(store: Store, entries: DataFrame) -> DataFrame:
    """Compute updated totals for the guests in ``entries``, setting ``is_stale`` where a maximum needs recomputing."""
    added = guest_totals(entries.where("weight > 0")).withColumn("role", F.lit("added"))
    retracted = guest_totals(entries.where("weight < 0")).withColumn(
        "role", F.lit("withdrawn")
    )
    stored = TOTALS.read(store, keys_of=entries).withColumn("role", F.lit("stored"))

    def max_for_roles(name: str, *roles: str) -> Column:
        return F.max(F.when(F.col("role").isin(*roles), F.col(name)))

    def is_max_retracted(name: str) -> Column:
        retracted_max = max_for_roles(name, "withdrawn")
        return (retracted_max >= max_for_roles(name, "stored")) & ~(
            max_for_roles(name, "added") >= retracted_max
        ).eqNullSafe(True)

    sign = F.when(F.col("role") == "withdrawn", -1).otherwise(1)
    return (
        stored.unionByName(added.union(retracted))
        .groupBy("customer_id")
        .agg(
            *[
                max_for_roles(name, "stored", "added").alias(name)
                for name in MAX_COLUMN_TYPES
            ],
            *[F.sum(sign * F.col(name)).alias(name) for name in SUM_COLUMNS],
            reduce(operator.or_, map(is_max_retracted, MAX_COLUMN_TYPES))
            .eqNullSafe(True)
            .alias("is_stale"),
        )
    )


def _recompute_stale_maxima(totals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ``totals`` with stale maxima recomputed from the ledger versions that have not been retracted."""
    stale_totals = totals.where("is_stale").drop(*MAX_COLUMN_TYPES)
    current_versions = (
        _prefilter_ledger(stale_totals, ledger)
        .groupBy(*_RFM_INPUT_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
        .where("weight > 0")
    )
    maxima = guest_totals(current_versions).select("customer_id", *MAX_COLUMN_TYPES)
    return totals.where("NOT is_stale").unionByName(
        stale_totals.join(maxima, "customer_id", "left")
    )


def apply_batch(
    store: Store,
    changes: DataFrame,
    read_ledger: Callable[[], DataFrame],
    customers: DataFrame,
    as_of: datetime,
) -> None:
    """Stage one batch: append to the ledger, and upsert versions and the affected guests' totals and features."""
    retracted = changes.where("old IS NOT NULL").select("old.*")
    entries = changes.select(*_RFM_INPUT_COLUMNS, F.lit(1).alias("weight")).union(
        retracted.select(*_RFM_INPUT_COLUMNS, F.lit(-1))
    )

    def update_guests() -> None:
        appended = store.scan(LEDGER, store.append(LEDGER, entries))
        totals = materialize(
            _recompute_stale_maxima(
                materialize(_compute_updated_totals(store, appended)), read_ledger()
            )
        )
        features = features_from_totals(
            named_by(customers, totals, ["customer_id"]), totals, as_of
        )
        run_concurrently(
            store.spark,
            partial(TOTALS.upsert, store, totals),
            partial(FEATURES.upsert, store, features),
        )

    run_concurrently(
        store.spark, update_guests, partial(VERSIONS.upsert, store, changes)
    )


def apply_batches(
    store: Store, pending: Batches, customers: DataFrame, as_of: datetime
) -> None:
    """Apply and publish each batch in date order. This operation is idempotent."""
    # Sort by date so that each batch's scan can skip the other batches' changes.
    changes = materialize(
        _newer_versions(store, pending.messages).sortWithinPartitions("batch_date")
    )
    read_ledger = (
        _make_ledger_reader(store, changes)
        if len(pending.dates) > 1
        else partial(store.read, LEDGER)
    )
    for batch_date in pending.dates:
        with short_lived_tables():
            apply_batch(
                store,
                changes.where(F.col("batch_date") == batch_date),
                read_ledger,
                customers,
                as_of,
            )
        pending.on(batch_date).note_as_applied(store)
        store.publish()


def rfm_incremental_update(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    as_of: datetime = REFRESH_TIME,
) -> DataFrame:
    """Merge each weekly booking batch, including corrections, into the stored RFM features, and return them.

    The first run initialises state from the bookings in ``data_dir``. Later runs don't reread them, and skip batches
    that were already applied unless they contain new files. The stored features are correct after every batch.
    """
    store = Store(spark, state_dir and f"{state_dir}/rfm_state")
    customers = CUSTOMERS.read(spark, data_dir)
    if VERSIONS.is_empty(store):
        initialise_state(store, BOOKINGS.read(spark, data_dir))
    # Refresh all features: recency changes for every customer, and customers may have been added or removed.
    FEATURES.overwrite(
        store, features_from_totals(customers, TOTALS.read(store), as_of)
    )
    store.publish()

    pending = Batches.of(BOOKING_FEED.name, BOOKING_FEED.read(spark, data_dir)).new_to(
        store
    )
    if pending.dates:
        with short_lived_tables():
            apply_batches(store, pending, customers, as_of)
    return FEATURES.read(store)
