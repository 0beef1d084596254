"""Streaming aggregations per guest and per week."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.dates import week_start
from guestkeep.functions.money import from_cents, to_cents
from guestkeep.operators.versions import get_latest_records
from guestkeep.plans.features.totals import GUEST_TOTALS, guest_totals
from guestkeep.session import run_concurrently
from guestkeep.sources.keyed import KeyedTable
from guestkeep.sources.scratch import materialize
from guestkeep.sources.store import Store
from guestkeep.sources.tables import BOOKING_FEED, BOOKINGS, Table
from guestkeep.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

GUEST_STATE = KeyedTable("guest_state", GUEST_TOTALS.columns, ["customer_id"])

_ENTRY_COLUMNS = {"week_start": "date", "status": "string", "cents": "bigint"}
COUNTED_VERSIONS = KeyedTable(
    "counted_booking_versions",
    {"booking_id": "string", "message_id": "bigint", **_ENTRY_COLUMNS},
    ["booking_id"],
)
WEEKLY_TOTALS = Table(
    "weekly_booking_totals", {**_ENTRY_COLUMNS, "booking_count": "bigint"}
)


def stream_rfm_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each guest's running recency, frequency and monetary (RFM) metrics from the bookings stream.

    Runs the batch jobs' aggregation as a stateful streaming query; each micro-batch upserts the guests it changed.
    """
    store = Store(spark, store_dir)
    totals = guest_totals(read_stream(store, data_dir, BOOKINGS, pace))
    run_stream("rfm_state", totals, store, GUEST_STATE.upsert, pace, stateful=True)
    return GUEST_STATE.read(store).select(
        "customer_id",
        "last_check_in",
        "last_stay_date",
        "completed_count",
        "cancelled_count",
        "noshow_count",
        from_cents(F.col("spent_cents")).alias("total_spent"),
        F.zeroifnull("max_spent").alias("max_spent"),
        "total_nights",
    )


def _update_weekly_totals(store: Store, batch: DataFrame) -> None:
    """Add each booking's latest version to the weekly totals and retract the previously counted version."""
    latest = get_latest_records(batch, ["booking_id"], ["message_id"])
    old_version = F.struct("message_id", *_ENTRY_COLUMNS).alias("old")
    if not COUNTED_VERSIONS.is_empty(store):
        # A micro-batch has no size estimate, which is needed to push its keys down as a filter on the state scan.
        latest = materialize(latest)
    previous = COUNTED_VERSIONS.read(store, keys_of=latest).select(
        "booking_id", old_version
    )
    joined = latest.join(previous, "booking_id", "left")
    changes = materialize(joined.where("old IS NULL OR old.message_id < message_id"))
    additions = changes.select(*_ENTRY_COLUMNS, F.lit(1))
    retractions = changes.where("old IS NOT NULL").select(
        "old.week_start", "old.status", -F.col("old.cents"), F.lit(-1)
    )
    totals = (
        store.read(WEEKLY_TOTALS)
        .union(additions)
        .union(retractions)
        .groupBy("week_start", "status")
        .agg(
            F.sum("cents").alias("cents"), F.sum("booking_count").alias("booking_count")
        )
        .where("booking_count > 0")
    )
    run_concurrently(
        store.spark,
        partial(store.replace, WEEKLY_TOTALS, totals),
        partial(COUNTED_VERSIONS.upsert, store, changes),
    )


def stream_weekly_booking_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain booking counts and amounts per check-in week and status, handling late messages and corrections.

    Only a booking's latest-sent message counts, so a correction retracts its previous week, status and amount.
    """
    store = Store(spark, store_dir)
    versions = (
        read_stream(store, data_dir, BOOKING_FEED, pace)
        .dropna(subset=["booking_id", "check_in_date", "status"])
        .withColumns(
            {
                "week_start": week_start(F.col("check_in_date")),
                "cents": to_cents("amount_spent"),
            }
        )
        .select(COUNTED_VERSIONS.columns)
    )
    run_stream(
        "weekly_booking_totals",
        versions,
        store,
        _update_weekly_totals,
        pace,
        ignores_repeats=True,
    )
    totals = store.read(WEEKLY_TOTALS)
    return totals.select(
        "week_start",
        "status",
        "booking_count",
        from_cents(F.col("cents")).alias("total_amount"),
    )
