"""Streaming ingestion and data quality monitoring for the booking feed.

Messages are deduplicated against the ids already in the store. Unlike streaming ``dropDuplicates``, this avoids
keeping a second, unbounded copy of the ids as state, and it collapses bursts of duplicates before the shuffle.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.ratios import percent
from guestkeep.operators.key_filters import named_by
from guestkeep.operators.spans import DaySpan
from guestkeep.plans.quality.rules import booking_stages, first_failed_stage
from guestkeep.session import run_concurrently
from guestkeep.settings import DEFAULT_LIMITS, QualityLimits
from guestkeep.sources.scratch import materialize
from guestkeep.sources.store import Store
from guestkeep.sources.tables import BOOKING_FEED, Table
from guestkeep.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

ACCEPTED = "accepted"
LATE_AFTER_DAYS = 7

_WITH_OUTCOME = {**BOOKING_FEED.columns, "outcome": "string"}
LANDED = Table("landed_booking_messages", _WITH_OUTCOME, time_column="batch_date")
QUARANTINED = Table(
    "quarantined_booking_messages", _WITH_OUTCOME, time_column="batch_date"
)

_HEALTH_METRICS = ("delivery_count", "message_count", "late_count", "invalid_count")
MONITORED = Table(
    "monitored_messages",
    {"message_id": "bigint", "batch_date": "date"},
    time_column="batch_date",
)
DAILY_HEALTH = Table(
    "booking_feed_health",
    {"sent_date": "date", **dict.fromkeys(_HEALTH_METRICS, "bigint")},
)


def _with_is_new(messages: DataFrame, store: Store, *tables: Table) -> DataFrame:
    """Flag messages not found in any of ``tables``. Duplicates share a batch date, so other dates are pruned."""
    if not any(map(store.parts, tables)):
        return messages.withColumn("is_new", F.lit(True))
    date_range = DaySpan.of(messages, "batch_date")
    existing = reduce(
        DataFrame.union,
        [store.read(table, date_range.touches_quarter) for table in tables],
    )
    existing = existing.where(date_range.holds("batch_date"))
    seen_ids = named_by(existing, messages, ["message_id"]).select(
        "message_id", F.lit(False).alias("is_new")
    )
    return materialize(
        messages.join(seen_ids, "message_id", "left").fillna({"is_new": True})
    )


def _outcome(limits: QualityLimits) -> Column:
    return F.coalesce(first_failed_stage(booking_stages(limits)), F.lit(ACCEPTED))


def _ingest_batch(store: Store, batch: DataFrame) -> None:
    new_messages = _with_is_new(
        materialize(batch.distinct()), store, LANDED, QUARANTINED
    ).where("is_new")
    is_accepted = F.col("outcome") == ACCEPTED
    run_concurrently(
        store.spark,
        partial(store.append, LANDED, new_messages.where(is_accepted)),
        partial(store.append, QUARANTINED, new_messages.where(~is_accepted)),
    )


def _update_feed_health(store: Store, batch: DataFrame) -> None:
    messages = _with_is_new(
        materialize(batch.groupBy(batch.columns).count()), store, MONITORED
    )
    is_new = F.col("is_new")
    batch_metrics = messages.groupBy("sent_date").agg(
        F.sum("count").alias("delivery_count"),
        F.count_if(is_new).alias("message_count"),
        F.count_if(is_new & F.col("is_late")).alias("late_count"),
        F.count_if(is_new & F.col("is_invalid")).alias("invalid_count"),
    )
    daily_totals = (
        store.read(DAILY_HEALTH)
        .unionByName(batch_metrics)
        .groupBy("sent_date")
        .agg(*[F.sum(c).alias(c) for c in _HEALTH_METRICS])
    )
    run_concurrently(
        store.spark,
        partial(store.replace, DAILY_HEALTH, daily_totals),
        partial(store.append, MONITORED, messages.where(is_new)),
    )


def stream_booking_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    limits: QualityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Ingest booking messages exactly once, quarantine those that fail validation, and return all outcomes."""
    store = Store(spark, store_dir)
    messages = read_stream(store, data_dir, BOOKING_FEED, pace).withColumn(
        "outcome", _outcome(limits)
    )
    run_stream(
        "booking_ingest", messages, store, _ingest_batch, pace, ignores_repeats=True
    )
    ingested = store.read(LANDED).union(store.read(QUARANTINED))
    return ingested.select("message_id", "booking_id", "customer_id", "outcome")


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    limits: QualityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Track booking feed health by sent date: volume, redeliveries, late arrivals and validation failures.

    A message is late if its batch ran more than seven days after it was sent. Late messages are still counted
    under their sent date.
    """
    store = Store(spark, store_dir)
    sent_date = F.col("sent_at").cast("date")
    deliveries = read_stream(store, data_dir, BOOKING_FEED, pace).select(
        *MONITORED.columns,
        sent_date.alias("sent_date"),
        (F.datediff("batch_date", sent_date) > LATE_AFTER_DAYS).alias("is_late"),
        (_outcome(limits) != ACCEPTED).alias("is_invalid"),
    )
    run_stream("quality_monitor", deliveries, store, _update_feed_health, pace)
    return store.read(DAILY_HEALTH).withColumn(
        "invalid_pct", percent("invalid_count", "message_count")
    )
