"""Streaming marketing jobs: win-back alerts for churned guests who return, and offer conversion tracking."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.operators.joins import lookup_join
from guestkeep.operators.spans import DaySpan
from guestkeep.operators.versions import get_earliest_records
from guestkeep.plans.features.labels import completed_stays, read_labels
from guestkeep.plans.marketing.campaigns import (
    RESPONSE_DAYS,
    with_offer_date,
    with_first_stay,
)
from guestkeep.session import run_concurrently
from guestkeep.settings import REPORT_TIME
from guestkeep.sources.keyed import KeyedTable
from guestkeep.sources.scratch import materialize
from guestkeep.sources.store import Store
from guestkeep.sources.tables import BOOKING_FEED, BOOKINGS, CAMPAIGN_OFFERS, Table
from guestkeep.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

WATCH_LIST = Table(
    "win_back_watch_list",
    {"customer_id": "bigint", "job_category": "string", "last_booking_date": "date"},
)
ALERTS = KeyedTable(
    "win_back_alerts",
    {
        **WATCH_LIST.columns,
        "message_id": "bigint",
        "return_date": "date",
        "days_away": "int",
    },
    ["customer_id"],
)

# Each row is either an offer or, when offer_id is null, a guest's check-in date.
EVENTS = Table(
    "offer_and_stay_days",
    {"customer_id": "bigint", "day": "date", "offer_id": "bigint"},
    time_column="day",
    mixes_dates=True,
)
CONVERSIONS = KeyedTable(
    "offer_conversions",
    {
        "offer_id": "bigint",
        "customer_id": "bigint",
        "first_check_in": "date",
        "days_to_stay": "int",
    },
    ["offer_id"],
)


def _raise_alerts(store: Store, batch: DataFrame) -> None:
    """Upsert the earliest-sent return stay per watch-listed guest. Messages are aggregated by day before the join."""
    by_guest_and_day = batch.groupBy(
        "customer_id", F.col("check_in_date").alias("return_date")
    )
    return_stays = materialize(
        by_guest_and_day.agg(F.min("message_id").alias("message_id"))
        .join(store.read(WATCH_LIST), "customer_id")
        .withColumn("days_away", F.datediff("return_date", "last_booking_date"))
        .where("days_away > 0")
    )
    candidates = ALERTS.read(store, keys_of=return_stays).unionByName(return_stays)
    ALERTS.upsert(
        store, get_earliest_records(candidates, ["customer_id"], ["message_id"])
    )


def stream_win_back_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Maintain one alert per churned guest who stays again, so that further offers can be suppressed.

    The list of churned guests is snapshotted when the stream first starts and reused across restarts.
    """
    store = Store(spark, store_dir)
    if not store.has(WATCH_LIST):
        store.append(
            WATCH_LIST, read_labels(spark, data_dir, as_of).where("is_churned = 1")
        )
        store.publish()
    stays = completed_stays(read_stream(store, data_dir, BOOKING_FEED, pace))
    check_ins = stays.select("message_id", "customer_id", "check_in_date")
    run_stream(
        "win_back_alerts", check_ins, store, _raise_alerts, pace, ignores_repeats=True
    )
    return ALERTS.read(store)


def _match_offers(response_days: int, store: Store, batch: DataFrame) -> None:
    """Recompute conversions for the offers the batch can affect: those sent to its guests up to its latest date."""
    batch_events = materialize(batch.distinct())
    affected_range = DaySpan.of(batch_events, "day").widened(before=response_days)
    events = batch_events
    if store.parts(EVENTS):
        stored_events = store.read(
            EVENTS, affected_range.widened(after=response_days).touches_quarter
        )
        customer_ids = batch_events.select("customer_id").distinct()
        salt = F.xxhash64("day", "offer_id")
        events = events.unionByName(
            lookup_join(stored_events, customer_ids, ["customer_id"], "left_semi", salt)
        )
    offers = events.where(F.col("offer_id").isNotNull() & affected_range.holds("day"))
    stays = events.where("offer_id IS NULL").withColumnRenamed("day", "check_in_date")
    matched = with_first_stay(
        offers.distinct().withColumnRenamed("day", "offer_date"), stays, response_days
    )
    conversions = matched.dropna().withColumn(
        "days_to_stay", F.datediff("first_check_in", "offer_date")
    )
    run_concurrently(
        store.spark,
        partial(CONVERSIONS.upsert, store, conversions),
        partial(store.append, EVENTS, batch_events),
    )


def stream_offer_conversions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    response_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Match the offer and booking streams to find offers that lead to a stay within ``response_days`` (default 30).

    Either side may arrive first, with any delay. A stream-stream join would pair every offer with every stay of a
    high-volume account, so both streams are stored as daily events and each offer looks up only its next stay.
    """
    store = Store(spark, store_dir)
    offers = with_offer_date(read_stream(store, data_dir, CAMPAIGN_OFFERS, pace))
    stays = completed_stays(read_stream(store, data_dir, BOOKINGS, pace))
    events = offers.select(
        "customer_id", F.col("offer_date").alias("day"), "offer_id"
    ).unionByName(
        stays.select("customer_id", F.col("check_in_date").alias("day")),
        allowMissingColumns=True,
    )
    run_stream(
        "offer_conversions",
        events,
        store,
        partial(_match_offers, response_days),
        pace,
        ignores_repeats=True,
    )
    return CONVERSIONS.read(store)
