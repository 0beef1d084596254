"""Weekly refresh: delete expired data, then append new customers and bookings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, time

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from guestkeep.operators.key_filters import named_by
from guestkeep.plans.lifecycle.append import (
    add_bookings,
    add_customers,
    quarantine,
    read_batches,
    reserve_customer_ids,
)
from guestkeep.plans.lifecycle.batches import Batches
from guestkeep.plans.lifecycle.extents import measure, take_snapshot
from guestkeep.plans.lifecycle.load import open_store
from guestkeep.plans.lifecycle.retention import cutoff_for, expire, owner_summaries
from guestkeep.plans.lifecycle.summaries import Summary
from guestkeep.session import create_small_df
from guestkeep.settings import REFRESH_TIME, RETENTION_DAYS
from guestkeep.sources.scratch import short_lived_tables
from guestkeep.sources.store import Store
from guestkeep.sources.tables import BOOKINGS, CUSTOMERS, GUEST_TABLES

log = logging.getLogger(__name__)

REFRESH_REPORT = (
    "table_name string, rows_before bigint, rows_deleted bigint, rows_appended bigint, rows_rejected bigint, "
    "rows_after bigint"
)
RUN_TIME_OF_DAY = time(12)


def refresh(
    store: Store,
    sign_ups: Batches,
    bookings: Batches,
    run_time: datetime,
    retention_days: int,
    summaries: Sequence[Summary] = (),
    resent_keys: Summary | None = None,
) -> None:
    """Apply one refresh and publish its ``REFRESH_REPORT`` rows with the tables.

    Rerunning an applied refresh only appends late-arriving messages and adds them to its report. Consecutive runs can
    share the customer activity ``summaries`` and ``resent_keys``, a summary of stored booking keys also in the feed.
    """
    run_id = run_time.isoformat()
    refreshes = store.notes.setdefault("refreshes", {})
    if run_id in refreshes and not any(
        batches.new_to(store).dates for batches in (sign_ups, bookings)
    ):
        log.info("The refresh of %s is already applied", run_id)
        return

    tracked_tables = [*GUEST_TABLES, *map(quarantine, GUEST_TABLES)]
    initial_snapshot = take_snapshot(store, *GUEST_TABLES)
    cleaned_up = run_id in refreshes or _apply_retention_cutoff(
        store, cutoff_for(run_time, retention_days), *summaries
    )
    retained_snapshot = take_snapshot(store, *tracked_tables)
    # Read outside the block, since the summary must outlive this run's scratch tables.
    existing_keys_df = resent_keys.read(store) if resent_keys else None
    with short_lived_tables():
        add_customers(store, sign_ups)
        add_bookings(store, bookings, existing_keys_df)

    all_stats = measure(
        store,
        initial_snapshot,
        retained_snapshot,
        take_snapshot(store, *tracked_tables),
    )
    before, retained, after = (
        {table: stats.rows for table, stats in by_table.items()}
        for by_table in all_stats
    )
    report_rows = [
        [
            t.name,
            before[t],
            before[t] - retained[t],
            after[t] - retained[t],
            after[quarantine(t)] - retained[quarantine(t)],
            after[t],
        ]
        for t in GUEST_TABLES
    ]
    if run_id in refreshes:
        log.warning(
            "The refresh of %s was applied before; what has arrived since is appended now",
            run_id,
        )
        _add_late_row_counts(refreshes, run_id, report_rows)
    else:
        refreshes[run_id] = {"cleaned_up": cleaned_up, "lines": report_rows}
    store.publish()


def _apply_retention_cutoff(
    store: Store, cutoff: datetime, *summaries: Summary
) -> bool:
    saved_notes = store.notes
    try:
        expire(store, cutoff, *summaries)
    except (PySparkException, Py4JJavaError, OSError):
        log.exception(
            "The cleanup failed; old rows stay until the next run, and the append goes on"
        )
        store.reload()
        store.notes = saved_notes
        return False
    return True


def _add_late_row_counts(refreshes: dict, run_id: str, late_report_rows: list) -> None:
    """Add late-arriving row counts to their run's report and to later runs' totals so the reports reconcile."""
    run_ids = list(refreshes)
    for affected_id in run_ids[run_ids.index(run_id) :]:
        for row, (*_, appended, rejected, _) in zip(
            refreshes[affected_id]["lines"], late_report_rows
        ):
            deltas = (
                [0, 0, appended, rejected, appended]
                if affected_id == run_id
                else [appended, 0, 0, 0, appended]
            )
            row[1:] = [count + delta for count, delta in zip(row[1:], deltas)]


def _get_refresh_report(store: Store, run_time: datetime) -> list:
    return store.notes["refreshes"][run_time.isoformat()]["lines"]


def _open_store_and_feeds(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> tuple[Store, Batches, Batches]:
    store = open_store(spark, data_dir, store_dir, *GUEST_TABLES)
    feeds = read_batches(spark, data_dir, CUSTOMERS, BOOKINGS)
    reserve_customer_ids(store, *feeds)
    return store, *feeds


def _shared_summaries(
    store: Store, bookings: Batches, run_times: list[datetime], retention_days: int
) -> tuple[list[Summary], Summary | None]:
    """Build the shared ``summaries`` and ``resent_keys`` for :func:`refresh` if at least two runs are pending."""
    pending = [
        run_time
        for run_time in run_times
        if run_time.isoformat() not in store.notes.get("refreshes", {})
    ]
    if len(pending) < 2:
        return [], None
    last_cutoff = cutoff_for(pending[-1], retention_days)
    new_df = bookings.new_to(store).messages
    keys = [BOOKINGS.key]
    resent_keys = Summary(
        BOOKINGS, last_cutoff, lambda df: named_by(df.select(*keys), new_df, keys)
    )
    return owner_summaries(last_cutoff), resent_keys


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = REFRESH_TIME,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Apply retention (five years by default), append new customers and bookings, and report row counts.

    New rows are validated against the store after cleanup, so a purged guest's booking is rejected unless the feed
    contains a new sign-up for that guest. A failed cleanup is logged and rolled back, and the append still runs.
    A rerun appends only data that has arrived since.
    """
    store, sign_ups, bookings = _open_store_and_feeds(spark, data_dir, store_dir)
    refresh(store, sign_ups, bookings, run_time, retention_days)
    return create_small_df(spark, _get_refresh_report(store, run_time), REFRESH_REPORT)


def weekly_catch_up(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Backfill missed weekly refreshes in date order, each with its own batch and cutoff, skipping applied ones.

    The store is published after each week, so an interrupted run loses at most one week of progress. Rejected messages
    are not retried in later weeks. A late-arriving file for an applied week is appended and counted under that week.
    """
    store, sign_ups, bookings = _open_store_and_feeds(spark, data_dir, store_dir)
    run_times = [
        datetime.combine(day, RUN_TIME_OF_DAY)
        for day in sorted({*sign_ups.dates, *bookings.dates})
    ]
    summaries, resent_keys = _shared_summaries(
        store, bookings, run_times, retention_days
    )
    for run_time in run_times:
        run_date = run_time.date()
        refresh(
            store,
            sign_ups.on(run_date),
            bookings.on(run_date),
            run_time,
            retention_days,
            summaries,
            resent_keys,
        )
    report_rows = [
        (run_time.date(), *row)
        for run_time in run_times
        for row in _get_refresh_report(store, run_time)
    ]
    return create_small_df(spark, report_rows, f"batch_date date, {REFRESH_REPORT}")
