"""Rolling-window data retention.

Expired bookings and support logs are deleted, and customers with no remaining bookings are purged. Customers who
still have a support log are held back from the purge to avoid orphaning it.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.dates import timestamp_ntz_literal
from guestkeep.plans.lifecycle.append import quarantine
from guestkeep.plans.lifecycle.extents import measure, take_snapshot
from guestkeep.plans.lifecycle.load import open_store
from guestkeep.plans.lifecycle.summaries import Summary
from guestkeep.plans.lifecycle.upsert import merge_quarantine
from guestkeep.session import run_concurrently, create_small_df
from guestkeep.settings import REPORT_TIME, RETENTION_DAYS
from guestkeep.sources.store import Store, quarter_of
from guestkeep.sources.tables import (
    BOOKINGS,
    CUSTOMERS,
    GUEST_TABLES,
    SUPPORT_LOGS,
    Table,
)

CLEANUP_REPORT = "table_name string, rows_before bigint, rows_deleted bigint, rows_held_back bigint, rows_after bigint"

# Retained customers are written with an extra column that isn't in the schema used by other readers.
_WITH_HAS_BOOKING = replace(
    CUSTOMERS, columns={**CUSTOMERS.columns, "has_booking": "boolean"}
)


def cutoff_for(run_time: datetime, retention_days: int) -> datetime:
    if retention_days < 1:
        raise ValueError("The retention window must be at least one day")
    return run_time - timedelta(days=retention_days)


def _first_whole_day(cutoff: datetime) -> date:
    return cutoff.date() + timedelta(days=cutoff.time() != time.min)


def is_retained(table: Table, cutoff: datetime) -> Column:
    """Return a predicate for bookings or logs at or after the cutoff. Check-in dates are treated as midnight."""
    return F.col(table.time_column) >= (
        _first_whole_day(cutoff) if table is BOOKINGS else timestamp_ntz_literal(cutoff)
    )


def owner_summaries(last_cutoff: datetime) -> list[Summary]:
    """Summarize each customer's latest booking and log times, which determine whether any row outlasts a cutoff."""

    def get_latest_activity(table: Table, df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(
            F.max(table.time_column).alias(table.time_column)
        )

    return [
        Summary(table, last_cutoff, partial(get_latest_activity, table))
        for table in (BOOKINGS, SUPPORT_LOGS)
    ]


def expire(store: Store, cutoff: datetime, *summaries: Summary) -> DataFrame:
    """Stage the retention cleanup of all three tables and return the customers held back from the purge.

    Only the quarterly partition containing the cutoff is rewritten. Earlier partitions are dropped without a scan and
    later ones are left as is. Consecutive cleanups can share their :func:`owner_summaries`.
    """
    cutoff_quarter = quarter_of(cutoff.date())
    summary_readers = {
        summary.table: partial(summary.read, store) for summary in summaries
    }

    def trim(table: Table) -> None:
        retained_df = store.read(
            table, lambda quarter: quarter == cutoff_quarter
        ).where(is_retained(table, cutoff))
        store.replace(table, retained_df, lambda quarter: quarter <= cutoff_quarter)

    def get_retained_customer_ids(table: Table) -> DataFrame:
        reader = summary_readers.get(table, partial(store.read, table))
        retained_df = reader(lambda quarter: quarter >= cutoff_quarter).where(
            is_retained(table, cutoff)
        )
        return retained_df.select(
            "customer_id", F.lit(table is BOOKINGS).alias("has_booking")
        )

    retained_ids_df = get_retained_customer_ids(BOOKINGS).union(
        get_retained_customer_ids(SUPPORT_LOGS)
    )
    retained_ids_df = retained_ids_df.groupBy("customer_id").agg(
        F.bool_or("has_booking").alias("has_booking")
    )

    def purge() -> DataFrame:
        store.replace(
            _WITH_HAS_BOOKING,
            store.read(CUSTOMERS).join(retained_ids_df, "customer_id"),
        )
        return store.read(_WITH_HAS_BOOKING).where("NOT has_booking")

    held_back_df, *_ = run_concurrently(
        store.spark, purge, partial(trim, BOOKINGS), partial(trim, SUPPORT_LOGS)
    )
    # Quarantined messages expire too. Receipts hold only IDs and are kept so replaying an old feed can't restore rows.
    for quarantine_table in (
        *map(quarantine, GUEST_TABLES),
        *map(merge_quarantine, GUEST_TABLES),
    ):
        store.drop(
            quarantine_table,
            store.parts(quarantine_table, lambda quarter: quarter < cutoff_quarter),
        )
    return held_back_df


def retention_cleanup(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = REPORT_TIME,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Atomically apply the retention window (five years by default) to all three tables and report row counts.

    Bookings and logs before the cutoff are deleted. Customers with no remaining bookings, including new sign-ups,
    are also deleted unless they have a retained log, in which case they are counted as held back.
    """
    store = open_store(spark, data_dir, store_dir, *GUEST_TABLES)
    old_snapshot = take_snapshot(store, *GUEST_TABLES)
    held_back_df = expire(store, cutoff_for(run_time, retention_days))
    new_snapshot = take_snapshot(store, *GUEST_TABLES)
    held_count, (before, after) = run_concurrently(
        spark, held_back_df.count, partial(measure, store, old_snapshot, new_snapshot)
    )
    store.publish()
    report_rows = [
        (
            t.name,
            before[t].rows,
            before[t].rows - after[t].rows,
            held_count if t is CUSTOMERS else 0,
            after[t].rows,
        )
        for t in GUEST_TABLES
    ]
    return create_small_df(spark, report_rows, CLEANUP_REPORT)


def customer_purge_list(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = REPORT_TIME,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """List customers that retention would purge or hold back, with their expired row counts. Nothing is deleted."""
    cutoff = cutoff_for(run_time, retention_days)
    customers_df, bookings_df, logs_df = (
        table.read(spark, data_dir) for table in GUEST_TABLES
    )
    booking_stats_df = bookings_df.groupBy("customer_id").agg(
        F.max("check_in_date").alias("last_check_in"),
        F.count("*").alias("expired_bookings"),
    )
    log_stats_df = logs_df.groupBy("customer_id").agg(
        F.count_if(~is_retained(SUPPORT_LOGS, cutoff)).alias("expired_logs"),
        F.count_if(is_retained(SUPPORT_LOGS, cutoff)).alias("surviving_logs"),
    )
    return (
        customers_df.join(booking_stats_df, "customer_id", "left")
        .where(
            F.col("last_check_in").isNull()
            | (F.col("last_check_in") < _first_whole_day(cutoff))
        )
        .join(log_stats_df, "customer_id", "left")
        .select(
            "customer_id",
            F.when(F.col("surviving_logs") > 0, "held_back")
            .otherwise("purged")
            .alias("decision"),
            "last_check_in",
            *[
                F.zeroifnull(name).alias(name)
                for name in ("expired_bookings", "expired_logs", "surviving_logs")
            ],
        )
    )
