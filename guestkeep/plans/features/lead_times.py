"""Booking lead time and upcoming stay features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestkeep.functions.dates import timestamp_ntz_literal
from guestkeep.functions.money import from_cents, to_cents
from guestkeep.settings import REPORT_TIME
from guestkeep.sources.tables import CUSTOMERS, RESERVATIONS

CONFIRMED = "Confirmed"


def status_at(as_of: datetime) -> Column:
    """Return a reservation's latest status at ``as_of``, or null if none. Timestamp ties use the later array entry."""
    valid_changes = F.filter(
        "status_changes",
        lambda change: change.status.isNotNull()
        & (change.set_at <= timestamp_ntz_literal(as_of)),
    )
    indexed_changes = F.transform(
        valid_changes,
        lambda change, index: F.struct(
            change.set_at, index, change.status.alias("status")
        ),
    )
    return F.array_max(indexed_changes)["status"]


def lead_time_features(
    customers: DataFrame, reservations: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute lead time features. Pre-aggregating by guest and lead time bounds the median's input by the date range."""
    lead_days = F.datediff("check_in_date", F.col("booked_at").cast("date"))
    is_upcoming = (F.col("check_in_date") > as_of.date()) & (
        F.coalesce(status_at(as_of), F.lit(CONFIRMED)) == CONFIRMED
    )
    valid_reservations = reservations.where(
        (F.col("booked_at") <= timestamp_ntz_literal(as_of)) & (lead_days >= 0)
    ).withColumn("is_ahead", is_upcoming)
    lead_counts = valid_reservations.groupBy(
        "customer_id", lead_days.alias("lead")
    ).agg(
        F.count("*").alias("count"),
        F.count_if("is_ahead").alias("ahead"),
        F.sum(F.when(F.col("is_ahead"), to_cents("amount_spent"))).alias("cents"),
        F.min(F.when(F.col("is_ahead"), F.col("check_in_date"))).alias("check_in"),
    )
    guest_window = Window.partitionBy("customer_id")
    running_count = F.sum("count").over(guest_window.orderBy("lead"))
    total_count = F.sum("count").over(guest_window)
    lead_counts = lead_counts.withColumn(
        "is_middle",
        total_count.between(2 * (running_count - F.col("count")), 2 * running_count),
    )
    features = lead_counts.groupBy("customer_id").agg(
        F.sum("count").alias("reservation_count"),
        (F.sum(F.col("lead") * F.col("count")) / F.sum("count")).alias("avg_lead_days"),
        F.avg(F.when(F.col("is_middle"), F.col("lead"))).alias("median_lead_days"),
        F.sum("ahead").alias("stays_ahead"),
        from_cents(F.sum("cents")).alias("amount_ahead"),
        F.min("check_in").alias("next_check_in"),
    )
    joined = customers.select("customer_id").join(features, "customer_id", "left")
    return joined.fillna(0, ["reservation_count", "stays_ahead", "amount_ahead"])


def booking_lead_time_features(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute each guest's mean and median lead time from booking to check-in, and summarise their upcoming stays.

    Lead times include reservations of any status, except those entered after check-in. A stay is upcoming if it begins
    after the ``as_of`` date and is confirmed or has no status at that time. Later bookings and changes are ignored.
    """
    return lead_time_features(
        CUSTOMERS.read(spark, data_dir), RESERVATIONS.read(spark, data_dir), as_of
    )
