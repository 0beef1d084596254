"""Rolling-window booking activity features."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestkeep.functions.dates import days_until
from guestkeep.functions.money import from_cents, to_cents
from guestkeep.functions.stays import (
    is_cancelled,
    is_completed,
    is_cancelled_or_no_show,
    is_no_show,
    nights,
)
from guestkeep.operators.joins import lookup_join
from guestkeep.settings import REPORT_DATE
from guestkeep.sources.tables import BOOKINGS, CUSTOMERS

WINDOW_DAYS = (30, 90, 180, 365)
TRAILING_DAYS = 365


def window_activity(
    customers: DataFrame, bookings: DataFrame, until: date, windows: tuple[int, ...]
) -> DataFrame:
    """Aggregate activity per customer and window. Conditional aggregation avoids duplicating bookings per window."""
    windows = sorted(set(windows))
    completed = is_completed()
    age_in_days = days_until(until, "check_in_date")
    measures = {
        "completed_count": completed.cast("int"),
        "cancelled_count": is_cancelled().cast("int"),
        "noshow_count": is_no_show().cast("int"),
        "total_spent": F.when(completed, to_cents("amount_spent")),
        "total_nights": F.when(completed, nights()),
    }
    recent_bookings = bookings.where(
        F.col("check_in_date").between(until - timedelta(days=windows[-1] - 1), until)
    )
    window_totals = recent_bookings.groupBy("customer_id").agg(
        *[
            F.sum(F.when(age_in_days < days, value)).alias(f"{name}_{days}")
            for days in windows
            for name, value in measures.items()
        ]
    )

    def build_window_struct(days: int) -> Column:
        return F.struct(
            F.lit(days).alias("window_days"),
            *[F.zeroifnull(f"{n}_{days}").alias(n) for n in measures],
        )

    customer_totals = customers.join(window_totals, "customer_id", "left")
    unpivoted = customer_totals.select(
        "customer_id", F.inline(F.array(*map(build_window_struct, windows)))
    )
    return unpivoted.withColumn("total_spent", from_cents(F.col("total_spent")))


def attach_history(bookings: DataFrame) -> DataFrame:
    """Enrich each booking with the guest's activity before its check-in date.

    Bookings are pre-aggregated per guest and day, so the date range bounds window size even for high-volume accounts.
    """
    completed = is_completed()
    daily_totals = bookings.groupBy("customer_id", "check_in_date").agg(
        F.count_if(completed).alias("stays"),
        F.sum(F.when(completed, to_cents("amount_spent"))).alias("cents"),
        F.count_if(is_cancelled_or_no_show()).alias("lost"),
    )
    guest_window = Window.partitionBy("customer_id").orderBy("day_number")
    prior_window = guest_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_window = guest_window.rangeBetween(
        Window.unboundedPreceding, -TRAILING_DAYS - 1
    )

    def trailing_sum(name: str) -> Column:
        """Subtract two cumulative sums, because Spark re-aggregates a sliding frame for every row."""
        return F.zeroifnull(F.sum(name).over(prior_window)) - F.zeroifnull(
            F.sum(name).over(expired_window)
        )

    previous_stay_day = F.max(F.when(F.col("stays") > 0, F.col("day_number"))).over(
        prior_window
    )
    history_exprs = {
        "days_since_previous_stay": F.col("day_number") - previous_stay_day,
        "stays_365d": trailing_sum("stays"),
        "spent_365d": from_cents(trailing_sum("cents")),
        "lost_365d": trailing_sum("lost"),
    }
    join_keys = ["customer_id", "check_in_date"]
    daily_history = (
        daily_totals.withColumn("day_number", F.unix_date("check_in_date"))
        .withColumns(history_exprs)
        .select(*join_keys, *history_exprs)
    )
    enriched = lookup_join(
        bookings.select("booking_id", *join_keys),
        daily_history,
        join_keys,
        "inner",
        spread_by="booking_id",
    )
    return enriched.select("booking_id", *join_keys, *history_exprs)


def rolling_window_features(
    spark: SparkSession,
    data_dir: str,
    until: date = REPORT_DATE,
    windows: tuple[int, ...] = WINDOW_DAYS,
) -> DataFrame:
    """Compute each customer's bookings, spend and nights per window (by default, the last 30, 90, 180 and 365 days)."""
    return window_activity(
        CUSTOMERS.read(spark, data_dir), BOOKINGS.read(spark, data_dir), until, windows
    )


def trailing_booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each booking with the days since the guest's previous stay and their trailing 365-day activity.

    Only days before check-in are included, so the features are point-in-time correct and safe for training.
    """
    return attach_history(BOOKINGS.read(spark, data_dir))
