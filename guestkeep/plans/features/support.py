"""Customer engagement features from support logs, and matching of logs to stays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.dates import days_until, timestamp_ntz_literal
from guestkeep.operators.as_of import join_as_of_day
from guestkeep.operators.key_filters import prefilter_by_keys
from guestkeep.operators.versions import get_earliest_records
from guestkeep.plans.features.labels import completed_stays
from guestkeep.settings import REPORT_TIME
from guestkeep.sources.tables import BOOKINGS, CUSTOMERS, SUPPORT_LOGS

RECENT_DAYS = 90


def filter_logs_as_of(logs: DataFrame, as_of: datetime) -> DataFrame:
    return logs.where(F.col("logged_at") <= timestamp_ntz_literal(as_of))


def build_engagement_features(
    customers: DataFrame, bookings: DataFrame, logs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per customer with support contact frequency, recency and average text length."""
    dated_logs = filter_logs_as_of(logs, as_of).withColumn(
        "log_date", F.col("logged_at").cast("date")
    )
    age_in_days = days_until(as_of.date(), "log_date")
    contact_stats = dated_logs.groupBy("customer_id").agg(
        F.count("*").alias("log_count"),
        F.count_distinct("log_date").alias("contact_days"),
        F.count_if(age_in_days < RECENT_DAYS).alias("logs_90d"),
        F.min(age_in_days).alias("days_since_last_log"),
        F.avg(F.length("log_text")).alias("avg_text_length"),
    )
    stay_counts = (
        completed_stays(bookings, as_of.date())
        .groupBy("customer_id")
        .agg(F.count("*").alias("stay_count"))
    )
    return (
        customers.select("customer_id")
        .join(contact_stats, "customer_id", "left")
        .join(stay_counts, "customer_id", "left")
        .fillna(0, ["log_count", "contact_days", "logs_90d"])
        .withColumn("logs_per_stay", F.col("log_count") / F.col("stay_count"))
        .drop("stay_count")
    )


def match_logs_to_stays(logs: DataFrame, bookings: DataFrame) -> DataFrame:
    """Join each log to the guest's latest stay that began on or before the log date.

    Ties on check-in date are broken by longest stay, then lowest booking ID.
    """
    stays = prefilter_by_keys(completed_stays(bookings), logs, ["customer_id"]).select(
        "customer_id",
        "check_in_date",
        F.datediff("check_in_date", "check_out_date").alias("longest_first"),
        "booking_id",
        "check_out_date",
        "room_type",
    )
    daily_stays = get_earliest_records(
        stays, ["customer_id", "check_in_date"], ["longest_first", "booking_id"]
    )
    dated_logs = logs.select(
        "interaction_id",
        "customer_id",
        F.col("logged_at").cast("date").alias("log_date"),
    )
    matched = join_as_of_day(
        dated_logs,
        daily_stays,
        "customer_id",
        "log_date",
        "check_in_date",
        spread_by="interaction_id",
    )
    return matched.select(
        "interaction_id",
        "customer_id",
        "booking_id",
        "room_type",
        F.datediff("log_date", "check_in_date").alias("days_after_check_in"),
        (F.col("log_date") <= F.col("check_out_date")).alias("during_stay"),
    )


def support_engagement_features(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Derive each customer's engagement features from their support contacts up to the as-of time."""
    customers, bookings, logs = (
        table.read(spark, data_dir) for table in (CUSTOMERS, BOOKINGS, SUPPORT_LOGS)
    )
    return build_engagement_features(customers, bookings, logs, as_of)


def support_log_stay_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each support note to the guest's most recent stay at that time, to trace complaints to rooms.

    The stay's columns are null for a note written before the guest's first stay.
    """
    return match_logs_to_stays(
        SUPPORT_LOGS.read(spark, data_dir), BOOKINGS.read(spark, data_dir)
    )
