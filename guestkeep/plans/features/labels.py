"""Churn labels: a guest has churned when the days since their last completed stay exceed their segment's threshold."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.dates import days_until, subtract_years
from guestkeep.functions.ratios import percent, rounded_percent
from guestkeep.functions.stays import is_completed
from guestkeep.operators.joins import join_settings
from guestkeep.settings import HISTORY_YEARS, REPORT_TIME
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.tables import BOOKINGS, CUSTOMERS, SEGMENT_RULES


def _with_optional_threshold(
    customers: DataFrame, segment_rules: DataFrame
) -> DataFrame:
    thresholds = segment_rules.select(
        "job_category", F.col("churn_definition_days").alias("churn_threshold")
    )
    return join_settings(customers, thresholds, "job_category", spread_by="customer_id")


def with_thresholds(customers: DataFrame, segment_rules: DataFrame) -> DataFrame:
    """Add ``churn_threshold`` (days), dropping customers with no segment rule. The result is ``guests`` downstream."""
    return _with_optional_threshold(customers, segment_rules).where(
        "churn_threshold IS NOT NULL"
    )


def read_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_thresholds(
        CUSTOMERS.read(spark, data_dir), SEGMENT_RULES.read(spark, data_dir)
    )


def completed_stays(bookings: DataFrame, until: date | None = None) -> DataFrame:
    """Return completed bookings, optionally limited to check-ins on or before ``until``."""
    stays = bookings.where(is_completed())
    return stays if until is None else stays.where(F.col("check_in_date") <= until)


def history_until(bookings: DataFrame, end_date: date) -> DataFrame:
    """Filter bookings to a fixed lookback period ending on ``end_date``, so totals are comparable across dates."""
    return bookings.where(
        (F.col("check_in_date") > subtract_years(end_date, HISTORY_YEARS))
        & (F.col("check_in_date") <= end_date)
    )


def has_churned(as_of_date: date, last_stay_col: str) -> Column:
    return (days_until(as_of_date, last_stay_col) > F.col("churn_threshold")).cast(
        "int"
    )


def label_guests(guests: DataFrame, bookings: DataFrame, as_of: datetime) -> DataFrame:
    """Label each guest who has a completed stay. Stays after ``as_of`` are included and yield negative day counts."""
    last_stays = (
        completed_stays(bookings)
        .groupBy("customer_id")
        .agg(F.max("check_in_date").alias("last_booking_date"))
    )
    return guests.join(last_stays, "customer_id").select(
        "customer_id",
        "job_category",
        "last_booking_date",
        days_until(as_of.date(), "last_booking_date").alias("days_since_last_booking"),
        "churn_threshold",
        has_churned(as_of.date(), "last_booking_date").alias("is_churned"),
    )


def read_labels(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return label_guests(
        read_guests(spark, data_dir), BOOKINGS.read(spark, data_dir), as_of
    )


def churn_count_aggregates() -> list[Column]:
    """Return the ``customer_count`` and ``churned_count`` aggregate expressions for labelled rows."""
    return [
        F.count("*").alias("customer_count"),
        F.count_if(F.col("is_churned") == 1).alias("churned_count"),
    ]


def with_churn_pct(counts: DataFrame) -> DataFrame:
    return counts.withColumn("churn_pct", percent("churned_count", "customer_count"))


def summarise_churn(labels: DataFrame) -> DataFrame:
    """Summarise customer count, churn count and churn percentage per segment, with a total row even for empty input."""
    segment_counts = labels.groupBy("job_category").agg(*churn_count_aggregates())
    grand_total = segment_counts.agg(
        F.lit("ALL").alias("job_category"),
        *[
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("customer_count", "churned_count")
        ],
    )
    summary = segment_counts.select(F.lit(False).alias("is_total"), "*").union(
        grand_total.select(F.lit(True), "*")
    )
    return summary.withColumn(
        "churn_pct", rounded_percent("churned_count", "customer_count")
    )


def unknown_segments(customers: DataFrame, segment_rules: DataFrame) -> DataFrame:
    """Return customers who can't be labelled because their segment has no churn rule."""
    unmatched = _with_optional_threshold(customers, segment_rules).where(
        "churn_threshold IS NULL"
    )
    return unmatched.select("customer_id", "job_category")


def churn_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Label each guest with a completed stay as churned or active, and save the labels as CSV.

    Customers whose segment has no rule are left unlabelled and reported. With ``strict``, they cause a ``ValueError``.
    """
    unmatched = unknown_segments(
        CUSTOMERS.read(spark, data_dir), SEGMENT_RULES.read(spark, data_dir)
    )
    if strict and (examples := unmatched.orderBy("customer_id").take(5)):
        raise ValueError(
            f"Customers belong to segments without a churn rule, such as {dict(examples)}"
        )
    outputs = Outputs(spark, output_dir)
    labels = outputs.save_csv("churn_labels", read_labels(spark, data_dir, as_of))
    outputs.save_reports(
        churn_by_segment=summarise_churn(labels), unknown_segments=unmatched
    )
    return labels
