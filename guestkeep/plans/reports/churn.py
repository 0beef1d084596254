"""Point-in-time churn reports, broken down by several dimensions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.dates import SEASONS, season_number, get_season
from guestkeep.functions.money import from_cents, to_cents
from guestkeep.plans.features.labels import (
    churn_count_aggregates,
    completed_stays,
    has_churned,
    read_guests,
    read_labels,
    summarise_churn,
    with_churn_pct,
)
from guestkeep.plans.features.master import read_master
from guestkeep.plans.features.support import filter_logs_as_of
from guestkeep.settings import REPORT_TIME
from guestkeep.sources.tables import BOOKINGS, SUPPORT_LOGS

SWEPT_THRESHOLDS = tuple(range(30, 721, 30))
HIGH_CONTACT_THRESHOLD = 5

# Minimum stay count, days between first and last stay, and percentage of stays in one season for a seasonal guest.
SEASONAL_MIN_STAYS = 3
SEASONAL_MIN_SPAN_DAYS = 300
SEASONAL_MIN_PCT = 80


def churn_by_segment(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report how many guests have churned, overall and in each segment."""
    return summarise_churn(read_labels(spark, data_dir, as_of))


def churn_by_segment_and_tier(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report churned guests and their historical spend by segment and value tier."""
    cents = to_cents("monetary_total_spent")
    spend_aggs = {
        "total_spent": from_cents(F.sum(cents)),
        "churned_spent": from_cents(F.sum(cents * F.col("is_churned"))),
        "min_spent": F.min("monetary_total_spent"),
        "max_spent": F.max("monetary_total_spent"),
    }
    churn_stats = (
        read_master(spark, data_dir, as_of, "job_category", "is_churned")
        .groupBy("job_category", "value_tier")
        .agg(
            *churn_count_aggregates(),
            *[column.alias(name) for name, column in spend_aggs.items()],
        )
    )
    return with_churn_pct(churn_stats).select(
        "job_category",
        "value_tier",
        "customer_count",
        "churned_count",
        "churn_pct",
        *spend_aggs,
    )


def churn_by_support_contact(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report churn by segment and support contact count, capped at five contacts."""
    contacts = (
        filter_logs_as_of(SUPPORT_LOGS.read(spark, data_dir), as_of)
        .groupBy("customer_id")
        .count()
    )
    contact_count = (
        F.least(F.zeroifnull("count"), F.lit(HIGH_CONTACT_THRESHOLD))
        .cast("int")
        .alias("contact_count")
    )
    labels = read_labels(spark, data_dir, as_of).join(contacts, "customer_id", "left")
    return with_churn_pct(
        labels.groupBy("job_category", contact_count).agg(*churn_count_aggregates())
    )


def churn_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    thresholds: tuple[int, ...] = SWEPT_THRESHOLDS,
) -> DataFrame:
    """Report how each segment's churn rate would change under other churn thresholds.

    Guest counts are pre-aggregated by days since last booking before the thresholds are applied.
    """
    labels = read_labels(spark, data_dir, as_of)
    recency_counts = labels.groupBy(
        "job_category", "churn_threshold", "days_since_last_booking"
    ).count()
    candidates = F.array_union(F.lit(list(thresholds)), F.array("churn_threshold"))
    exceeds_threshold = F.col("days_since_last_booking") > F.col("threshold_days")
    counts = (
        recency_counts.withColumn("threshold_days", F.explode(candidates))
        .withColumn("is_current", F.col("threshold_days") == F.col("churn_threshold"))
        .groupBy("job_category", "threshold_days", "is_current")
        .agg(
            F.sum("count").alias("customer_count"),
            F.sum(F.when(exceeds_threshold, F.col("count")).otherwise(0)).alias(
                "churned_count"
            ),
        )
    )
    return with_churn_pct(counts)


def seasonal_guests(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Flag seasonal guests so that off-season inactivity isn't mistaken for churn.

    A seasonal guest has at least three stays spanning at least 300 days, with 80% or more of them in one season.
    ``off_season_churn`` flags those labelled as churned when ``as_of`` falls outside their peak season.
    """
    season = season_number(F.col("check_in_date"))
    stay_stats = (
        completed_stays(BOOKINGS.read(spark, data_dir))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("stay_count"),
            F.min("check_in_date").alias("first_stay"),
            F.max("check_in_date").alias("last_stay"),
            *[
                F.count_if(season == number).alias(name)
                for number, name in enumerate(SEASONS)
            ],
        )
    )
    stay_count = F.col("stay_count")
    peak_count = F.greatest(*SEASONS)
    peak_season = F.coalesce(
        *[F.when(F.col(name) == peak_count, name) for name in SEASONS]
    )
    is_churned = has_churned(as_of.date(), "last_stay")
    is_seasonal = (
        (stay_count >= SEASONAL_MIN_STAYS)
        & (F.datediff("last_stay", "first_stay") >= SEASONAL_MIN_SPAN_DAYS)
        & (peak_count * 100 >= stay_count * SEASONAL_MIN_PCT)
    )
    return stay_stats.join(read_guests(spark, data_dir), "customer_id").select(
        "customer_id",
        is_churned.alias("is_churned"),
        "stay_count",
        peak_season.alias("peak_season"),
        (peak_count / stay_count).alias("peak_share"),
        is_seasonal.alias("is_seasonal"),
        (is_seasonal & (is_churned == 1) & (peak_season != get_season(as_of))).alias(
            "off_season_churn"
        ),
    )
