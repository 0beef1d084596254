"""Retention campaign metrics: conversion, ROI and uplift.

To avoid a many-to-many join, offers and stays are reduced to daily grain and matched with an as-of join. The cost
per customer is therefore bounded by the number of days, even for accounts with many offers and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.money import from_cents, to_cents
from guestkeep.functions.ratios import percent
from guestkeep.operators.as_of import join_as_of_day, nearest_event
from guestkeep.operators.joins import lookup_join
from guestkeep.operators.spans import DaySpan
from guestkeep.plans.features.labels import completed_stays
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import (
    BOOKINGS,
    CAMPAIGN_HOLDOUTS,
    CAMPAIGN_OFFERS,
    CUSTOMERS,
)

RESPONSE_DAYS = 30


def with_offer_date(offers: DataFrame) -> DataFrame:
    """Drop offers with a null customer or timestamp and derive ``offer_date``. Does not deduplicate."""
    valid_df = offers.dropna(subset=["customer_id", "offered_at"])
    return valid_df.withColumn("offer_date", F.col("offered_at").cast("date")).drop(
        "offered_at"
    )


def stays_in_campaign(
    bookings: DataFrame, offers: DataFrame, response_days: int
) -> DataFrame:
    """Return completed stays from the first offer to the end of the last response window, with predicate pushdown."""
    campaign_span = DaySpan.of(offers, "offer_date").widened(after=response_days)
    return completed_stays(bookings).where(campaign_span.holds("check_in_date"))


def with_first_stay(
    offers: DataFrame, stays: DataFrame, response_days: int
) -> DataFrame:
    """Add ``first_check_in``: the guest's first check-in 0 to ``response_days`` days after the offer, or null."""
    stay_days = stays.select("customer_id", "check_in_date").distinct()
    joined = join_as_of_day(
        offers,
        stay_days,
        "customer_id",
        "offer_date",
        "check_in_date",
        "offer_id",
        forward=True,
    )
    in_window = F.datediff("check_in_date", "offer_date") <= response_days
    return joined.withColumn(
        "first_check_in", F.when(in_window, F.col("check_in_date"))
    ).drop("check_in_date")


def campaign_conversion(
    spark: SparkSession, data_dir: str, response_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Compute the share of targeted guests who stay within ``response_days`` of an offer, by segment and offer type.

    Check-in date is a proxy for booking time, which isn't recorded. Conversions include guests who would have returned
    without an offer; use ``offer_uplift`` to estimate that baseline.
    """
    sent_offers = (
        with_offer_date(CAMPAIGN_OFFERS.read(spark, data_dir))
        .drop("incentive_cost")
        .distinct()
    )
    segments = CUSTOMERS.read(spark, data_dir).select("customer_id", "job_category")
    offers = materialize(
        lookup_join(
            sent_offers, segments, ["customer_id"], "inner", spread_by="offer_id"
        )
    )
    stays = stays_in_campaign(BOOKINGS.read(spark, data_dir), offers, response_days)
    guest_counts = (
        with_first_stay(offers, stays, response_days)
        .fillna({"offer_type": "unknown"})
        .groupBy("job_category", "offer_type", "customer_id")
        .agg(
            F.count("*").alias("offers"), F.count("first_check_in").alias("conversions")
        )
    )
    segment_counts = guest_counts.groupBy("job_category", "offer_type").agg(
        F.sum("offers").alias("offer_count"),
        F.count("*").alias("targeted_guests"),
        F.count_if(F.col("conversions") > 0).alias("converted_guests"),
    )
    return segment_counts.withColumn(
        "conversion_pct", percent("converted_guests", "targeted_guests")
    )


def retention_roi(
    spark: SparkSession, data_dir: str, response_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Compute net return by segment: revenue from stays within ``response_days`` of an offer, minus incentive costs.

    Each stay is attributed once, regardless of how many offers preceded it.
    """
    offers = (
        with_offer_date(CAMPAIGN_OFFERS.read(spark, data_dir))
        .drop("offer_type")
        .distinct()
    )
    daily_offers = materialize(
        offers.groupBy("customer_id", "offer_date").agg(
            F.count("*").alias("offers"),
            F.sum(to_cents("incentive_cost")).alias("cost"),
        )
    )
    daily_revenue = (
        stays_in_campaign(BOOKINGS.read(spark, data_dir), daily_offers, response_days)
        .groupBy("customer_id", "check_in_date")
        .agg(F.sum(to_cents("amount_spent")).alias("revenue"))
    )
    attributed_revenue = nearest_event(
        daily_revenue,
        daily_offers.select("customer_id", "offer_date"),
        "customer_id",
        "check_in_date",
        "offer_date",
    ).where(F.datediff("check_in_date", "offer_date") <= response_days)
    guest_totals = (
        daily_offers.unionByName(attributed_revenue, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(*[F.sum(name).alias(name) for name in ("offers", "cost", "revenue")])
    )
    cost = F.zeroifnull(F.sum("cost"))
    revenue = F.zeroifnull(F.sum("revenue"))
    return (
        guest_totals.join(CUSTOMERS.read(spark, data_dir), "customer_id")
        .groupBy("job_category")
        .agg(
            F.sum("offers").alias("offer_count"),
            from_cents(cost).alias("incentive_total"),
            F.count("revenue").alias("saved_guests"),
            from_cents(revenue).alias("saved_revenue"),
            from_cents(revenue - cost).alias("net_return"),
        )
    )


def offer_uplift(
    spark: SparkSession, data_dir: str, response_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Compute the uplift in return rate of offered guests over the holdout group, by segment.

    A guest counts as returned if they stay within ``response_days`` of any of their assignment dates. Guests in both
    groups are excluded from both. An uplift below twice its standard error may be due to chance.
    """
    raw_holdouts = CAMPAIGN_HOLDOUTS.read(spark, data_dir).withColumnRenamed(
        "held_out_at", "offered_at"
    )
    offers, holdouts = (
        with_offer_date(df).select(
            "customer_id", "offer_date", F.lit(is_offer).alias("is_offer")
        )
        for df, is_offer in (
            (CAMPAIGN_OFFERS.read(spark, data_dir), True),
            (raw_holdouts, False),
        )
    )
    assignments = offers.union(holdouts).groupBy("customer_id", "offer_date")
    assignments = materialize(
        assignments.agg(
            F.every("is_offer").alias("offered"),
            F.every(~F.col("is_offer")).alias("holdout"),
        )
    )
    stays = stays_in_campaign(
        BOOKINGS.read(spark, data_dir), assignments, response_days
    )
    stay_days = stays.select("customer_id", "check_in_date").distinct()
    joined = nearest_event(
        assignments,
        stay_days,
        "customer_id",
        "offer_date",
        "check_in_date",
        forward=True,
    )

    groups = ("offered", "holdout")
    has_returned = F.some(
        F.datediff("check_in_date", "offer_date") <= response_days
    ).alias("has_returned")
    guests = joined.groupBy("customer_id").agg(
        *[F.every(group).alias(group) for group in groups], has_returned
    )
    group_sizes = {group: F.count_if(group) for group in groups}
    return_counts = {
        group: F.count_if(F.col(group) & F.col("has_returned")) for group in groups
    }
    rates = {
        group: F.try_divide(return_counts[group], group_sizes[group])
        for group in groups
    }
    uplift = rates["offered"] - rates["holdout"]
    variance = sum(
        F.try_divide(rates[group] * (1 - rates[group]), group_sizes[group])
        for group in groups
    )
    by_segment = guests.join(CUSTOMERS.read(spark, data_dir), "customer_id").groupBy(
        "job_category"
    )
    return by_segment.agg(
        *[group_sizes[group].alias(f"{group}_guests") for group in groups],
        (F.count("*") - sum(group_sizes.values())).alias("mixed_guests"),
        *[return_counts[group].alias(f"{group}_returned") for group in groups],
        *[rates[group].alias(f"{group}_rate") for group in groups],
        uplift.alias("uplift"),
        (uplift * group_sizes["offered"]).alias("extra_guests"),
        F.sqrt(variance).alias("standard_error"),
    )
