"""Reports on booking mix, spend distribution and active guest counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.ratios import percent
from guestkeep.functions.stays import nights
from guestkeep.operators.joins import SALT, WAYS, salted_join, lookup_join
from guestkeep.plans.features.labels import completed_stays
from guestkeep.settings import DEFAULT_LIMITS
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import BOOKINGS, CUSTOMERS

MIX_ATTRIBUTES = ["room_type", "booking_channel", "special_requests", "status"]
SPEND_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def segment_booking_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's booking mix by room type, channel, special request and status.

    Special requests are free text, so cardinality may be high both per guest and per segment.
    """
    attribute_cols = ["attribute_name", "attribute_value"]
    bookings = (
        BOOKINGS.read(spark, data_dir)
        .fillna({"special_requests": "None"})
        .withColumn("nights", nights())
    )
    segments = CUSTOMERS.read(spark, data_dir).select("customer_id", "job_category")
    group_cols = ["customer_id", SALT, WAYS, "job_category"]
    stack_args = [arg for name in MIX_ATTRIBUTES for arg in (F.lit(name), F.col(name))]
    # Use `stack` because `unpivot` would lose the join's output partitioning and trigger another shuffle.
    by_guest = (
        salted_join(bookings, segments, ["customer_id"], spread_by="booking_id")
        .select(
            *group_cols,
            "nights",
            F.stack(F.lit(len(MIX_ATTRIBUTES)), *stack_args).alias(*attribute_cols),
        )
        .groupBy(*group_cols, *attribute_cols)
        .agg(
            F.count("*").alias("bookings"),
            F.sum("nights").alias("nights"),
            F.count("nights").alias("dated"),
        )
    )
    # Only guests with salted keys can have multiple rows per attribute value and need a distinct count.
    is_unsalted = F.col(WAYS) == 1
    guest_count = F.count_if(is_unsalted) + F.count_distinct(
        F.when(~is_unsalted, F.col("customer_id"))
    )
    mix = materialize(
        by_guest.groupBy("job_category", *attribute_cols).agg(
            F.sum("bookings").alias("booking_count"),
            guest_count.alias("guest_count"),
            F.try_divide(F.sum("nights"), F.sum("dated")).alias("avg_nights"),
        )
    )
    totals = (
        mix.where("attribute_name = 'status'")
        .groupBy("job_category")
        .agg(F.sum("booking_count").alias("size"))
    )
    return lookup_join(
        mix, totals, ["job_category"], "inner", spread_by="attribute_value"
    ).select(
        "job_category",
        *attribute_cols,
        "booking_count",
        "guest_count",
        percent("booking_count", "size").alias("share_pct"),
        "avg_nights",
    )


def approx_spend_quantiles(
    spark: SparkSession,
    data_dir: str,
    max_booking_amount: float = DEFAULT_LIMITS.max_booking_amount,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate quantiles of spend per stay by room type and year, with a relative rank error of ``1 / accuracy``."""
    spend_stats = (
        completed_stays(BOOKINGS.read(spark, data_dir))
        .groupBy("room_type", F.year("check_in_date").alias("check_in_year"))
        .agg(
            F.count("*").alias("booking_count"),
            F.count_if(F.col("amount_spent") > max_booking_amount).alias(
                "over_limit_count"
            ),
            F.percentile_approx(
                "amount_spent", list(SPEND_QUANTILES.values()), accuracy
            ).alias("quantiles"),
        )
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(SPEND_QUANTILES)
    }
    return spend_stats.withColumns(quantile_cols).drop("quantiles")


def approx_active_customers(
    spark: SparkSession, data_dir: str, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct guests with a stay per month and over the trailing twelve months.

    Builds one HyperLogLog sketch per month (0.8% standard error at 14 bits) and merges twelve for the yearly count.
    """
    monthly_sketches = (
        completed_stays(BOOKINGS.read(spark, data_dir))
        .groupBy(F.trunc("check_in_date", "month").alias("month"))
        .agg(
            F.count("*").alias("stays"),
            F.hll_sketch_agg("customer_id", sketch_bits).alias("guests"),
        )
    )
    is_report_month = F.col("months_later") == 0
    return (
        monthly_sketches.withColumn(
            "months_later", F.explode(F.sequence(F.lit(0), F.lit(11)))
        )
        .groupBy(F.add_months("month", F.col("months_later")).alias("month_start"))
        .agg(
            F.max(F.when(is_report_month, F.col("stays"))).alias("stay_count"),
            F.max(F.when(is_report_month, F.hll_sketch_estimate("guests"))).alias(
                "month_guests"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("year_guests"),
        )
        .where(F.col("stay_count").isNotNull())
    )
