"""Summary data quality metrics for the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.ratios import percent
from guestkeep.functions.stays import is_cancelled_or_no_show, nights
from guestkeep.operators.joins import lookup_join
from guestkeep.operators.key_filters import prefilter_by_keys
from guestkeep.settings import DEFAULT_LIMITS, QualityLimits
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import BOOKINGS, GUEST_TABLES

BOOKING_CONTENT_COLUMNS = [name for name in BOOKINGS.columns if name != BOOKINGS.key]


def find_duplicate_candidates(bookings: DataFrame) -> DataFrame:
    """Return the id and ``content`` of bookings that share a content hash with another booking."""
    records = bookings.select(
        "booking_id", F.struct(*BOOKING_CONTENT_COLUMNS).alias("content")
    )
    records = records.withColumn("digest", F.xxhash64("content"))
    duplicate_hashes = materialize(
        records.groupBy("digest").count().where("count > 1").drop("count")
    )
    candidates = prefilter_by_keys(records, duplicate_hashes, ["digest"])
    return lookup_join(
        candidates, duplicate_hashes, ["digest"], "left_semi", spread_by="booking_id"
    ).drop("digest")


def _metrics(df: DataFrame, count_exprs: dict[str, Column]) -> DataFrame:
    totals = df.agg(
        F.count("*").alias("total_rows"),
        *[expr.alias(name) for name, expr in count_exprs.items()],
    )
    return totals.unpivot("total_rows", list(count_exprs), "metric", "matching_rows")


def score_quality(
    customers: DataFrame, bookings: DataFrame, logs: DataFrame, limits: QualityLimits
) -> DataFrame:
    """Compute six quality percentages. For bookings, only hashes and duplicate candidate rows are shuffled."""
    content_counts = find_duplicate_candidates(bookings).groupBy("content").count()
    booking_metrics = _metrics(
        bookings,
        {
            "valid_dates": F.count_if(nights() > 0),
            "valid_nights": F.count_if(
                nights().between(limits.min_nights, limits.max_nights)
            ),
            "valid_amounts": F.count_if(
                F.col("amount_spent").between(0, limits.max_booking_amount)
            ),
            "cancelled_or_no_show": F.count_if(is_cancelled_or_no_show()),
            "double_entries": content_counts.agg(
                F.zeroifnull(F.sum(F.col("count") - 1))
            ).scalar(),
        },
    )
    customers_with_logs = (
        logs.select("customer_id").distinct().withColumn("has_logs", F.lit(1))
    )
    flagged_customers = customers.join(customers_with_logs, "customer_id", "left")
    customer_metrics = _metrics(
        flagged_customers, {"customers_with_logs": F.count("has_logs")}
    )
    return booking_metrics.unionByName(customer_metrics).select(
        "metric",
        "matching_rows",
        "total_rows",
        percent("matching_rows", "total_rows").alias("matching_pct"),
    )


def quality_scorecard(
    spark: SparkSession, data_dir: str, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Report summary data quality percentages for the stored tables.

    The metrics cover bookings with valid dates, nights and amounts, cancelled or no-show bookings, duplicate
    bookings, and customers with at least one support log.
    """
    return score_quality(
        *(table.read(spark, data_dir) for table in GUEST_TABLES), limits
    )
