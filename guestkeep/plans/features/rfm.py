"""Recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.dates import whole_days_until
from guestkeep.functions.money import from_cents
from guestkeep.functions.ratios import ratio_or_zero
from guestkeep.operators.quantiles import exact_quantiles
from guestkeep.plans.features.totals import SUM_COLUMNS, guest_totals
from guestkeep.session import run_concurrently
from guestkeep.settings import HISTORY_YEARS, REPORT_TIME
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import BOOKINGS, CUSTOMERS

# Sentinel recency for customers with no bookings, and a smoothing term that prevents division by zero in two ratios.
NEVER_BOOKED_DAYS = 9999
SMOOTHING = 0.001

RFM_COLUMNS = {
    "customer_id": "bigint",
    "job_category": "string",
    "age": "int",
    "recency_days": "double",
    "frequency_total_bookings": "bigint",
    "frequency_cancelled_bookings": "bigint",
    "frequency_noshow_bookings": "bigint",
    "monetary_total_spent": "double",
    "monetary_avg_per_booking": "double",
    "monetary_max_booking": "double",
    "total_nights_stayed": "bigint",
    "avg_nights_per_stay": "double",
    "cancellation_rate": "double",
    "monetary_avg_per_night": "double",
    "frequency_bookings_per_year": "double",
}

HEADLINE_FEATURES = ("recency_days", "frequency_total_bookings", "monetary_total_spent")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def rfm_columns(as_of: datetime) -> dict[str, Column]:
    """Return the RFM features as column expressions over guest totals."""
    recency = F.coalesce(
        whole_days_until(as_of, "last_check_in"), F.lit(NEVER_BOOKED_DAYS)
    )
    return {"recency_days": recency.cast("double"), **stay_features()}


def stay_features() -> dict[str, Column]:
    """Return the frequency and monetary feature expressions, which are independent of the as-of time."""
    stays = F.col("completed_count")
    cancelled = F.col("cancelled_count")
    no_shows = F.col("noshow_count")
    spent = from_cents(F.col("spent_cents"))
    nights = F.col("total_nights")
    return {
        "frequency_total_bookings": stays,
        "frequency_cancelled_bookings": cancelled,
        "frequency_noshow_bookings": no_shows,
        "monetary_total_spent": spent,
        "monetary_avg_per_booking": ratio_or_zero(spent, stays),
        "monetary_max_booking": F.coalesce("max_spent", F.lit(0.0)),
        "total_nights_stayed": nights,
        "avg_nights_per_stay": ratio_or_zero(nights, stays),
        "cancellation_rate": cancelled / (stays + cancelled + no_shows + SMOOTHING),
        "monetary_avg_per_night": spent / (nights + SMOOTHING),
        "frequency_bookings_per_year": stays / HISTORY_YEARS,
    }


def features_from_totals(
    customers: DataFrame, totals: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one row of features per customer, including customers with no bookings."""
    joined = customers.join(totals, "customer_id", "left").fillna(0, list(SUM_COLUMNS))
    features = [column.alias(name) for name, column in rfm_columns(as_of).items()]
    return joined.select("customer_id", "job_category", "age", *features)


def read_rfm(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return features_from_totals(
        CUSTOMERS.read(spark, data_dir),
        guest_totals(BOOKINGS.read(spark, data_dir)),
        as_of,
    )


def describe_features(features: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for a materialized table's headline features."""
    quartiles = exact_quantiles(features, HEADLINE_FEATURES, list(QUARTILES.values()))

    def build_stats_struct(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("customer_count"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            *[
                F.lit(quartile).cast("double").alias(label)
                for label, quartile in zip(QUARTILES, quartiles[name])
            ],
            F.max(value).alias("max_value"),
        )

    return features.agg(
        F.array(*map(build_stats_struct, HEADLINE_FEATURES)).alias("lines")
    ).select(F.inline("lines"))


def rfm_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Compute recency, frequency and monetary features for every customer, and save them as CSV.

    Recency is measured from the latest check-in of any status. Spend, nights and ``frequency_total_bookings`` include
    completed stays only. Customers with no bookings get a recency of 9999 and zero for all other features.
    """
    outputs = Outputs(spark, output_dir)
    features = materialize(read_rfm(spark, data_dir, as_of))
    run_concurrently(
        spark,
        lambda: outputs.save_csv("rfm_features", features),
        lambda: outputs.save_reports(rfm_statistics=describe_features(features)),
    )
    return features


def rfm_describe(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return summary statistics, including exact quartiles, for recency, frequency and spend across all customers."""
    return describe_features(
        materialize(read_rfm(spark, data_dir, as_of).select(*HEADLINE_FEATURES))
    )
