"""Reports on time between stays and repeat stay rates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestkeep.functions.ratios import percent
from guestkeep.plans.features.labels import read_guests
from guestkeep.plans.reports.history import compute_stay_gaps
from guestkeep.settings import REPORT_DATE
from guestkeep.sources.tables import BOOKINGS


def return_curve(
    spark: SparkSession, data_dir: str, until: date = REPORT_DATE
) -> DataFrame:
    """Estimate each segment's survival curve for time to next stay, to help choose churn thresholds.

    Returns the Kaplan-Meier probability of not having returned yet, with one row per gap length at which a guest
    returned. Gaps still open at ``until`` are right-censored.
    """
    gap_counts = (
        compute_stay_gaps(
            read_guests(spark, data_dir), BOOKINGS.read(spark, data_dir), until
        )
        .groupBy("job_category", "churn_threshold", "days_away")
        .agg(F.count("*").alias("absences"), F.count("return_date").alias("returned"))
    )
    gap_window = Window.partitionBy("job_category").orderBy("days_away")
    at_risk = F.sum("absences").over(
        Window.partitionBy("job_category").orderBy(F.desc("days_away"))
    )
    return (
        gap_counts.withColumn("at_risk", at_risk)
        .where("returned > 0")
        .select(
            "job_category",
            "days_away",
            "at_risk",
            "returned",
            F.product(1 - F.col("returned") / F.col("at_risk"))
            .over(gap_window)
            .alias("still_away_share"),
            (F.col("days_away") > F.col("churn_threshold")).alias("counts_as_churned"),
        )
    )


def second_stay_rates(
    spark: SparkSession,
    data_dir: str,
    until: date = REPORT_DATE,
    within_days: int = 365,
) -> DataFrame:
    """Report the percentage of first-time guests who return within ``within_days``, by segment and first stay year.

    This is the base rate for guests with a single stay, who have no history to predict from. First stays too
    recent to have a full observation window are excluded.
    """
    has_returned = F.col("return_date").isNotNull() & (
        F.col("days_away") <= within_days
    )
    return_stats = (
        compute_stay_gaps(
            read_guests(spark, data_dir), BOOKINGS.read(spark, data_dir), until
        )
        .where(
            F.col("is_first_stay")
            & (F.col("last_stay_date") <= until - timedelta(days=within_days))
        )
        .groupBy("job_category", F.year("last_stay_date").alias("first_stay_year"))
        .agg(
            F.count("*").alias("new_guests"),
            F.count_if(has_returned).alias("returned_guests"),
            F.avg(F.when(has_returned, F.col("days_away"))).alias("avg_days_to_return"),
        )
    )
    return return_stats.withColumn(
        "return_pct", percent("returned_guests", "new_guests")
    )
