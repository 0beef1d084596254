"""Training dataset for churn forecasting.

The master table's label is a function of its own features, so a model trained on it only reproduces the churn rule.
To avoid this target leakage, features here use data up to a cutoff and the label comes from the period after it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.dates import days_until
from guestkeep.functions.money import from_cents, to_cents
from guestkeep.functions.stays import is_completed, is_cancelled_or_no_show, nights
from guestkeep.operators.joins import sort_merge_join
from guestkeep.plans.features.labels import has_churned, read_guests
from guestkeep.settings import REPORT_DATE
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.tables import BOOKINGS

HORIZON_DAYS = 90
CUTOFF = REPORT_DATE - timedelta(days=HORIZON_DAYS)


def build_forecast_rows(
    guests: DataFrame, bookings: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build one row per guest active at ``cutoff``, labelled with their churn status ``horizon_days`` later."""
    if horizon_days < 0:
        raise ValueError("The horizon can't be negative")
    label_date = cutoff + timedelta(days=horizon_days)
    is_observed = F.col("check_in_date") <= cutoff
    is_observed_stay = is_observed & is_completed()
    age_in_days = days_until(cutoff, "check_in_date")
    feature_aggs = {
        "days_since_last_booking": F.min(F.when(is_observed_stay, age_in_days)),
        "completed_count": F.count_if(is_observed_stay),
        "completed_last_year": F.count_if(is_observed_stay & (age_in_days < 365)),
        "lost_count": F.count_if(is_observed & is_cancelled_or_no_show()),
        "total_spent": from_cents(
            F.sum(F.when(is_observed_stay, to_cents("amount_spent")))
        ),
        "total_nights": F.sum(F.when(is_observed_stay, nights())),
    }
    totals = (
        bookings.where(F.col("check_in_date") <= label_date)
        .groupBy("customer_id")
        .agg(
            *[column.alias(name) for name, column in feature_aggs.items()],
            F.max(F.when(is_completed(), F.col("check_in_date"))).alias(
                "last_stay_date"
            ),
        )
    )
    active_guests = sort_merge_join(guests, totals, "customer_id").where(
        "days_since_last_booking <= churn_threshold"
    )
    will_churn = has_churned(label_date, "last_stay_date").alias("will_churn")
    return active_guests.select(
        "customer_id",
        "job_category",
        "age",
        "churn_threshold",
        *feature_aggs,
        will_churn,
    )


def read_forecast_rows(
    spark: SparkSession, data_dir: str, cutoff: date, horizon_days: int
) -> DataFrame:
    return build_forecast_rows(
        read_guests(spark, data_dir),
        BOOKINGS.read(spark, data_dir),
        cutoff,
        horizon_days,
    )


def forecast_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build and save a leakage-free training table: features as of the cutoff, and churn at the end of the horizon.

    There is one row per guest who had stayed and not yet churned at the cutoff. Later bookings affect only
    ``will_churn``.
    """
    dataset = read_forecast_rows(spark, data_dir, cutoff, horizon_days)
    return Outputs(spark, output_dir).save_parquet("forecast_dataset", dataset)
