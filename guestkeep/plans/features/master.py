"""The master table: one training row per labelled guest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestkeep.plans.features.labels import has_churned, read_guests, summarise_churn
from guestkeep.plans.features.rfm import rfm_columns
from guestkeep.plans.features.tiers import exact_tiers
from guestkeep.plans.features.totals import guest_totals
from guestkeep.session import run_concurrently
from guestkeep.settings import REPORT_TIME
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import BOOKINGS, Table

NUMERIC_FEATURES = {
    "age": "int",
    "recency_days": "double",
    "frequency_total_bookings": "bigint",
    "frequency_cancelled_bookings": "bigint",
    "frequency_noshow_bookings": "bigint",
    "cancellation_rate": "double",
    "monetary_total_spent": "double",
    "monetary_avg_per_booking": "double",
    "monetary_max_booking": "double",
    "monetary_avg_per_night": "double",
    "total_nights_stayed": "bigint",
    "avg_nights_per_stay": "double",
    "frequency_bookings_per_year": "double",
    "avg_spend_per_booking": "double",
    "engagement_score": "double",
}

MASTER = Table(
    "master_dataset",
    {
        "is_churned": "int",
        "customer_id": "bigint",
        "job_category": "string",
        **NUMERIC_FEATURES,
        "value_tier": "string",
    },
    key="customer_id",
)

PREVIEW_ROWS = 10


def build_master_without_tier(
    guests: DataFrame, bookings: DataFrame, as_of: datetime
) -> DataFrame:
    """Lazily build all master columns except the tier. Label and features share one scan and shuffle of bookings."""
    eligible_guests = guests.join(
        guest_totals(bookings).where(F.col("completed_count") > 0), "customer_id"
    )
    stays = F.col("frequency_total_bookings")
    derived_exprs = {
        "is_churned": has_churned(as_of.date(), "last_stay_date"),
        "avg_spend_per_booking": F.col("monetary_total_spent") / (stays + 1),
        "engagement_score": F.try_divide(stays, F.col("recency_days") + 1),
    }
    columns = [name for name in MASTER.columns if name != "value_tier"]
    return (
        eligible_guests.withColumns(rfm_columns(as_of))
        .withColumns(derived_exprs)
        .select(columns)
    )


def build_master(
    guests: DataFrame, bookings: DataFrame, as_of: datetime, *columns: str
) -> DataFrame:
    """Build the master table, with value tiers based on the labelled guests' spend quartiles.

    If ``columns`` is given, only those columns, the total spend and the tier are computed.
    """
    master = build_master_without_tier(guests, bookings, as_of)
    master = materialize(
        master.select(*columns, "monetary_total_spent") if columns else master
    )
    return master.withColumn(
        "value_tier",
        exact_tiers(master, "monetary_total_spent")["monetary_total_spent"],
    )


def read_master(
    spark: SparkSession, data_dir: str, as_of: datetime, *columns: str
) -> DataFrame:
    return build_master(
        read_guests(spark, data_dir), BOOKINGS.read(spark, data_dir), as_of, *columns
    )


def count_values(master: DataFrame) -> DataFrame:
    """Compute value counts for the label and tier columns, each ranked by descending frequency."""
    values = master.select(F.col("is_churned").cast("string"), "value_tier")
    unpivoted = values.unpivot([], values.columns, "column_name", "column_value")
    counts = unpivoted.groupBy("column_name", "column_value").agg(
        F.count("*").alias("customer_count")
    )
    rank_window = Window.partitionBy("column_name").orderBy(
        F.desc("customer_count"), "column_value"
    )
    return counts.withColumn("frequency_rank", F.row_number().over(rank_window))


def master_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Build the training table of label, RFM features, derived ratios and value tier, and save it as CSV.

    There is one row per labelled guest. The tiers Low, Medium, High and VIP are the quartiles of those guests' total
    spend. A total on a quartile boundary is assigned to the lower tier.
    """
    outputs = Outputs(spark, output_dir)
    master = read_master(spark, data_dir, as_of)
    run_concurrently(
        spark,
        lambda: outputs.save_csv(MASTER.name, master),
        lambda: outputs.save_reports(
            master_value_counts=count_values(master),
            churn_by_segment=summarise_churn(master),
            master_preview=master.orderBy("customer_id").limit(PREVIEW_ROWS),
        ),
    )
    return master


def master_value_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the frequency of each churn label and value tier in the training table."""
    return count_values(read_master(spark, data_dir, as_of, "is_churned"))


def master_preview(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the training table's first rows by customer id (ten by default), without saving it."""
    return read_master(spark, data_dir, as_of).orderBy("customer_id").limit(rows)
