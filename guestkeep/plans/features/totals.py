"""Per-customer booking aggregates shared by the labels, RFM features and master table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestkeep.functions.money import to_cents
from guestkeep.functions.stays import is_cancelled, is_completed, is_no_show, nights
from guestkeep.sources.tables import Table

SUM_COLUMNS = (
    "completed_count",
    "cancelled_count",
    "noshow_count",
    "spent_cents",
    "total_nights",
)
MAX_COLUMN_TYPES = {
    "last_check_in": "date",
    "last_stay_date": "date",
    "max_spent": "double",
}

GUEST_TOTALS = Table(
    "guest_totals",
    {
        "customer_id": "bigint",
        **MAX_COLUMN_TYPES,
        **dict.fromkeys(SUM_COLUMNS, "bigint"),
    },
    key="customer_id",
)


def guest_totals(bookings: DataFrame) -> DataFrame:
    """Aggregate batch or streaming ``bookings`` into one ``GUEST_TOTALS`` row per customer ID.

    ``last_check_in`` covers all statuses; ``last_stay_date``, spend and nights cover completed stays only. Partial
    aggregation runs before the shuffle, so a customer with most of the bookings does not cause skew.
    """
    completed = is_completed()
    return bookings.groupBy("customer_id").agg(
        F.max("check_in_date").alias("last_check_in"),
        F.max(F.when(completed, F.col("check_in_date"))).alias("last_stay_date"),
        F.max(F.when(completed, F.col("amount_spent"))).alias("max_spent"),
        F.count_if(completed).alias("completed_count"),
        F.count_if(is_cancelled()).alias("cancelled_count"),
        F.count_if(is_no_show()).alias("noshow_count"),
        F.sum(F.when(completed, to_cents("amount_spent")).otherwise(0)).alias(
            "spent_cents"
        ),
        F.sum(F.when(completed, nights()).otherwise(0)).alias("total_nights"),
    )
