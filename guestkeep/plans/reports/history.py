"""Churn over time.

Each report first aggregates a guest's bookings to days, months or quarters with a stay, so window partition size
is bounded by the number of calendar periods, even for high-volume accounts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from guestkeep.functions.dates import (
    days_until,
    month_number,
    month_start,
    quarter_number,
    subtract_years,
)
from guestkeep.functions.ratios import percent
from guestkeep.plans.features.labels import completed_stays, read_guests
from guestkeep.settings import HISTORY_YEARS, REPORT_DATE
from guestkeep.sources.tables import BOOKINGS, CUSTOMERS

FLAT_CHURN_THRESHOLD_DAYS = 365


def compute_stay_gaps(guests: DataFrame, bookings: DataFrame, until: date) -> DataFrame:
    """Return one row per guest and check-in date, with the days to the next stay (or to ``until`` if there is none)."""
    stay_dates = completed_stays(bookings, until).select(
        "customer_id", F.col("check_in_date").alias("last_stay_date")
    )
    return (
        stay_dates.distinct()
        .withColumn(
            "return_date",
            F.lead("last_stay_date").over(_guest_window("last_stay_date")),
        )
        .withColumn(
            "is_first_stay", F.row_number().over(_guest_window("last_stay_date")) == 1
        )
        .withColumn(
            "days_away",
            F.datediff(F.coalesce("return_date", F.lit(until)), "last_stay_date"),
        )
        .join(guests, "customer_id")
    )


def _guest_window(order_col: str) -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy(order_col)


def _churn_date(last_stay_col: str) -> Column:
    return F.date_add(last_stay_col, F.col("churn_threshold") + 1)


def churn_episodes(
    spark: SparkSession, data_dir: str, until: date = REPORT_DATE
) -> DataFrame:
    """List every period in which a guest was considered churned, with their return date if any.

    An episode starts on ``churn_date``, the first day past the segment's threshold. ``return_date`` is null for
    ongoing episodes.
    """
    gaps = compute_stay_gaps(
        read_guests(spark, data_dir), BOOKINGS.read(spark, data_dir), until
    )
    return gaps.where(F.col("days_away") > F.col("churn_threshold")).select(
        "customer_id",
        "last_stay_date",
        "job_category",
        _churn_date("last_stay_date").alias("churn_date"),
        "return_date",
        "days_away",
    )


def monthly_changes(guests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Count newly labelled, newly churned and won-back guests per segment and month number, as of month end.

    A guest has at most two state transitions per month with a stay, so there is no need for a row per guest and
    month end.
    """
    month = F.col("month")
    stay_months = (
        completed_stays(bookings)
        .groupBy("customer_id", month_number(F.col("check_in_date")).alias("month"))
        .agg(F.max("check_in_date").alias("last_stay"))
        .withColumns(
            {
                "previous_stay": F.lag("last_stay").over(_guest_window("month")),
                "next_month": F.lead("month").over(_guest_window("month")),
            }
        )
        .join(guests, "customer_id")
    )
    churn_month = month_number(_churn_date("last_stay"))
    was_churned = F.coalesce(
        month_number(_churn_date("previous_stay")) < month, F.lit(False)
    )
    # With a threshold shorter than a month, a guest can return and churn again between two month ends.
    rechurns_same_month = was_churned & (churn_month == month)
    will_churn = F.coalesce(churn_month < F.col("next_month"), F.lit(True))

    def build_transition(kind: str, condition: Column, event_month: Column) -> Column:
        return F.when(
            condition, F.struct(F.lit(kind).alias("kind"), event_month.alias("month"))
        )

    transitions = F.array(
        build_transition("newly_labelled", F.col("previous_stay").isNull(), month),
        build_transition("won_back", was_churned & ~rechurns_same_month, month),
        build_transition(
            "newly_churned", will_churn & ~rechurns_same_month, churn_month
        ),
    )
    return (
        stay_months.select("job_category", F.inline(transitions))
        .where(F.col("kind").isNotNull())
        .groupBy("job_category", "month")
        .agg(
            *[
                F.count_if(F.col("kind") == n).alias(n)
                for n in ("newly_labelled", "newly_churned", "won_back")
            ]
        )
    )


def churn_backtest(
    spark: SparkSession,
    data_dir: str,
    until: date = REPORT_DATE,
    months: int = 12 * HISTORY_YEARS,
) -> DataFrame:
    """Backtest the churn rule at each month end through the month of ``until``, using point-in-time data.

    ``newly_churned`` and ``won_back`` count the guests whose state changed since the previous month end.
    """
    end_month = month_number(F.lit(until))
    bookings = BOOKINGS.read(spark, data_dir).where(
        F.col("check_in_date") <= F.last_day(F.lit(until))
    )
    changes = monthly_changes(read_guests(spark, data_dir), bookings).where(
        F.col("month") <= end_month
    )
    report_months = F.sequence(F.greatest("month", end_month - (months - 1)), end_month)

    def sum_for_report_month(name: str) -> Column:
        return F.sum(
            F.when(F.col("month") == F.col("reported"), F.col(name)).otherwise(0)
        ).alias(name)

    return (
        changes.withColumn("reported", F.explode(report_months))
        .groupBy(
            F.last_day(month_start(F.col("reported"))).alias("month_end"),
            "job_category",
        )
        .agg(
            F.sum("newly_labelled").alias("customer_count"),
            F.sum(F.col("newly_churned") - F.col("won_back")).alias("churned_count"),
            sum_for_report_month("newly_churned"),
            sum_for_report_month("won_back"),
        )
    )


def recency_rule_false_alarms(
    spark: SparkSession,
    data_dir: str,
    until: date = REPORT_DATE,
    flagged_on: date | None = None,
) -> DataFrame:
    """Compare a flat 365-day rule with the segment thresholds by false positives (flagged guests who returned).

    Guests are flagged as of ``flagged_on`` (default: one year before ``until``) and observed through ``until``.
    """
    days_since_stay = days_until(
        flagged_on or subtract_years(until, 1), "check_in_date"
    )
    outcomes = (
        completed_stays(BOOKINGS.read(spark, data_dir), until)
        .groupBy("customer_id")
        .agg(
            F.min(F.when(days_since_stay >= 0, days_since_stay)).alias("absence"),
            F.bool_or(days_since_stay < 0).alias("returned"),
        )
        .where(F.col("absence").isNotNull())
        .join(read_guests(spark, data_dir), "customer_id")
    )
    rules = {
        f"flat_{FLAT_CHURN_THRESHOLD_DAYS}": F.col("absence")
        > FLAT_CHURN_THRESHOLD_DAYS,
        "segment": F.col("absence") > F.col("churn_threshold"),
    }
    flagged = F.col("flagged")
    returned = F.col("returned")
    return (
        outcomes.withColumns(rules)
        .unpivot(["job_category", "returned"], list(rules), "rule_name", "flagged")
        .groupBy("rule_name", "job_category")
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if(flagged).alias("flagged_count"),
            F.count_if(flagged & returned).alias("false_alarms"),
            F.count_if(~flagged & ~returned).alias("missed_count"),
        )
        .withColumn("false_alarm_pct", percent("false_alarms", "flagged_count"))
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, until: date = REPORT_DATE
) -> DataFrame:
    """Compute quarterly retention by segment and cohort, where a guest's cohort is the quarter of their first stay."""
    stay_quarters = completed_stays(BOOKINGS.read(spark, data_dir), until).select(
        "customer_id", quarter_number(F.col("check_in_date")).alias("quarter")
    )
    active_counts = (
        stay_quarters.distinct()
        .withColumn("cohort", F.min("quarter").over(Window.partitionBy("customer_id")))
        .join(CUSTOMERS.read(spark, data_dir), "customer_id")
        .groupBy("job_category", "cohort", "quarter")
        .agg(F.count("*").alias("active_guests"))
    )
    return active_counts.select(
        "job_category",
        month_start(F.col("cohort") * 3).alias("cohort_start"),
        (F.col("quarter") - F.col("cohort")).alias("quarters_since"),
        "active_guests",
        F.max("active_guests")
        .over(Window.partitionBy("job_category", "cohort"))
        .alias("cohort_size"),
    ).withColumn("retention_pct", percent("active_guests", "cohort_size"))
