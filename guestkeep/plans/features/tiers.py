"""Guest value tiers based on quartiles of total spend."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.dates import subtract_years
from guestkeep.functions.money import from_cents, to_cents
from guestkeep.operators.quantiles import exact_quantiles
from guestkeep.plans.features.labels import completed_stays, read_guests
from guestkeep.settings import REPORT_DATE
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import BOOKINGS

TIERS = ("Low", "Medium", "High", "VIP")
TIER_QUANTILES = (0.25, 0.5, 0.75)


def value_by_tier(
    column: str, edges: Sequence[float | None], values: Sequence = TIERS
) -> Column:
    """Bin ``column`` by inclusive upper ``edges`` and return the bin's value, or the last value above all edges.

    Equal inputs always share a tier, and duplicate edges leave a tier empty.
    """
    tier_expr = F.lit(values[-1])
    for edge, value in reversed(list(zip(edges, values))):
        tier_expr = F.when(F.col(column) <= F.lit(edge), F.lit(value)).otherwise(
            tier_expr
        )
    return tier_expr


def exact_tiers(df: DataFrame, *spend_columns: str) -> dict[str, Column]:
    """Return a tier expression for each spend column, using its exact quartiles. ``df`` should be materialized."""
    edges = exact_quantiles(df, spend_columns, TIER_QUANTILES)
    return {column: value_by_tier(column, edges[column]) for column in spend_columns}


def approx_value_tiers(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Assign value tiers from single-pass approximate quartiles, with relative rank error at most ``1 / accuracy``."""
    total_spent = from_cents(F.sum(to_cents("amount_spent"))).alias(
        "monetary_total_spent"
    )
    totals = (
        completed_stays(BOOKINGS.read(spark, data_dir))
        .groupBy("customer_id")
        .agg(total_spent)
    )
    totals = materialize(
        totals.join(read_guests(spark, data_dir), "customer_id", "left_semi")
    )
    quartiles = totals.agg(
        F.percentile_approx("monetary_total_spent", list(TIER_QUANTILES), accuracy)
    )
    edges = quartiles.collect()[0][0] or []
    return totals.select(
        "*",
        value_by_tier("monetary_total_spent", edges).alias("value_tier"),
        value_by_tier("monetary_total_spent", edges, [*edges, None])
        .cast("double")
        .alias("upper_edge"),
    )


def value_tier_migration(
    spark: SparkSession,
    data_dir: str,
    until: date = REPORT_DATE,
    since: date | None = None,
) -> DataFrame:
    """Count guests by value tier transition between two dates (a year apart by default).

    Quartiles are computed separately from the stays up to each date. Guests with no stay by the first date have a
    ``from_tier`` of 'New'.
    """
    cents = to_cents("amount_spent")
    in_baseline = F.col("check_in_date") <= (since or subtract_years(until, 1))
    totals = (
        completed_stays(BOOKINGS.read(spark, data_dir), until)
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(in_baseline, cents)).alias("earlier"),
            F.sum(cents).alias("later"),
        )
    )
    totals = materialize(
        totals.join(read_guests(spark, data_dir), "customer_id", "left_semi").drop(
            "customer_id"
        )
    )
    tiers = exact_tiers(totals, "earlier", "later")
    return totals.groupBy(
        F.when(F.col("earlier").isNull(), "New")
        .otherwise(tiers["earlier"])
        .alias("from_tier"),
        tiers["later"].alias("to_tier"),
    ).agg(
        F.count("*").alias("customer_count"),
        from_cents(F.sum(F.col("later") - F.zeroifnull("earlier"))).alias(
            "added_spent"
        ),
    )
