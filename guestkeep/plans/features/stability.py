"""Feature drift monitoring using the population stability index (PSI)."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestkeep.functions.dates import subtract_years
from guestkeep.operators.quantiles import exact_quantiles
from guestkeep.plans.features.labels import history_until, read_guests
from guestkeep.plans.features.master import build_master_without_tier
from guestkeep.plans.features.rfm import HEADLINE_FEATURES
from guestkeep.plans.features.tiers import value_by_tier
from guestkeep.settings import REPORT_DATE
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import BOOKINGS

MONITORED_FEATURES = (*HEADLINE_FEATURES, "avg_nights_per_stay", "cancellation_rate")
BIN_QUANTILES = (0.2, 0.4, 0.6, 0.8)
# Lower bound on a bin's share. Without it, a bin that is empty in one dataset would make the PSI infinite.
EMPTY_BIN_SHARE = 1e-4


def stability_index(
    baseline_df: DataFrame, current_df: DataFrame, features: tuple[str, ...]
) -> DataFrame:
    """Compute each feature's means and PSI, binning by the quintiles of ``baseline_df``."""
    bin_edges = exact_quantiles(baseline_df, features, BIN_QUANTILES)
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            value_by_tier(name, bin_edges[name], range(len(BIN_QUANTILES) + 1)).alias(
                "band"
            ),
            F.col(name).cast("double").alias("value"),
        )
        for name in features
    ]
    periods = {"earlier": baseline_df, "later": current_df}
    long_dfs = [
        df.select(F.inline(F.array(*feature_structs))).withColumnRenamed("value", p)
        for p, df in periods.items()
    ]
    bin_stats = (
        long_dfs[0]
        .unionByName(long_dfs[1], allowMissingColumns=True)
        .groupBy("feature", "band")
        .agg(
            *[F.count(p).alias(f"{p}_count") for p in periods],
            *[F.sum(p).alias(f"{p}_sum") for p in periods],
        )
    )

    def bin_share(period: str) -> Column:
        total_count = F.sum(f"{period}_count").over(Window.partitionBy("feature"))
        return F.greatest(
            F.try_divide(f"{period}_count", total_count), F.lit(EMPTY_BIN_SHARE)
        )

    psi_term = (bin_share("later") - bin_share("earlier")) * F.log(
        bin_share("later") / bin_share("earlier")
    )
    means = [
        F.try_divide(F.sum(f"{p}_sum"), F.sum(f"{p}_count")).alias(f"{p}_mean")
        for p in periods
    ]
    return (
        bin_stats.withColumn("shift", psi_term)
        .groupBy("feature")
        .agg(*means, F.sum("shift").alias("stability_index"))
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    until: date = REPORT_DATE,
    since: date | None = None,
    features: tuple[str, ...] = MONITORED_FEATURES,
    max_index: float = 0.2,
) -> DataFrame:
    """Measure guest feature drift between two dates (a year apart by default) to flag when a model needs retraining."""
    guests = read_guests(spark, data_dir)
    bookings = BOOKINGS.read(spark, data_dir)
    baseline_df, current_df = (
        build_master_without_tier(
            guests, history_until(bookings, day), datetime.combine(day, time.min)
        ).select(*features)
        for day in (since or subtract_years(until, 1), until)
    )
    psi_df = stability_index(materialize(baseline_df), current_df, features)
    return psi_df.withColumn("has_drifted", F.col("stability_index") > max_index)
