"""Probability calibration of churn scores, and cumulative gains for sizing campaigns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestkeep.functions.ratios import ratio_or_zero
from guestkeep.plans.evaluation.ranking import select_top_risk
from guestkeep.plans.evaluation.scores import BY_MODEL, read_labelled_scores
from guestkeep.plans.features.labels import churn_count_aggregates
from guestkeep.settings import REPORT_TIME


def reliability_table(
    scores_df: DataFrame, group_cols: Sequence[str], bands: int
) -> DataFrame:
    """Compare predicted and observed churn rates in equal-width score bands.

    Each row also includes its group's Brier score and expected calibration error.
    """
    band = (
        F.least(F.floor(F.col("score") * bands), F.lit(bands - 1))
        .cast("int")
        .alias("score_band")
    )
    band_stats_df = scores_df.groupBy(*group_cols, band).agg(
        F.count("*").alias("customer_count"),
        F.avg("score").alias("mean_score"),
        F.avg("is_churned").alias("churn_rate"),
        F.sum(F.pow(F.col("score") - F.col("is_churned"), 2)).alias("squared_error"),
    )
    group_window = Window.partitionBy(*group_cols)
    group_size = F.sum("customer_count").over(group_window)
    abs_error = F.abs(F.col("mean_score") - F.col("churn_rate"))
    group_metrics = {
        "brier_score": F.sum("squared_error").over(group_window) / group_size,
        "calibration_error": F.sum(abs_error * F.col("customer_count")).over(
            group_window
        )
        / group_size,
    }
    return band_stats_df.withColumns(group_metrics).drop("squared_error")


def gains_table(
    scores_df: DataFrame, group_cols: Sequence[str], slices: int
) -> DataFrame:
    """Count churners in equal-sized slices of each group by descending risk, with cumulative recall and lift."""
    ranked_df = select_top_risk(
        scores_df.select(*group_cols, "customer_id", "score", "is_churned"),
        group_cols,
        top_pct=100,
    )
    slice_no = F.expr(f"int((risk_rank - 1) * {slices} div risk_rank_total) + 1").alias(
        "slice_no"
    )
    group_window = Window.partitionBy(*group_cols)
    recall, targeted_fraction = (
        ratio_or_zero(
            F.sum(name).over(group_window.orderBy("slice_no")),
            F.sum(name).over(group_window),
        )
        for name in ("churned_count", "customer_count")
    )
    slice_stats_df = ranked_df.groupBy(*group_cols, slice_no).agg(
        *churn_count_aggregates(), F.min("score").alias("lowest_score")
    )
    return slice_stats_df.withColumns(
        {"cumulative_recall": recall, "cumulative_lift": recall / targeted_fraction}
    )


def score_calibration(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME, bands: int = 10
) -> DataFrame:
    """Compare each model's scores with the observed churn rate in each score band."""
    return reliability_table(
        read_labelled_scores(spark, data_dir, as_of), BY_MODEL, bands
    )


def cumulative_gains(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME, slices: int = 10
) -> DataFrame:
    """Compute the share of churners captured in each model's top 10%, 20% and so on, to help size a campaign."""
    return gains_table(read_labelled_scores(spark, data_dir, as_of), BY_MODEL, slices)
