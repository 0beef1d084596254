"""Weekly marketing target lists."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.dates import subtract_years
from guestkeep.plans.evaluation.ranking import TOP_PCT, select_top_risk
from guestkeep.plans.evaluation.scores import BY_MODEL, get_latest_scores
from guestkeep.plans.features.master import read_master
from guestkeep.plans.training.forecasting import (
    boosted_churn_forecast,
    forecast_active_guests,
    ranked_by_risk,
)
from guestkeep.settings import REPORT_TIME
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.tables import OUTSIDE_SCORES

OFFER_FOR_SEGMENT = {"business_traveler": "upgrade", "vacation_traveler": "discount"}


def suggested_offer() -> Column:
    offer_exprs = [
        F.when(F.col("job_category") == segment, offer)
        for segment, offer in OFFER_FOR_SEGMENT.items()
    ]
    return F.coalesce(*offer_exprs).alias("suggested_offer")


def _week_folder(as_of: datetime) -> str:
    return f"week_start={as_of.date() - timedelta(days=as_of.weekday())}"


def choose_targets(
    master_df: DataFrame, scores_df: DataFrame, top_pct: float = TOP_PCT
) -> DataFrame:
    """Select each model's highest-risk guests, with their profile columns and a suggested offer."""
    profile_cols = ["job_category", "value_tier", "monetary_total_spent"]
    scored_df = get_latest_scores(scores_df).join(
        master_df.select("customer_id", *profile_cols), "customer_id"
    )
    ranked_df = select_top_risk(scored_df, BY_MODEL, top_pct)
    return ranked_df.select(
        "model_name",
        "customer_id",
        "risk_rank",
        "score",
        *profile_cols,
        suggested_offer(),
    )


def weekly_target_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    top_pct: float = TOP_PCT,
) -> DataFrame:
    """Write the weekly target list: each model's highest-risk guests (top 20% by default) with a suggested offer.

    Output is saved under the week's Monday and partitioned by model and segment. A rerun overwrites only that week.
    """
    master_df = read_master(spark, data_dir, as_of, "customer_id", "job_category")
    targets_df = choose_targets(
        master_df, OUTSIDE_SCORES.read(spark, data_dir), top_pct
    )
    # Partition by copies of the columns, since values such as the empty string don't round-trip through a path.
    partition_cols = {"model": F.col("model_name"), "segment": F.col("job_category")}
    path = f"target_list/{_week_folder(as_of)}"
    return (
        Outputs(spark, output_dir)
        .save_parquet(
            path, targets_df.withColumns(partition_cols), list(partition_cols)
        )
        .drop(*partition_cols)
    )


def forecast_target_list(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    top_pct: float = TOP_PCT,
) -> DataFrame:
    """Write the active guests the boosted model ranks most likely to churn (top 20% by default), with their persona.

    These guests can still be retained. If ``model_dir`` is omitted, a model is first trained as of the same date a year
    earlier, because the 90-day return rate is seasonal.
    """
    if model_dir is None:
        model_dir = Outputs(spark).folder
        boosted_churn_forecast(
            spark, data_dir, model_dir, subtract_years(as_of.date(), 1)
        )
    output_cols = ["churn_probability", "persona", "job_category", "total_spent"]
    days_left = (F.col("churn_threshold") - F.col("days_since_last_booking")).alias(
        "days_left"
    )
    active_df = forecast_active_guests(spark, data_dir, model_dir, as_of.date())
    targets_df = ranked_by_risk(
        active_df.select("customer_id", *output_cols, days_left), top_pct
    ).where("in_top")
    targets_df = targets_df.select(
        "customer_id", "risk_rank", *output_cols, "days_left", suggested_offer()
    )
    return Outputs(spark, output_dir).save_parquet(
        f"forecast_target_list/{_week_folder(as_of)}", targets_df
    )
