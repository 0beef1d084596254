"""Join external model scores to churn labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.operators.versions import get_latest_records
from guestkeep.plans.features.labels import read_labels
from guestkeep.sources.tables import OUTSIDE_SCORES

BY_MODEL = ("model_name",)
BY_MODEL_AND_SEGMENT = ("model_name", "job_category")


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid score (0 to 1) per customer and model, breaking timestamp ties by highest score."""
    valid_scores = scores.where(
        F.col("customer_id").isNotNull() & F.col("score").between(0, 1)
    )
    return get_latest_records(
        valid_scores, ["customer_id", "model_name"], ["scored_at", "score"]
    ).drop("scored_at")


def read_labelled_scores(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    labels = read_labels(spark, data_dir, as_of).select(
        "customer_id", "job_category", "is_churned"
    )
    return get_latest_scores(OUTSIDE_SCORES.read(spark, data_dir)).join(
        labels, "customer_id"
    )
