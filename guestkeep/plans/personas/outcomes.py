"""Churn rates and model performance by persona."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.operators.prototypes import Clustering
from guestkeep.plans.evaluation.classification import (
    classification_metrics,
    with_macro_f1,
)
from guestkeep.plans.evaluation.scores import BY_MODEL, read_labelled_scores
from guestkeep.plans.features.labels import (
    churn_count_aggregates,
    read_guests,
    read_labels,
    with_churn_pct,
)
from guestkeep.plans.personas.grouping import (
    PERSONA_COUNT,
    PERSONAS_FILE,
    fit_personas,
    build_persona_features,
    predict_personas,
)
from guestkeep.settings import REPORT_TIME, SEED
from guestkeep.sources.tables import BOOKINGS


def read_personas(
    spark: SparkSession, data_dir: str, personas_dir: str | None
) -> DataFrame:
    """Assign each guest a persona using the model in ``personas_dir``, or a newly fitted model if none is given."""
    features = build_persona_features(
        read_guests(spark, data_dir), BOOKINGS.read(spark, data_dir)
    )
    if personas_dir:
        return predict_personas(
            features, Clustering.load(spark, f"{personas_dir}/{PERSONAS_FILE}")
        )
    return predict_personas(
        features, fit_personas(features, [PERSONA_COUNT], SEED)[PERSONA_COUNT]
    )


def churn_by_persona(
    spark: SparkSession,
    data_dir: str,
    personas_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Report churn by persona and segment to show whether behaviour explains more than the segment alone."""
    labels = read_labels(spark, data_dir, as_of).join(
        read_personas(spark, data_dir, personas_dir), "customer_id"
    )
    churn_stats = labels.groupBy("persona", "job_category").agg(
        *churn_count_aggregates(),
        F.avg("days_since_last_booking").alias("avg_days_since_last_booking"),
    )
    return with_churn_pct(churn_stats)


def persona_metrics(
    spark: SparkSession,
    data_dir: str,
    personas_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Compute each model's precision, recall and F1 per persona, and its macro F1 across personas."""
    scores = read_labelled_scores(spark, data_dir, as_of).join(
        read_personas(spark, data_dir, personas_dir), "customer_id"
    )
    return with_macro_f1(
        classification_metrics(scores, [*BY_MODEL, "persona"]), BY_MODEL, "persona"
    )
