"""Explain churn predictions with per-feature contributions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.operators.logistic import LogisticModel
from guestkeep.plans.features.master import read_master
from guestkeep.plans.training.churn_model import load_or_fit, with_scores
from guestkeep.plans.training.preparation import with_features
from guestkeep.settings import REPORT_TIME


def top_feature_contributions(
    df: DataFrame, model: LogisticModel, count: int
) -> DataFrame:
    """Return each predicted churner's largest positive log-odds contributions, relative to the feature means.

    The model is linear, so a feature's contribution is exactly ``coefficient * (value - mean)``.
    """
    means = df.agg(
        *[F.zeroifnull(F.avg(name)) for name in model.coefficients]
    ).collect()[0]
    contribution_exprs = [
        f"named_struct('log_odds_added', {weight!r}D * ({name} - {mean!r}D), 'feature', '{name}', "
        f"'feature_value', double({name}), 'mean_value', {mean!r}D)"
        for (name, weight), mean in zip(model.coefficients.items(), means)
    ]
    top_contributions = F.slice(
        F.sort_array(F.array(*map(F.expr, contribution_exprs)), asc=False), 1, count
    )
    return (
        with_scores(df, model)
        .where("predicted = 1")
        .select("customer_id", "churn_probability", F.posexplode(top_contributions))
        .where("col.log_odds_added > 0")
        .selectExpr(
            "customer_id", "churn_probability", "pos + 1 AS reason_rank", "col.*"
        )
    )


def churn_reasons(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    count: int = 3,
) -> DataFrame:
    """Return up to ``count`` features that most increase each predicted churner's risk.

    If ``model_dir`` is None, a model is first fitted on all labelled guests.
    """
    model, encoders = load_or_fit(spark, data_dir, model_dir)
    return top_feature_contributions(
        with_features(read_master(spark, data_dir, as_of), encoders), model, count
    )
