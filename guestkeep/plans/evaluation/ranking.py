"""Ranking metrics for model scores: ROC and precision-recall curves, AUC and top-percentile precision.

Customers are aggregated by score first, and cumulative counts are range-partitioned by score, so a model's scores
are never collected in a single task, regardless of data volume or the number of ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestkeep.functions.literals import number_array
from guestkeep.functions.ratios import ratio_or_zero
from guestkeep.operators.ordering import OrderedGroups
from guestkeep.plans.evaluation.scores import (
    BY_MODEL,
    BY_MODEL_AND_SEGMENT,
    read_labelled_scores,
)
from guestkeep.settings import REPORT_TIME

TOP_PCT = 20
PRECISION_GOAL_PCT = 75

# These settings bound each class's CDF error at 0.0011, which keeps the approximate AUC within 0.0025 of the exact one.
_SKETCH_POINTS = 500
_SKETCH_ACCURACY = 10_000


def _class_counts(churned_col: str, active_col: str) -> list[Column]:
    return [
        F.count_if(F.col("is_churned") == 1).alias(churned_col),
        F.count_if(F.col("is_churned") == 0).alias(active_col),
    ]


def score_thresholds(
    labelled_scores: DataFrame, group_cols: Sequence[str]
) -> OrderedGroups:
    """Count churned and active customers per distinct score, in descending score order.

    The AUC, both curves and the threshold search can all reuse this single sort.
    """
    gains = labelled_scores.groupBy(*group_cols, F.col("score").alias("threshold")).agg(
        *_class_counts("tp_gain", "fp_gain")
    )
    return OrderedGroups.of(gains, group_cols, [F.desc("threshold")])


def _with_cumulative_counts(
    thresholds: OrderedGroups, **extra_totals: Column
) -> OrderedGroups:
    """Add ``tp`` and ``fp``, the cumulative class counts at or above each threshold, and their group totals."""
    return thresholds.with_running_totals(
        tp=F.col("tp_gain"), fp=F.col("fp_gain"), **extra_totals
    )


def _roc_auc() -> Column:
    """Aggregate the fraction of correctly ranked churned-active pairs. Decimals keep large pair counts exact."""
    decimal_type = "decimal(38, 0)"
    doubled_concordant = F.sum(
        F.col("fp_gain").cast(decimal_type) * (2 * F.col("tp") - F.col("tp_gain"))
    )
    doubled_pairs = F.sum("fp_gain").cast(decimal_type) * F.sum("tp_gain") * 2
    return F.try_divide(
        doubled_concordant.cast("double"), doubled_pairs.cast("double")
    ).alias("roc_auc")


def _with_end_point(points: DataFrame) -> DataFrame:
    """Add each group's endpoint with no predicted positives: ``place`` 0, a null threshold and zero counts."""
    is_real = F.col("is_real")
    is_real_flags = F.when(F.col("place") == 1, F.lit([False, True])).otherwise(
        F.lit([True])
    )
    count_exprs = {
        name: F.when(is_real, F.col(name)).otherwise(0)
        for name in ("place", "tp", "fp")
    }
    exploded = points.withColumn("is_real", F.explode(is_real_flags))
    return exploded.withColumns(
        {"threshold": F.when(is_real, F.col("threshold")), **count_exprs}
    )


def area_under_roc(thresholds: OrderedGroups) -> DataFrame:
    """Compute class counts and exact ROC AUC per group. Ties count as half; the AUC is null if a class is absent."""
    class_counts = [
        F.sum("tp_gain").alias("churned_count"),
        F.sum("fp_gain").alias("active_count"),
    ]
    return (
        _with_cumulative_counts(thresholds)
        .rows.groupBy(*thresholds.groups)
        .agg(*class_counts, _roc_auc())
    )


def sketched_area_under_roc(
    labelled_scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Approximate :func:`area_under_roc` from evenly spaced score quantiles per class, in one pass with no full sort.

    Unlike equal-width bins, quantiles adapt to clustered or tied scores.
    """
    probabilities = number_array(
        (i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)
    )
    class_quantiles = labelled_scores.groupBy(*group_cols, "is_churned").agg(
        F.count("*").alias("size"),
        F.percentile_approx("score", probabilities, _SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )
    label_by_col = {"churned_count": 1, "active_count": 0}
    gains = (
        class_quantiles.withColumn("threshold", F.explode("quantiles"))
        .groupBy(*group_cols, "threshold")
        .agg(
            *_class_counts("tp_gain", "fp_gain"),
            *[
                F.max(F.when(F.col("is_churned") == label, F.col("size"))).alias(name)
                for name, label in label_by_col.items()
            ],
        )
    )
    threshold_window = Window.partitionBy(*group_cols).orderBy(F.desc("threshold"))
    cumulative = gains.withColumn("tp", F.sum("tp_gain").over(threshold_window))
    return cumulative.groupBy(*group_cols).agg(
        *[F.zeroifnull(F.max(name)).alias(name) for name in label_by_col], _roc_auc()
    )


def roc_points(thresholds: OrderedGroups, drop_intermediate: bool = True) -> DataFrame:
    """Compute each group's ROC curve from the origin, optionally dropping points between two identical steps."""
    if drop_intermediate:
        cumulative = _with_cumulative_counts(thresholds.with_next("tp_gain", "fp_gain"))
        is_first = (F.col("tp") == F.col("tp_gain")) & (F.col("fp") == F.col("fp_gain"))
        matches_next = [
            F.col(gain).eqNullSafe(F.col(f"next_{gain}"))
            for gain in ("tp_gain", "fp_gain")
        ]
        points = cumulative.where(
            is_first | ~(matches_next[0] & matches_next[1])
        ).with_running_totals(place=F.lit(1))
    else:
        points = _with_cumulative_counts(thresholds, place=F.lit(1))
    return _with_end_point(points.rows).select(
        *thresholds.groups,
        F.col("place").alias("point_no"),
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "tp_total").alias("tpr"),
        F.try_divide("fp", "fp_total").alias("fpr"),
    )


def precision_recall_points(thresholds: OrderedGroups) -> DataFrame:
    """Compute each group's precision and recall by ascending threshold, ending at precision 1 and recall 0."""
    points = _with_cumulative_counts(thresholds, place=F.lit(1)).rows
    return _with_end_point(points).select(
        *thresholds.groups,
        (F.col("place_total") - F.col("place")).alias("point_no"),
        "threshold",
        F.coalesce(F.try_divide("tp", F.col("tp") + F.col("fp")), F.lit(1.0)).alias(
            "precision_score"
        ),
        ratio_or_zero(F.col("tp"), F.col("tp_total")).alias("recall_score"),
    )


def lowest_threshold_for_precision(
    thresholds: OrderedGroups, goal_pct: float
) -> DataFrame:
    """Find each group's lowest inclusive threshold with precision above ``goal_pct`` percent; null if there is none."""
    predicted_positives = F.col("tp") + F.col("fp")
    exceeds_goal = F.col("tp") * 100 > predicted_positives * goal_pct
    # Both counts increase as the threshold decreases, so their maxima occur at the lowest qualifying threshold.
    selected_count, tp_count = (
        F.zeroifnull(F.max(F.when(exceeds_goal, count)))
        for count in (predicted_positives, F.col("tp"))
    )
    cumulative = _with_cumulative_counts(thresholds).rows
    return cumulative.groupBy(*thresholds.groups).agg(
        F.min(F.when(exceeds_goal, F.col("threshold"))).alias("threshold"),
        selected_count.alias("selected_count"),
        ratio_or_zero(tp_count, selected_count).alias("precision_score"),
        ratio_or_zero(tp_count, F.max("tp_total")).alias("recall_score"),
    )


def select_top_risk(
    scores: DataFrame, group_cols: Sequence[str], top_pct: float, **extra_totals: Column
) -> DataFrame:
    """Select each group's top ``top_pct`` percent, rounded up, with ``risk_rank`` by descending score, ascending id."""
    ordered = OrderedGroups.of(scores, group_cols, [F.desc("score"), "customer_id"])
    ranked = ordered.with_running_totals(risk_rank=F.lit(1), **extra_totals).rows
    return ranked.where(
        (F.col("risk_rank") - 1) * 100 < F.col("risk_rank_total") * top_pct
    )


def top_precision(
    labelled_scores: DataFrame, group_cols: Sequence[str], top_pct: float = TOP_PCT
) -> DataFrame:
    """Compute precision, recall and lift per group for the customers returned by :func:`select_top_risk`."""
    projected = labelled_scores.select(
        *group_cols, "customer_id", "score", "is_churned"
    )
    top_metrics = (
        select_top_risk(projected, group_cols, top_pct, churned=F.col("is_churned"))
        .groupBy(*group_cols)
        .agg(
            F.max("risk_rank_total").alias("customer_count"),
            F.count("*").alias("top_count"),
            F.sum("is_churned").alias("top_churned"),
            F.min("score").alias("lowest_score"),
            F.avg("is_churned").alias("precision_score"),
            F.max("churned_total").alias("churned_total"),
        )
    )
    ratios = {
        "recall_score": ratio_or_zero(F.col("top_churned"), F.col("churned_total")),
        "lift": ratio_or_zero(
            F.col("precision_score"), F.col("churned_total") / F.col("customer_count")
        ),
    }
    return top_metrics.withColumns(ratios).drop("churned_total")


def roc_auc(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute each model's exact area under the ROC curve.

    This is the probability that a random churner scores above a random active guest, with ties counting as half.
    """
    return area_under_roc(
        score_thresholds(read_labelled_scores(spark, data_dir, as_of), BY_MODEL)
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute a low-cost ROC AUC estimate per model and segment for routine monitoring."""
    return sketched_area_under_roc(
        read_labelled_scores(spark, data_dir, as_of), BY_MODEL_AND_SEGMENT
    )


def roc_curve(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    drop_intermediate: bool = True,
) -> DataFrame:
    """Return each model's ROC curve as a table of thresholds with false and true positive rates."""
    return roc_points(
        score_thresholds(read_labelled_scores(spark, data_dir, as_of), BY_MODEL),
        drop_intermediate,
    )


def precision_recall_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each model's precision-recall curve as a table of thresholds."""
    return precision_recall_points(
        score_thresholds(read_labelled_scores(spark, data_dir, as_of), BY_MODEL)
    )


def precision_at_top(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    top_pct: float = TOP_PCT,
) -> DataFrame:
    """Measure each model's precision among its highest-risk guests (the top 20% by default).

    These are the guests whom marketing would contact. ``lift`` compares their churn rate with that of all guests.
    """
    return top_precision(
        read_labelled_scores(spark, data_dir, as_of), BY_MODEL, top_pct
    )


def threshold_for_precision(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    goal_pct: float = PRECISION_GOAL_PCT,
) -> DataFrame:
    """Find the score threshold per model and segment that maximises recall with precision above the goal."""
    thresholds = score_thresholds(
        read_labelled_scores(spark, data_dir, as_of), BY_MODEL_AND_SEGMENT
    )
    return lowest_threshold_for_precision(thresholds, goal_pct)
