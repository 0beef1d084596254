"""Binary classification metrics, all derived from a single aggregation. A zero denominator yields 0."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestkeep.functions.ratios import ratio_or_zero
from guestkeep.plans.evaluation.scores import (
    BY_MODEL,
    BY_MODEL_AND_SEGMENT,
    read_labelled_scores,
)
from guestkeep.plans.features.labels import churn_count_aggregates
from guestkeep.settings import REPORT_TIME

# A score strictly above this predicts churn.
DECISION_THRESHOLD = 0.5

# The (actual, predicted) class for each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def predicted_class(score_col: str, threshold: float = DECISION_THRESHOLD) -> Column:
    return (F.col(score_col) > threshold).cast("int")


def _precision_recall_f1(tp_col: str, fp_col: str, fn_col: str) -> list[Column]:
    tp = F.col(tp_col)
    predicted_pos = F.col(tp_col) + F.col(fp_col)
    actual_pos = F.col(tp_col) + F.col(fn_col)
    return [
        ratio_or_zero(tp, predicted_pos),
        ratio_or_zero(tp, actual_pos),
        ratio_or_zero(2 * tp, predicted_pos + actual_pos),
    ]


def classification_metrics(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute each group's class counts, confusion matrix, and precision, recall and F1 for the churned class."""
    prediction = predicted_class("score", threshold)
    cells = [
        F.count_if((F.col("is_churned") == actual) & (prediction == predicted)).alias(
            name
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    counts_df = scores_df.groupBy(*group_cols).agg(*churn_count_aggregates(), *cells)
    return counts_df.withColumns(
        dict(zip(METRIC_COLUMNS, _precision_recall_f1("tp", "fp", "fn")))
    )


def confusion_matrix_rows(
    metrics_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Unpivot :func:`classification_metrics` output into four rows per group, including zero-count cells."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(name).alias("customer_count"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return metrics_df.select(*group_cols, F.inline(F.array(*cells)))


def classification_report_rows(
    metrics_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build a classification report from :func:`classification_metrics` output.

    Each group has five rows: one per class, accuracy, and the macro and support-weighted averages.
    """
    total = F.col("customer_count")
    churned_count = F.col("churned_count")
    active_count = total - churned_count
    active_metrics = _precision_recall_f1("tn", "fn", "fp")
    churned_metrics = _precision_recall_f1("tp", "fp", "fn")
    report = {
        "active": (active_metrics, active_count),
        "churned": (churned_metrics, churned_count),
        "accuracy": (
            [(F.col("tp") + F.col("tn")) / total] * len(METRIC_COLUMNS),
            total,
        ),
        "macro_avg": (
            [(a + c) / 2 for a, c in zip(active_metrics, churned_metrics)],
            total,
        ),
        "weighted_avg": (
            [
                (a * active_count + c * churned_count) / total
                for a, c in zip(active_metrics, churned_metrics)
            ],
            total,
        ),
    }
    rows = [
        F.struct(
            F.lit(row_name).alias("report_row"),
            *[metric.alias(name) for name, metric in zip(METRIC_COLUMNS, metrics)],
            support.alias("support"),
        )
        for row_name, (metrics, support) in report.items()
    ]
    return metrics_df.select(*group_cols, F.inline(F.array(*rows)))


def with_macro_f1(
    metrics_df: DataFrame, group_cols: Sequence[str], segment_col: str
) -> DataFrame:
    """Return per-segment metrics with each group's macro F1, the unweighted mean across its segments.

    Expects :func:`classification_metrics` output grouped by ``group_cols`` and a low-cardinality ``segment_col``.
    """
    macro_f1 = F.avg("f1_score").over(Window.partitionBy(*group_cols)).alias("macro_f1")
    return metrics_df.select(
        *group_cols,
        segment_col,
        "customer_count",
        "churned_count",
        *METRIC_COLUMNS,
        macro_f1,
    )


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute the 2x2 confusion matrix of each model's churn predictions.

    Like all evaluation jobs, this uses a model's latest valid score for each labelled guest, and a score above the
    threshold predicts churn.
    """
    return confusion_matrix_rows(
        classification_metrics(
            read_labelled_scores(spark, data_dir, as_of), BY_MODEL, threshold
        ),
        BY_MODEL,
    )


def binary_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute each model's precision, recall and F1 for the churned class."""
    return classification_metrics(
        read_labelled_scores(spark, data_dir, as_of), BY_MODEL, threshold
    ).select(*BY_MODEL, "customer_count", *METRIC_COLUMNS)


def classification_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with accuracy and macro and weighted averages."""
    return classification_report_rows(
        classification_metrics(
            read_labelled_scores(spark, data_dir, as_of), BY_MODEL, threshold
        ),
        BY_MODEL,
    )


def segment_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute each model's precision, recall and F1 per segment, and its macro F1 across segments."""
    metrics_df = classification_metrics(
        read_labelled_scores(spark, data_dir, as_of), BY_MODEL_AND_SEGMENT, threshold
    )
    return with_macro_f1(metrics_df, BY_MODEL, "job_category")
