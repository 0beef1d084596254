"""Hyperparameter tuning for the churn model."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.operators.bayes_search import propose_trials, latin_hypercube
from guestkeep.operators.encoding import CategoryCodes
from guestkeep.operators.logistic import LogisticModel, balanced_weights, fit_logistic
from guestkeep.operators.splits import TEST, TRAIN, VAL, class_sizes
from guestkeep.plans.evaluation.classification import (
    METRIC_COLUMNS,
    classification_metrics,
)
from guestkeep.plans.evaluation.ranking import area_under_roc, score_thresholds
from guestkeep.plans.training.churn_model import BY_SPLIT, save_model
from guestkeep.plans.training.preparation import (
    ENCODERS_FILE,
    FEATURES,
    LABEL,
    preprocess_splits,
)
from guestkeep.session import run_concurrently, create_small_df
from guestkeep.settings import REPORT_TIME, SEED
from guestkeep.sources.outputs import Outputs

# Each hyperparameter defaults to 1 and is searched on a log scale over [1 / factor, factor].
SEARCH_RANGE_FACTORS = {"penalty": 1000.0, "churned_weight_factor": 4.0}

TEST_METRICS = (*METRIC_COLUMNS, "roc_auc")
TUNING_REPORT = (
    "trial_no int, penalty double, churned_weight_factor double, val_log_loss double, is_best boolean, "
    "test_precision_score double, test_recall_score double, test_f1_score double, test_roc_auc double"
)


class Trial(NamedTuple):
    settings: list[float]
    model: LogisticModel
    val_log_loss: float


def search_hyperparameters(
    prepared_df: DataFrame, waves: int, trials_per_wave: int, seed: int
) -> list[Trial]:
    """Fit trials on the training split and evaluate them on validation, starting with the default hyperparameters.

    Trials in a wave run concurrently, warm-started from the best model so far. Their losses guide the next wave.
    """
    train_df, val_df = (
        prepared_df.where(F.col("split") == split) for split in (TRAIN, VAL)
    )
    class_counts = class_sizes(train_df, LABEL)

    def run_trial(point: np.ndarray, initial_model: LogisticModel | None) -> Trial:
        penalty, factor = params = (
            np.array(list(SEARCH_RANGE_FACTORS.values())) ** (2 * point - 1)
        ).tolist()
        model = fit_logistic(
            train_df,
            FEATURES,
            LABEL,
            balanced_weights(class_counts, factor),
            penalty,
            initial_model,
        )
        loss = val_df.agg(F.avg(model.log_loss(LABEL))).collect()[0][0]
        if loss is None:
            raise ValueError("Tuning needs a validation set")
        return Trial(params, model, loss)

    rng = np.random.default_rng(seed)
    points = np.full((1, len(SEARCH_RANGE_FACTORS)), 0.5)
    trials = [run_trial(points[0], None)]
    for wave in range(waves):
        losses = np.array([trial.val_log_loss for trial in trials])
        if wave == 0:
            proposals = latin_hypercube(trials_per_wave, len(SEARCH_RANGE_FACTORS), rng)
        else:
            proposals = propose_trials(points, losses, trials_per_wave, rng)
        best_model = trials[int(losses.argmin())].model
        trials += run_concurrently(
            prepared_df.sparkSession,
            *[partial(run_trial, p, best_model) for p in proposals],
        )
        points = np.vstack([points, proposals])
    return trials


def tune_churn_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    waves: int = 3,
    trials_per_wave: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Tune the penalty and churn class weight by Bayesian optimisation of validation loss, and save the best model.

    Returns one row per trial; trial 0 uses the default hyperparameters. Only the best trial is scored on the test set.
    """
    outputs = Outputs(spark, model_dir)
    prepared_df = preprocess_splits(spark, data_dir, outputs.folder, as_of, seed=seed)
    trials = search_hyperparameters(prepared_df, waves, trials_per_wave, seed)
    best_idx = min(range(len(trials)), key=lambda idx: trials[idx].val_log_loss)
    save_model(
        outputs,
        trials[best_idx].model,
        CategoryCodes.load(spark, outputs.path(ENCODERS_FILE)),
    )

    scored = prepared_df.where(F.col("split") == TEST).withColumn(
        "score", trials[best_idx].model.probability()
    )
    metrics = classification_metrics(scored, BY_SPLIT).join(
        area_under_roc(score_thresholds(scored, BY_SPLIT)), "split"
    )
    test_metrics = {best_idx: row for row in metrics.select(*TEST_METRICS).collect()}
    report_rows = [
        (
            idx,
            *trial.settings,
            trial.val_log_loss,
            idx == best_idx,
            *test_metrics.get(idx, [None] * len(TEST_METRICS)),
        )
        for idx, trial in enumerate(trials)
    ]
    return outputs.save_csv(
        "reports/tuning_trials", create_small_df(spark, report_rows, TUNING_REPORT)
    )
