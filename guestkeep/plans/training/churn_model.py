"""Training, evaluation, persistence and weekly scoring for the logistic regression churn model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.operators.encoding import CategoryCodes
from guestkeep.operators.logistic import LogisticModel, balanced_weights, fit_logistic
from guestkeep.operators.oversampling import DEFAULT_OVERSAMPLING, Oversampling
from guestkeep.operators.splits import (
    DEFAULT_RATIOS,
    TEST,
    TRAIN,
    VAL,
    SplitRatios,
    class_sizes,
)
from guestkeep.plans.evaluation.classification import (
    confusion_matrix_rows,
    predicted_class,
    classification_report_rows,
    classification_metrics,
)
from guestkeep.plans.evaluation.ranking import (
    area_under_roc,
    precision_recall_points,
    roc_points,
    score_thresholds,
)
from guestkeep.plans.features.labels import read_guests
from guestkeep.plans.features.master import build_master, master_dataset, read_master
from guestkeep.plans.lifecycle.upsert import with_corrections
from guestkeep.plans.stages import run_stages
from guestkeep.plans.training.preparation import (
    ENCODERS_FILE,
    FEATURES,
    LABEL,
    fit_and_encode_features,
    prepare_saved_splits,
    preprocess_splits,
    read_prepared,
    with_features,
)
from guestkeep.plans.training.splitting import split_saved_master
from guestkeep.session import run_concurrently, create_small_df
from guestkeep.settings import REFRESH_TIME, REPORT_TIME, SEED
from guestkeep.sources import files
from guestkeep.sources.csv_files import read_csv
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.tables import BOOKING_FEED, BOOKINGS

MODEL_FOLDER = "churn_model"
_COEFFICIENTS_FILE = "coefficients.json"
METRICS_REPORT = (
    "split string, customer_count bigint, churned_count bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "precision_score double, recall_score double, f1_score double, roc_auc double"
)
BY_SPLIT = ("split",)
PREDICTION_COLUMNS = ("churn_probability", "predicted")


def with_scores(df: DataFrame, model: LogisticModel) -> DataFrame:
    scored = df.withColumn("churn_probability", model.probability())
    return scored.withColumn("predicted", predicted_class("churn_probability"))


def save_model(outputs: Outputs, model: LogisticModel, encoders: CategoryCodes) -> None:
    """Save a model and its category encoders as a single output so they cannot get out of sync."""

    def write(path: str) -> None:
        encoders.save(outputs.spark, f"{path}/{ENCODERS_FILE}")
        model.save(outputs.spark, f"{path}/{_COEFFICIENTS_FILE}")

    outputs.save(MODEL_FOLDER, write)


def load_model(
    spark: SparkSession, model_dir: str
) -> tuple[LogisticModel, CategoryCodes]:
    path = f"{model_dir}/{MODEL_FOLDER}"
    files.require_path(spark, path, "saved churn model")
    model = LogisticModel.load(spark, f"{path}/{_COEFFICIENTS_FILE}")
    return model, CategoryCodes.load(spark, f"{path}/{ENCODERS_FILE}")


def save_evaluation(outputs: Outputs, scored: DataFrame, splits: Sequence[str]) -> None:
    """Save metrics, the classification report, the confusion matrix, and ROC and PR curves for the given splits."""
    predictions = scored.where(F.col("split").isin(*splits)).withColumnRenamed(
        "churn_probability", "score"
    )
    metrics = classification_metrics(predictions, BY_SPLIT)
    thresholds = score_thresholds(predictions, BY_SPLIT)
    split_names = create_small_df(
        outputs.spark, [(split,) for split in splits], "split string"
    )
    roc_auc = area_under_roc(thresholds).select("split", "roc_auc")
    run_concurrently(
        outputs.spark,
        lambda: outputs.save_reports(roc_curve=roc_points(thresholds)),
        lambda: outputs.save_reports(
            model_metrics=split_names.join(metrics, "split", "left")
            .fillna(0)
            .join(roc_auc, "split", "left"),
            confusion_matrix=confusion_matrix_rows(metrics, BY_SPLIT),
            classification_report=classification_report_rows(metrics, BY_SPLIT),
            precision_recall_curve=precision_recall_points(thresholds),
        ),
    )


def train_on_prepared(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    features: tuple[str, ...] = FEATURES,
    evaluate_on: tuple[str, ...] = (VAL,),
) -> DataFrame:
    """Fit the class-weighted model on the prepared data in ``input_dir``; save the model, scores and evaluation."""
    outputs = Outputs(spark, model_dir or input_dir)
    prepared = read_prepared(spark, input_dir)
    train_df = prepared.where(F.col("split") == TRAIN)
    model = fit_logistic(
        train_df, features, LABEL, balanced_weights(class_sizes(train_df, LABEL))
    )
    save_model(
        outputs, model, CategoryCodes.load(spark, f"{input_dir}/{ENCODERS_FILE}")
    )
    scored = with_scores(
        prepared.where("NOT is_synthetic"), load_model(spark, outputs.folder)[0]
    )
    scored = outputs.save_parquet(
        "scored", scored.select("customer_id", LABEL, "split", *PREDICTION_COLUMNS)
    )
    save_evaluation(outputs, scored, evaluate_on)
    return scored


def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    seed: int = SEED,
) -> DataFrame:
    """Prepare the data, train the churn model, evaluate it on the validation set, save it, and return its scores.

    The model is a class-weighted logistic regression fitted on the training set, including synthetic rows.
    Every real guest is scored, and a probability above 0.5 predicts churn.
    """
    run_dir = Outputs(spark, model_dir).folder
    preprocess_splits(spark, data_dir, run_dir, as_of, seed=seed)
    return train_on_prepared(spark, run_dir)


def churn_model_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    ratios: SplitRatios = DEFAULT_RATIOS,
    oversampling: Oversampling = DEFAULT_OVERSAMPLING,
    seed: int = SEED,
) -> DataFrame:
    """Run the full pipeline from source tables to a saved churn model, and return validation and test metrics.

    Each stage writes a completion marker with the run's settings. A rerun in the same directory resumes at the
    first stage without a marker. A rerun with different settings is rejected to avoid mixing results.
    """
    run_dir = Outputs(spark, output_dir).folder
    settings = {
        "data_dir": str(data_dir),
        "as_of": str(as_of),
        "seed": seed,
        **asdict(ratios),
        **asdict(oversampling),
    }
    stages = {
        "master": partial(master_dataset, spark, data_dir, run_dir, as_of),
        "split": partial(split_saved_master, spark, run_dir, ratios=ratios, seed=seed),
        "prepare": partial(
            prepare_saved_splits, spark, run_dir, oversampling=oversampling, seed=seed
        ),
        "train": partial(train_on_prepared, spark, run_dir, evaluate_on=(VAL, TEST)),
    }
    run_stages(spark, run_dir, settings, stages)
    return read_csv(spark, f"{run_dir}/reports/model_metrics", METRICS_REPORT)


def logistic_fit(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    features: tuple[str, ...] = FEATURES,
) -> DataFrame:
    """Fit and save the regularised, class-weighted model on all labelled customers, and return its coefficients."""
    encoded, encoders, class_counts = fit_and_encode_features(
        read_master(spark, data_dir, as_of), F.lit(True)
    )
    model = fit_logistic(encoded, features, LABEL, balanced_weights(class_counts))
    save_model(Outputs(spark, model_dir), model, encoders)
    terms = [*model.coefficients.items(), ("intercept", model.intercept)]
    return create_small_df(spark, terms, "term string, coefficient double")


def load_or_fit(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[LogisticModel, CategoryCodes]:
    """Load the model and its encoders. If ``model_dir`` is None, first fit and save them to a new directory."""
    if model_dir is None:
        model_dir = Outputs(spark).folder
        logistic_fit(spark, data_dir, model_dir)
    return load_model(spark, model_dir)


def weekly_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    as_of: datetime = REFRESH_TIME,
) -> DataFrame:
    """Apply the booking feed's corrections, then score every labelled guest with a saved model and its encoders.

    If ``model_dir`` is None, a model is first fitted on the uncorrected data. Scores are partitioned by
    ``as_of_date``, and a rerun overwrites only that date's partition.
    """
    model, encoders = load_or_fit(spark, data_dir, model_dir)
    bookings = with_corrections(
        BOOKINGS.read(spark, data_dir), BOOKING_FEED.read(spark, data_dir)
    )
    scored = with_scores(
        with_features(
            build_master(read_guests(spark, data_dir), bookings, as_of), encoders
        ),
        model,
    )
    scores = scored.select(
        "customer_id", "job_category", "value_tier", "recency_days", *PREDICTION_COLUMNS
    )
    return Outputs(spark, output_dir).save_parquet(
        f"churn_scores/as_of_date={as_of.date()}", scores
    )
