"""Preprocess the master table into 17 numeric features and oversample the training set's minority class."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.operators.encoding import CategoryCodes
from guestkeep.operators.logistic import balanced_weights
from guestkeep.operators.neighbours import nearest_neighbours
from guestkeep.operators.oversampling import (
    DEFAULT_OVERSAMPLING,
    Oversampling,
    minority_points,
    generate_synthetic_rows,
)
from guestkeep.operators.splits import (
    DEFAULT_RATIOS,
    TRAIN,
    ClassSizes,
    SplitRatios,
    class_quotas,
    class_sizes,
)
from guestkeep.plans.features.labels import read_labels
from guestkeep.plans.features.master import NUMERIC_FEATURES, read_master
from guestkeep.plans.training.splitting import (
    read_splits,
    split_by_time,
    stratified_split,
)
from guestkeep.session import run_concurrently, create_small_df
from guestkeep.settings import REPORT_TIME, SEED
from guestkeep.sources import files
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import Table

LABEL = "is_churned"
CATEGORIES = ("job_category", "value_tier")
FEATURE_TYPES = {
    **NUMERIC_FEATURES,
    **{f"{name}_encoded": "int" for name in CATEGORIES},
}
FEATURES = tuple(FEATURE_TYPES)

ENCODERS_FILE = "encoders.json"
PREPARED = Table(
    "prepared",
    {
        "split": "string",
        "customer_id": "bigint",
        "is_synthetic": "boolean",
        "base_id": "bigint",
        "neighbour_id": "bigint",
        LABEL: "int",
        **FEATURE_TYPES,
    },
)
BALANCE_REPORT = (
    "stage string, active_count bigint, churned_count bigint, active_per_churned double, active_weight double, "
    "churned_weight double"
)


def with_features(master: DataFrame, encoders: CategoryCodes) -> DataFrame:
    """Encode categorical columns and fill missing engagement scores so all ``FEATURES`` are present and non-null."""
    return encoders.encode(master).fillna({"engagement_score": 0.0})


def fit_and_encode_features(
    master: DataFrame, is_training: Column
) -> tuple[DataFrame, CategoryCodes, ClassSizes]:
    """Fit encoders on the training rows; return the encoded master table, the encoders and training class counts."""
    encoders, class_counts = run_concurrently(
        master.sparkSession,
        lambda: CategoryCodes.fit(master, CATEGORIES, is_training),
        lambda: class_sizes(master.where(is_training), LABEL),
    )
    return with_features(master, encoders), encoders, class_counts


def report_balance(
    spark: SparkSession, class_counts: ClassSizes, oversampling: Oversampling
) -> DataFrame:
    counts_by_stage = {
        "before": class_counts,
        "after": oversampling.sizes_after(class_counts),
    }
    rows = [
        (
            stage,
            active,
            churned,
            active / churned if churned else None,
            *balanced_weights((active, churned)),
        )
        for stage, (active, churned) in counts_by_stage.items()
    ]
    return create_small_df(spark, rows, BALANCE_REPORT)


def _union_real_and_synthetic(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    tagged = synthetic.withColumns({"is_synthetic": F.lit(True), "split": F.lit(TRAIN)})
    return PREPARED.conform(
        real.withColumn("is_synthetic", F.lit(False)).unionByName(
            tagged, allowMissingColumns=True
        )
    )


def read_prepared(spark: SparkSession, input_dir: str) -> DataFrame:
    path = f"{input_dir}/{PREPARED.name}"
    files.require_path(
        spark, path, "prepared data (the preprocess_splits job writes it)"
    )
    return spark.read.schema(PREPARED.ddl).parquet(path)


def prepare_saved_splits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    oversampling: Oversampling = DEFAULT_OVERSAMPLING,
    seed: int = SEED,
) -> DataFrame:
    """Encode the saved splits and oversample the training set; save the encoders and the data partitioned by split."""
    outputs = Outputs(spark, output_dir or input_dir)
    is_training = F.col("split") == TRAIN
    df, encoders, class_counts = fit_and_encode_features(
        materialize(read_splits(spark, input_dir)), is_training
    )
    synthetic = generate_synthetic_rows(
        df.where(is_training),
        FEATURES,
        LABEL,
        "customer_id",
        class_counts,
        oversampling,
        seed,
    )
    prepared, *_ = run_concurrently(
        spark,
        lambda: outputs.save_parquet(
            PREPARED.name,
            _union_real_and_synthetic(df, synthetic),
            partition_by=["split"],
        ),
        lambda: outputs.save_reports(
            class_balance=report_balance(spark, class_counts, oversampling)
        ),
        lambda: outputs.save(ENCODERS_FILE, partial(encoders.save, spark)),
    )
    return prepared


def preprocess_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    ratios: SplitRatios = DEFAULT_RATIOS,
    oversampling: Oversampling = DEFAULT_OVERSAMPLING,
    seed: int = SEED,
) -> DataFrame:
    """Split the master table, encode its features, and oversample the training set's minority class.

    Encoders and synthetic rows are derived from the training set only. A synthetic row has a null ``customer_id``
    and references its two source rows in ``base_id`` and ``neighbour_id``.
    """
    run_dir = Outputs(spark, output_dir).folder
    stratified_split(spark, data_dir, run_dir, as_of, ratios, seed)
    return prepare_saved_splits(spark, run_dir, oversampling=oversampling, seed=seed)


def encode_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    ratios: SplitRatios = DEFAULT_RATIOS,
) -> DataFrame:
    """Fit encoders on the time-aware training split only, save them, and return the 17 numeric model features.

    Codes are assigned alphabetically, not by tier rank. A segment or tier unseen in training fails the job.
    """
    df = split_by_time(read_master(spark, data_dir, as_of), ratios)
    encoders = CategoryCodes.fit(df, CATEGORIES, F.col("split") == TRAIN)
    Outputs(spark, output_dir).save(ENCODERS_FILE, partial(encoders.save, spark))
    return with_features(df, encoders).select("customer_id", "split", LABEL, *FEATURES)


def class_balance(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    ratios: SplitRatios = DEFAULT_RATIOS,
    oversampling: Oversampling = DEFAULT_OVERSAMPLING,
) -> DataFrame:
    """Report the training set's class counts, imbalance and balanced class weights, before and after oversampling."""
    quotas = class_quotas(
        class_sizes(read_labels(spark, data_dir, as_of), LABEL), ratios
    )
    return report_balance(spark, quotas[TRAIN], oversampling)


def minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    neighbours: int = DEFAULT_OVERSAMPLING.neighbours,
    exact_share: float = 1.0,
) -> DataFrame:
    """Find each minority-class customer's five exact nearest neighbours in feature space.

    Distance is Euclidean over the 17 unscaled features, with ties broken by lowest id. SMOTE samples from these.
    """
    df, _, class_counts = fit_and_encode_features(
        read_master(spark, data_dir, as_of), F.lit(True)
    )
    points = minority_points(df, FEATURES, LABEL, "customer_id", class_counts)
    return nearest_neighbours(points, neighbours, exact_share).withColumnRenamed(
        "id", "customer_id"
    )


def approx_minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    neighbours: int = DEFAULT_OVERSAMPLING.neighbours,
    exact_share: float = 0.9,
) -> DataFrame:
    """Find approximate nearest neighbours, searching other cells only as needed to guarantee that 90% are exact."""
    return minority_neighbours(spark, data_dir, as_of, neighbours, exact_share)


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    oversampling: Oversampling = DEFAULT_OVERSAMPLING,
    seed: int = SEED,
) -> DataFrame:
    """Oversample the master table's minority class to 60% of the majority; save all rows and return the synthetic ones.

    Each is interpolated by a random ``blend`` factor between a minority row and one of its five nearest neighbours.
    """
    df, _, class_counts = fit_and_encode_features(
        read_master(spark, data_dir, as_of), F.lit(True)
    )
    synthetic = generate_synthetic_rows(
        df, FEATURES, LABEL, "customer_id", class_counts, oversampling, seed
    )
    combined = df.select("customer_id", LABEL, *FEATURES).unionByName(
        synthetic, allowMissingColumns=True
    )
    flagged = combined.withColumn("is_synthetic", F.isnull("customer_id"))
    saved = Outputs(spark, output_dir).save_parquet("oversampled", flagged)
    return saved.where("is_synthetic").select(synthetic.columns)
