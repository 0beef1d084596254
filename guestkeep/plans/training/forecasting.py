"""Models that predict which active guests will have churned by the end of a forecast horizon."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.operators.ordering import add_row_numbers
from guestkeep.operators.prototypes import Clustering
from guestkeep.operators.splits import DEFAULT_RATIOS, TRAIN, VAL, split_by_class
from guestkeep.plans.evaluation.ranking import (
    area_under_roc,
    score_thresholds,
    top_precision,
)
from guestkeep.plans.features.forecast import CUTOFF, HORIZON_DAYS, read_forecast_rows
from guestkeep.plans.personas.grouping import (
    PERSONA_COUNT,
    PERSONAS_FILE,
    fit_personas,
    build_persona_features,
    profile_personas,
    with_persona,
)
from guestkeep.session import run_concurrently
from guestkeep.settings import SEED
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import BOOKINGS

LABEL = "will_churn"
MODEL_FOLDER = "forecast_model"
_TRAINING_ROWS_PER_TASK = 200_000

# Model features as SQL expressions over a forecast row. Counts and totals are heavy-tailed and may be negative in
# dirty data, so they are asinh-transformed, which stops a single outlier account from dominating the scale.
INPUTS = {
    "age": "age",
    "threshold": "churn_threshold",
    "absence": "days_since_last_booking",
    "days_left": "churn_threshold - days_since_last_booking",
    "stays": "asinh(completed_count)",
    "recent_stays": "asinh(completed_last_year)",
    "recent_share": "completed_last_year / completed_count",
    "stays_missed": "asinh(days_since_last_booking * completed_last_year / 365)",
    "lost": "asinh(lost_count)",
    "spent": "asinh(total_spent)",
    "nights": "asinh(total_nights)",
}


def split_forecast_rows(
    spark: SparkSession, data_dir: str, cutoff: date, horizon_days: int, seed: int
) -> DataFrame:
    dataset = read_forecast_rows(spark, data_dir, cutoff, horizon_days)
    return split_by_class(dataset, LABEL, "customer_id", DEFAULT_RATIOS, seed)


def _training_rows(dataset: DataFrame) -> DataFrame:
    train_df = dataset.where(F.col("split") == TRAIN)
    if train_df.isEmpty():
        raise ValueError(
            "Too few guests were active at the cutoff to train a forecast on"
        )
    return train_df


def traits_at(
    spark: SparkSession, data_dir: str, guests: DataFrame, as_of: date
) -> DataFrame:
    return build_persona_features(
        guests, BOOKINGS.read(spark, data_dir).where(F.col("check_in_date") <= as_of)
    )


def _input_stages(horizon_days: int, output: str, **extra_inputs: str) -> list:
    """Build the stages that assemble the feature vector. Segments unseen in training are encoded as all zeros."""
    inputs = {
        **INPUTS,
        "can_churn": f"int(days_since_last_booking + {horizon_days} > churn_threshold)",
        **extra_inputs,
    }
    feature_sql = ", ".join(
        f"{expression} AS input_{name}" for name, expression in inputs.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        StringIndexer(
            inputCol="job_category",
            outputCol="segment",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCol="segment", outputCol="input_segment"),
        VectorAssembler(
            inputCols=[f"input_{name}" for name in (*inputs, "segment")],
            outputCol=output,
        ),
    ]


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("churn_probability")
    )


def ranked_by_risk(forecasts: DataFrame, top_pct: float) -> DataFrame:
    """Add ``risk_rank`` (by descending probability, then id) and ``in_top`` (top ``top_pct`` percent, rounded up)."""
    ranked, row_count = add_row_numbers(
        materialize(forecasts),
        [F.desc("churn_probability"), "customer_id"],
        "risk_rank",
    )
    return ranked.withColumn(
        "in_top", (F.col("risk_rank") - 1) * 100 < row_count * top_pct
    )


def fit_boosted(
    train_df: DataFrame, horizon_days: int, trees: int, depth: int, seed: int
) -> PipelineModel:
    persona_flags = {
        f"persona_{persona_id}": f"int(persona = {persona_id})"
        for persona_id in range(PERSONA_COUNT)
    }
    gbt = GBTClassifier(
        labelCol=LABEL, maxIter=trees, maxDepth=depth, minInstancesPerNode=10, seed=seed
    )
    # Spark samples each partition for candidate splits, so fix the partitioning and row order for a reproducible fit.
    num_partitions = train_df.count() // _TRAINING_ROWS_PER_TASK + 1
    train_df = train_df.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    return Pipeline(
        stages=[*_input_stages(horizon_days, "features", **persona_flags), gbt]
    ).fit(train_df)


def fit_network(
    train_df: DataFrame, horizon_days: int, hidden: Sequence[int], steps: int, seed: int
) -> PipelineModel:
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    preprocessor = Pipeline(
        stages=[*_input_stages(horizon_days, "unscaled"), scaler]
    ).fit(train_df)
    features_df = preprocessor.transform(train_df)
    num_features = features_df.schema["unscaled"].metadata["ml_attr"]["num_attrs"]
    mlp = MultilayerPerceptronClassifier(
        labelCol=LABEL, layers=[num_features, *hidden, 2], maxIter=steps, seed=seed
    )
    return PipelineModel([*preprocessor.stages, mlp.fit(features_df)])


def _save_forecast_outputs(
    outputs: Outputs, model: PipelineModel, dataset: DataFrame, *extra_cols: str
) -> DataFrame:
    """Save the model, its forecasts and its validation metrics, and return the forecasts."""

    def score_and_evaluate() -> DataFrame:
        scored = with_probability(model, dataset).select(
            "customer_id", LABEL, "split", *extra_cols, "churn_probability"
        )
        scored = outputs.save_parquet("forecasts", scored)
        val_df = scored.where(F.col("split") == VAL)
        scores_and_labels = val_df.withColumnsRenamed(
            {"churn_probability": "score", LABEL: "is_churned"}
        )
        run_concurrently(
            outputs.spark,
            lambda: outputs.save_reports(
                forecast_roc_auc=area_under_roc(
                    score_thresholds(scores_and_labels, ["split"])
                )
            ),
            lambda: outputs.save_reports(
                forecast_precision_at_top=top_precision(scores_and_labels, ["split"])
            ),
        )
        return scored

    return run_concurrently(
        outputs.spark,
        score_and_evaluate,
        lambda: outputs.save(MODEL_FOLDER, model.save),
    )[0]


def boosted_churn_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
    trees: int = 15,
    depth: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Predict churn within the horizon with gradient-boosted trees, using persona as a feature; save both models."""
    outputs = Outputs(spark, model_dir)
    dataset = split_forecast_rows(spark, data_dir, cutoff, horizon_days, seed)
    persona_features = traits_at(spark, data_dir, dataset, cutoff)
    persona_model = fit_personas(persona_features, [PERSONA_COUNT], seed)[PERSONA_COUNT]
    outputs.save(PERSONAS_FILE, partial(persona_model.save, spark))
    outputs.save_reports(
        persona_profiles=profile_personas(persona_features, persona_model)
    )
    dataset = materialize(with_persona(dataset, persona_features, persona_model))
    model = fit_boosted(_training_rows(dataset), horizon_days, trees, depth, seed)
    return _save_forecast_outputs(outputs, model, dataset, "persona")


def neural_churn_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
    hidden: tuple[int, ...] = (8,),
    steps: int = 40,
    seed: int = SEED,
) -> DataFrame:
    """Predict churn within the horizon with a small neural network (the challenger model) and save the model."""
    dataset = split_forecast_rows(spark, data_dir, cutoff, horizon_days, seed)
    model = fit_network(_training_rows(dataset), horizon_days, hidden, steps, seed)
    return _save_forecast_outputs(Outputs(spark, model_dir), model, dataset)


def logistic_churn_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Predict churn within the horizon with logistic regression, the baseline that the other models must beat."""
    dataset = split_forecast_rows(spark, data_dir, cutoff, horizon_days, seed)
    regression = LogisticRegression(
        labelCol=LABEL, family="binomial", regParam=0.001, maxIter=40
    )
    stages = [*_input_stages(horizon_days, "features"), regression]
    return _save_forecast_outputs(
        Outputs(spark, model_dir),
        Pipeline(stages=stages).fit(_training_rows(dataset)),
        dataset,
    )


def forecast_active_guests(
    spark: SparkSession, data_dir: str, model_dir: str, as_of: date
) -> DataFrame:
    """Score the guests active on ``as_of`` with the saved persona and gradient-boosted models."""
    persona_model = Clustering.load(spark, f"{model_dir}/{PERSONAS_FILE}")
    dataset = materialize(
        read_forecast_rows(spark, data_dir, as_of, horizon_days=0).drop(LABEL)
    )
    persona_features, model = run_concurrently(
        spark,
        lambda: traits_at(spark, data_dir, dataset, as_of),
        lambda: PipelineModel.load(f"{model_dir}/{MODEL_FOLDER}"),
    )
    return with_probability(
        model, with_persona(dataset, persona_features, persona_model)
    )
