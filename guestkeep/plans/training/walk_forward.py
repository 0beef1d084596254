"""Walk-forward backtesting of the churn forecast."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.plans.evaluation.ranking import (
    PRECISION_GOAL_PCT,
    TOP_PCT,
    area_under_roc,
    score_thresholds,
    top_precision,
)
from guestkeep.plans.features.forecast import CUTOFF, HORIZON_DAYS, read_forecast_rows
from guestkeep.plans.personas.grouping import PERSONA_COUNT, fit_personas, with_persona
from guestkeep.plans.training.forecasting import (
    LABEL,
    fit_boosted,
    ranked_by_risk,
    traits_at,
    with_probability,
)
from guestkeep.session import run_with_bounded_concurrency, run_concurrently
from guestkeep.settings import SEED
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.scratch import materialize

CUTOFFS = tuple(
    CUTOFF - timedelta(days=HORIZON_DAYS * periods) for periods in (3, 2, 1, 0)
)


def _build_metrics_report(scored_df: DataFrame, top_pct: float) -> DataFrame:
    keys = ["cutoff_date", "job_category"]
    predictions_df = scored_df.withColumnsRenamed(
        {"churn_probability": "score", LABEL: "is_churned"}
    )
    auc_df, precision_df = run_concurrently(
        scored_df.sparkSession,
        lambda: area_under_roc(score_thresholds(predictions_df, keys)),
        lambda: top_precision(predictions_df, keys, top_pct),
    )
    return auc_df.join(precision_df, keys).withColumn(
        "meets_goal", F.col("precision_score") * 100 > PRECISION_GOAL_PCT
    )


def forecast_walk_forward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: tuple[date, ...] = CUTOFFS,
    horizon_days: int = HORIZON_DAYS,
    top_pct: float = TOP_PCT,
    trees: int = 15,
    depth: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Forecast each period with personas and boosted trees fitted on the previous period, and save the scores.

    Forecasts use no data from after their cutoff. ``in_top`` flags each cutoff's highest-risk guests (20% by default),
    and ``top_precision`` is their actual churn rate. Also saves a ROC AUC and precision report by cutoff and segment.
    """

    def load_snapshot(as_of: date) -> tuple[DataFrame, DataFrame]:
        features_df = materialize(
            read_forecast_rows(spark, data_dir, as_of, horizon_days)
        )
        return features_df, traits_at(spark, data_dir, features_df, as_of)

    def forecast(cutoff: date) -> DataFrame:
        previous = snapshots[cutoff - horizon]
        current = snapshots[cutoff]
        if previous[0].isEmpty():
            # Without training data, fall back to a probability of 0.5 for every guest.
            scored_df = current[0].withColumn("churn_probability", F.lit(0.5))
        else:
            personas = fit_personas(previous[1], [PERSONA_COUNT], seed)[PERSONA_COUNT]
            train_df, test_df = (
                with_persona(df, features, personas)
                for df, features in (previous, current)
            )
            scored_df = with_probability(
                fit_boosted(materialize(train_df), horizon_days, trees, depth, seed),
                test_df,
            )
        ranked_df = ranked_by_risk(
            scored_df.select("customer_id", "job_category", LABEL, "churn_probability"),
            top_pct,
        )
        precision = (
            ranked_df.where("in_top").agg(F.avg(LABEL)).scalar().alias("top_precision")
        )
        return ranked_df.drop("risk_rank").select(
            F.lit(cutoff).alias("cutoff_date"), "*", precision
        )

    horizon = timedelta(days=horizon_days)
    outputs = Outputs(spark, output_dir)
    dates = sorted({*cutoffs, *(cutoff - horizon for cutoff in cutoffs)})
    snapshots = dict(
        zip(
            dates,
            run_with_bounded_concurrency(
                spark, *[partial(load_snapshot, day) for day in dates]
            ),
        )
    )
    forecasts = run_with_bounded_concurrency(
        spark, *[partial(forecast, cutoff) for cutoff in sorted(set(cutoffs))]
    )
    scored_df = outputs.save_parquet(
        "walk_forward_scores", reduce(DataFrame.union, forecasts), ["cutoff_date"]
    )
    outputs.save_reports(walk_forward=_build_metrics_report(scored_df, top_pct))
    return scored_df
