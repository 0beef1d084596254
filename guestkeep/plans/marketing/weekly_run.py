"""End-to-end weekly marketing pipeline."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.plans.evaluation.ranking import TOP_PCT
from guestkeep.plans.features.forecast import HORIZON_DAYS
from guestkeep.plans.lifecycle.load import open_store
from guestkeep.plans.lifecycle.refresh import weekly_refresh
from guestkeep.plans.marketing.targeting import suggested_offer
from guestkeep.plans.quality.validation import quality_audit
from guestkeep.plans.stages import run_stages
from guestkeep.plans.training.forecasting import (
    boosted_churn_forecast,
    forecast_active_guests,
    ranked_by_risk,
)
from guestkeep.settings import REFRESH_TIME, RETENTION_DAYS, SEED
from guestkeep.sources import files
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.tables import SEGMENT_RULES


def weekly_marketing_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    run_time: datetime = REFRESH_TIME,
    retention_days: int = RETENTION_DAYS,
    horizon_days: int = HORIZON_DAYS,
    top_pct: float = TOP_PCT,
    seed: int = SEED,
) -> DataFrame:
    """Refresh and audit the store, retrain the persona and churn models, and rank active guests by churn risk.

    All outputs are saved under the run date: the audit, personas and their profiles, the model and its validation
    metrics, the scores, and the target list (top 20% by default). Audit findings don't fail the job. A rerun for the
    same date resumes from the first incomplete stage, using the original run time.
    """
    root = Outputs(spark, output_dir)
    run_date = run_time.date()
    outputs, store_dir = Outputs(
        spark, root.path(f"marketing_runs/run_date={run_date}")
    ), store_dir or root.path("store")
    if not files.exists(spark, start_marker_path := outputs.path("_started.json")):
        files.publish_json(spark, start_marker_path, run_time.isoformat())
    run_time = datetime.fromisoformat(files.read_json(spark, start_marker_path))

    def refresh() -> None:
        open_store(spark, data_dir, store_dir, SEGMENT_RULES)
        outputs.save_reports(
            refresh=weekly_refresh(spark, data_dir, store_dir, run_time, retention_days)
        )

    def audit() -> None:
        outputs.save_reports(audit=quality_audit(spark, store_dir))

    def fit() -> None:
        boosted_churn_forecast(
            spark,
            store_dir,
            outputs.folder,
            run_date - timedelta(horizon_days),
            horizon_days,
            seed=seed,
        )

    def deliver() -> None:
        output_cols = [
            "customer_id",
            "job_category",
            "days_since_last_booking",
            "persona",
            "churn_probability",
        ]
        ranked_df = ranked_by_risk(
            forecast_active_guests(spark, store_dir, outputs.folder, run_date).select(
                output_cols
            ),
            top_pct,
        )
        scores_df = ranked_df.select(
            *output_cols,
            "risk_rank",
            F.col("in_top").alias("is_target"),
            suggested_offer(),
        )
        outputs.save_parquet(
            "target_list", outputs.save_parquet("scores", scores_df).where("is_target")
        )

    settings = {
        "store_dir": str(store_dir),
        "days": [retention_days, horizon_days],
        "top_pct": top_pct,
        "seed": seed,
    }
    run_stages(
        spark,
        outputs.folder,
        settings,
        {stage.__name__: stage for stage in (refresh, audit, fit, deliver)},
    )
    return spark.read.parquet(outputs.path("scores"))
