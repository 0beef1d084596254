"""Registry of the jobs available from the CLI, grouped by category."""

from guestkeep.plans.evaluation import calibration, classification, ranking
from guestkeep.plans.exchange import extract, handover
from guestkeep.plans.features import (
    activity,
    forecast,
    incremental,
    labels,
    lead_times,
    master,
    rfm,
    stability,
    support,
    tiers,
    topics,
)
from guestkeep.plans.lifecycle import (
    append,
    erasure,
    inspection,
    load,
    refresh,
    retention,
    segments,
    upsert,
)
from guestkeep.plans.marketing import campaigns, targeting, weekly_run
from guestkeep.plans.personas import drift, grouping, outcomes
from guestkeep.plans.quality import findings, scorecard, validation
from guestkeep.plans.reports import bookings, churn, history, returns
from guestkeep.plans.synthesis import tables
from guestkeep.plans.training import (
    churn_model,
    forecasting,
    preparation,
    reasons,
    splitting,
    tuning,
    walk_forward,
)
from guestkeep.streaming import cases, ingest, marketing, sync, totals

JOBS = {
    "Store": (
        segments.set_segment_rules,
        load.historical_load,
        load.constraint_violations,
        load.table_counts,
        refresh.weekly_refresh,
        refresh.weekly_catch_up,
        retention.retention_cleanup,
        retention.customer_purge_list,
        erasure.erase_expired_data,
        append.append_customers,
        append.append_bookings,
        append.append_support_logs,
        upsert.upsert_bookings,
        inspection.quarantined_rows,
        inspection.superseded_folders,
    ),
    "Exchange": (
        extract.database_extract,
        extract.database_import,
        handover.support_log_csv_exchange,
    ),
    "Quality": (
        validation.quality_audit,
        validation.validate_bookings,
        validation.validate_customers,
        validation.validate_support_logs,
        findings.failure_cases,
        findings.duplicate_keys,
        findings.double_entered_stays,
        findings.orphan_rows,
        scorecard.quality_scorecard,
    ),
    "Features": (
        labels.churn_labels,
        rfm.rfm_features,
        rfm.rfm_describe,
        incremental.rfm_incremental_update,
        master.master_dataset,
        master.master_value_counts,
        master.master_preview,
        tiers.approx_value_tiers,
        tiers.value_tier_migration,
        forecast.forecast_dataset,
        activity.rolling_window_features,
        activity.trailing_booking_history,
        lead_times.booking_lead_time_features,
        support.support_engagement_features,
        support.support_log_stay_match,
        topics.support_log_topics,
        stability.feature_drift,
    ),
    "Reports": (
        churn.churn_by_segment,
        churn.churn_by_segment_and_tier,
        churn.churn_by_support_contact,
        churn.churn_threshold_sweep,
        churn.seasonal_guests,
        history.churn_backtest,
        history.churn_episodes,
        history.recency_rule_false_alarms,
        history.cohort_retention,
        returns.return_curve,
        returns.second_stay_rates,
        bookings.segment_booking_mix,
        bookings.approx_spend_quantiles,
        bookings.approx_active_customers,
    ),
    "Training": (
        splitting.stratified_split,
        splitting.split_saved_master,
        splitting.time_aware_split,
        splitting.split_profile,
        splitting.split_segment_mix,
        preparation.preprocess_splits,
        preparation.prepare_saved_splits,
        preparation.encode_features,
        preparation.class_balance,
        preparation.minority_neighbours,
        preparation.approx_minority_neighbours,
        preparation.smote_oversample,
        churn_model.train_churn_model,
        churn_model.train_on_prepared,
        churn_model.churn_model_end_to_end,
        churn_model.logistic_fit,
        churn_model.weekly_churn_scoring,
        reasons.churn_reasons,
        tuning.tune_churn_model,
        forecasting.logistic_churn_forecast,
        forecasting.boosted_churn_forecast,
        forecasting.neural_churn_forecast,
        walk_forward.forecast_walk_forward,
    ),
    "Evaluation": (
        classification.confusion_matrix,
        classification.binary_metrics,
        classification.classification_report,
        classification.segment_metrics,
        ranking.roc_auc,
        ranking.approx_roc_auc,
        ranking.roc_curve,
        ranking.precision_recall_curve,
        ranking.precision_at_top,
        ranking.threshold_for_precision,
        calibration.score_calibration,
        calibration.cumulative_gains,
    ),
    "Personas": (
        grouping.guest_personas,
        grouping.persona_silhouette,
        drift.persona_drift,
        outcomes.churn_by_persona,
        outcomes.persona_metrics,
    ),
    "Marketing": (
        targeting.weekly_target_list,
        targeting.forecast_target_list,
        weekly_run.weekly_marketing_run,
        campaigns.campaign_conversion,
        campaigns.retention_roi,
        campaigns.offer_uplift,
    ),
    "Streaming": (
        ingest.stream_booking_ingest,
        ingest.stream_quality_monitor,
        sync.stream_store_sync,
        totals.stream_rfm_state,
        totals.stream_weekly_booking_totals,
        cases.stream_support_cases,
        marketing.stream_win_back_alerts,
        marketing.stream_offer_conversions,
    ),
    "Stand-in data": (
        tables.synth_customers,
        tables.synth_bookings,
        tables.synth_support_logs,
        tables.synth_weekly_batch,
    ),
}
