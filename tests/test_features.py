"""Test labels, features and metrics on small datasets against hand-calculated results."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from guestkeep.functions.ratios import rounded_percent
from guestkeep.plans.evaluation.classification import classification_metrics
from guestkeep.plans.evaluation.ranking import (
    area_under_roc,
    lowest_threshold_for_precision,
    roc_points,
    score_thresholds,
)
from guestkeep.plans.features.labels import churn_labels
from guestkeep.plans.features.master import MASTER, master_dataset
from guestkeep.plans.features.rfm import rfm_features
from guestkeep.plans.features.stability import feature_drift
from guestkeep.plans.features.tiers import TIERS, exact_tiers
from guestkeep.plans.marketing.targeting import weekly_target_list
from guestkeep.session import create_small_df
from tests.samples import booking, customer, write_tables
from tests.support import run_reference_sql, records, read_saved_report


def collect_sorted_by_customer(df):
    return df.toPandas().sort_values("customer_id").to_dict("list")


def test_customer_is_churned_only_when_threshold_is_exceeded(spark, worked_example):
    labels = collect_sorted_by_customer(churn_labels(spark, worked_example))
    assert labels["days_since_last_booking"] == [180, 181, 121, 365]
    assert labels["is_churned"] == [0, 1, 1, 0]


def test_recency_uses_all_bookings_and_monetary_uses_completed_stays(
    spark, worked_example, tmp_path
):
    features = collect_sorted_by_customer(
        rfm_features(spark, worked_example, str(tmp_path))
    )
    assert features["recency_days"] == [180, 181, 10, 365, 1857, 9999]
    assert features["monetary_total_spent"] == [360, 300, 2100, 1230, 0, 0]
    assert features["cancellation_rate"] == pytest.approx(
        [0, 0, 0.499750, 0, 0.999001, 0], abs=1e-6
    )
    assert features["monetary_avg_per_night"] == pytest.approx(
        [119.960013, 149.925037, 299.957149, 136.651483, 0, 0]
    )
    assert (
        read_saved_report(tmp_path, "rfm_statistics")
        .set_index("feature")
        .p50["recency_days"]
        == 273
    )


def test_master_dataset_is_saved_with_reports(spark, worked_example, tmp_path):
    master = collect_sorted_by_customer(
        master_dataset(spark, worked_example, str(tmp_path))
    )
    assert master["value_tier"] == ["Medium", "Low", "VIP", "High"]
    assert master["avg_spend_per_booking"] == [180, 150, 1050, 410]
    assert master["engagement_score"] == pytest.approx(
        [0.005525, 0.005495, 0.090909, 0.005464], abs=1e-6
    )
    saved_df = pd.concat(map(pd.read_csv, (tmp_path / "master_dataset").glob("*.csv")))
    assert (list(saved_df.columns), len(saved_df)) == (list(MASTER.columns), 4)
    assert read_saved_report(tmp_path, "master_preview").customer_id.tolist() == [
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("hour, recency, engagement", [(12, -1, None), (0, -2, -1)])
def test_future_stay_truncates_recency_but_floors_label_days(
    spark, tmp_path, hour, recency, engagement
):
    data_dir = write_tables(
        tmp_path,
        customers=[customer(1)],
        bookings=[booking("b", check_in="2024-01-12")],
    )
    as_of = datetime(2024, 1, 10, hour)
    row = master_dataset(spark, data_dir, as_of=as_of).first()
    assert (row.recency_days, row.engagement_score) == (recency, engagement)
    assert (
        churn_labels(spark, data_dir, as_of=as_of).first().days_since_last_booking == -2
    )


def test_unknown_segments_are_reported_and_raise_in_strict_mode(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, customers=[customer(1, "pilgrim")], bookings=[booking("b")]
    )
    assert churn_labels(spark, data_dir, data_dir).isEmpty()
    assert read_saved_report(data_dir, "unknown_segments").to_numpy().tolist() == [
        [1, "pilgrim"]
    ]
    with pytest.raises(ValueError, match="pilgrim"):
        churn_labels(spark, data_dir, strict=True)


@pytest.mark.parametrize(
    "totals, sizes",
    [
        ([10, 20, 20, 20, 30, 40, 50, 60], [4, 0, 2, 2]),
        ([1, 1, 1, 1, 1, 2], [5, 0, 0, 1]),
    ],
)
def test_equal_totals_share_a_tier(spark, totals, sizes):
    df = create_small_df(spark, [(total,) for total in totals], "spend int")
    tiers = [tier for (tier,) in df.select(exact_tiers(df, "spend")["spend"]).collect()]
    assert [tiers.count(tier) for tier in TIERS] == sizes


def test_percentages_round_half_to_even(spark):
    df = create_small_df(
        spark, [(1, 32), (3, 32), (203, 20_000), (1, 0)], "part int, whole int"
    )
    assert [
        value for (value,) in df.select(rounded_percent("part", "whole")).collect()
    ] == [3.12, 9.38, 1.02, None]


def test_classification_and_roc_metrics(spark):
    rows = zip(
        "m" * 8, [1, 1, 0, 1, 0, 1, 0, 0], [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.2, 0.1]
    )
    scored_df = create_small_df(
        spark, rows, "model string, is_churned int, score double"
    )
    assert classification_metrics(scored_df, ["model"]).first() == (
        "m",
        8,
        4,
        3,
        1,
        1,
        3,
        0.75,
        0.75,
        0.75,
    )
    thresholds = score_thresholds(scored_df, ["model"])
    assert area_under_roc(thresholds).first().roc_auc == 0.78125
    full_curve, reduced_curve = (
        sorted(roc_points(thresholds, drop).collect()) for drop in (False, True)
    )
    assert [point.threshold for point in full_curve] == [
        None,
        0.9,
        0.8,
        0.6,
        0.5,
        0.4,
        0.2,
        0.1,
    ]
    assert [point.threshold for point in reduced_curve] == [
        None,
        0.9,
        0.8,
        0.6,
        0.5,
        0.4,
        0.1,
    ]


@pytest.mark.parametrize(
    "goal, found",
    [(74.9, (0.6, 4, 0.75, 1)), (75, (0.9, 1, 1, 1 / 3)), (100, (None, 0, 0, 0))],
)
def test_precision_must_strictly_exceed_target(spark, goal, found):
    rows = zip("m" * 5, [1, 0, 1, 1, 0], [0.9, 0.8, 0.7, 0.6, 0.5])
    thresholds = score_thresholds(
        create_small_df(spark, rows, "model string, is_churned int, score double"),
        ["model"],
    )
    assert lowest_threshold_for_precision(thresholds, goal).first() == ("m", *found)


def test_target_list_overwrites_only_its_week_partition(spark, small, tmp_path):
    def write_target_list(day, top_pct):
        return weekly_target_list(
            spark, small, str(tmp_path), datetime(2024, 12, day), top_pct
        ).count()

    write_target_list(30, top_pct=100)
    expected_counts = {
        "2024-12-23": write_target_list(29, top_pct=50),
        "2024-12-30": write_target_list(31, top_pct=1),
    }
    assert (
        pd.read_parquet(tmp_path / "target_list").week_start.value_counts().to_dict()
        == expected_counts
    )


@pytest.mark.parametrize("size", ["medium", "awkward"])
def test_feature_drift_matches_pandas(spark, request, size):
    data_dir = request.getfixturevalue(size)
    stays = pd.DataFrame(records(data_dir, "bookings")).query("status == 'Checked-Out'")
    stays = stays[
        stays.customer_id.isin(run_reference_sql("churn_labels", data_dir).customer_id)
    ]
    baseline, current = (
        stays[stays.check_in_date.between(date(year - 3, 1, 1), date(year, 12, 31))]
        .groupby("customer_id")
        .size()
        for year in (2023, 2024)
    )
    bin_edges = baseline.quantile([0.2, 0.4, 0.6, 0.8])
    histograms = (
        np.bincount(np.searchsorted(bin_edges, values), minlength=5)
        for values in (baseline, current)
    )
    baseline_dist, current_dist = (
        np.maximum(counts / counts.sum(), 1e-4) for counts in histograms
    )
    psi = (current_dist - baseline_dist) @ np.log(current_dist / baseline_dist)
    actual = {row.feature: row[1:] for row in feature_drift(spark, data_dir).collect()}
    assert actual["frequency_total_bookings"] == pytest.approx(
        (baseline.mean(), current.mean(), psi, psi > 0.2)
    )
    assert {
        row.stability_index
        for row in feature_drift(spark, data_dir, since=date(2024, 12, 31)).collect()
    } == {0}
