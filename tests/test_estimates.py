"""Test that approximate jobs stay within their documented error bounds of the exact result."""

import math

import numpy as np
import pandas as pd
import pytest

from guestkeep.plans.evaluation.ranking import approx_roc_auc, sketched_area_under_roc
from guestkeep.plans.features.tiers import TIERS, approx_value_tiers
from guestkeep.plans.reports.bookings import (
    SPEND_QUANTILES,
    approx_active_customers,
    approx_spend_quantiles,
)
from tests.support import connect_duckdb, run_reference_sql, pairwise_auc


@pytest.fixture(params=["small", "large", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_completed_stays(data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            "SELECT * FROM bookings WHERE status = 'Checked-Out'"
        ).df()


def assert_within_rank_tolerance(estimate, values, probability):
    sorted_values, size = np.sort(values), len(values)
    rank_bounds = (
        math.floor((probability - 0.005) * size),
        math.ceil((probability + 0.005) * size) + 1,
    )
    min_rank, max_rank = np.clip(rank_bounds, 1, size)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_value_tiers(spark, data_dir):
    actual = approx_value_tiers(spark, data_dir).toPandas()
    master = run_reference_sql("master_dataset", data_dir)
    assert (
        len(actual.merge(master, on=["customer_id", "monetary_total_spent"]))
        == len(actual)
        == len(master)
    )
    edges = sorted(actual.upper_edge.dropna().unique())
    assert len(edges) == (3 if len(master) else 0)
    for edge, probability in zip(edges, (0.25, 0.5, 0.75)):
        assert_within_rank_tolerance(edge, master.monetary_total_spent, probability)
    assert actual.value_tier.tolist() == [
        TIERS[idx] for idx in np.searchsorted(edges, actual.monetary_total_spent)
    ]


def test_spend_quantiles(spark, data_dir):
    stays = load_completed_stays(data_dir)
    groups = dict(
        iter(stays.groupby(["room_type", stays.check_in_date.dt.year]).amount_spent)
    )
    actual = approx_spend_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        amounts = groups[row[:2]]
        assert (row.booking_count, row.over_limit_count) == (
            len(amounts),
            (amounts > 5000).sum(),
        )
        for column, probability in SPEND_QUANTILES.items():
            assert_within_rank_tolerance(row[column], amounts, probability)


def test_active_customers(spark, data_dir):
    stays = load_completed_stays(data_dir)
    months = stays.check_in_date.dt.to_period("M")
    actual = {
        pd.Period(row.month_start, "M"): row
        for row in approx_active_customers(spark, data_dir).collect()
    }
    assert {
        month: row.stay_count for month, row in actual.items()
    } == months.value_counts().to_dict()
    for month, row in actual.items():
        for estimate, lookback_months in ((row.month_guests, 0), (row.year_guests, 11)):
            exact_count = stays.customer_id[
                months.between(month - lookback_months, month)
            ].nunique()
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 3)


def test_roc_auc_by_segment(spark, data_dir):
    groups = dict(
        iter(
            run_reference_sql("scored_labels", data_dir).groupby(
                ["model_name", "job_category"]
            )
        )
    )
    actual = approx_roc_auc(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        group = groups[row[:2]]
        assert (row.churned_count, row.active_count) == (
            group.is_churned.sum(),
            (1 - group.is_churned).sum(),
        )
        if row.churned_count and row.active_count:
            assert row.roc_auc == pytest.approx(
                pairwise_auc(group.is_churned, group.score), abs=0.0025
            )
        else:
            assert row.roc_auc is None


def test_roc_auc_with_tied_and_nearly_equal_scores(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(20_000) < 0.05).astype("int32")
    scores = np.where(
        rng.random(20_000) < 1 / 3, 0.5, 0.5 + rng.normal(labels, 1) * 1e-12
    )
    scored_df = spark.createDataFrame(
        pd.DataFrame({"model": "m", "is_churned": labels, "score": scores})
    )
    actual = sketched_area_under_roc(scored_df, ["model"]).first().roc_auc
    assert actual == pytest.approx(pairwise_auc(labels, scores), abs=0.0025)
