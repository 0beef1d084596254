"""Test persona jobs against pandas references, using brute-force pairwise comparisons to check optimised steps."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from guestkeep.operators import prototypes
from guestkeep.operators.prototypes import Clustering, fit_prototypes
from guestkeep.plans.features.labels import read_guests
from guestkeep.plans.personas.drift import persona_drift
from guestkeep.plans.personas.grouping import (
    PERSONAS_FILE,
    guest_personas,
    build_persona_features,
    persona_silhouette,
)
from guestkeep.plans.personas.outcomes import churn_by_persona, persona_metrics
from guestkeep.session import create_small_df
from guestkeep.sources.tables import BOOKINGS
from tests.samples import booking, customer, write_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    records,
    read_saved_report,
)

NUMERIC_COLUMNS = [
    "log_stays",
    "monetary_avg_per_booking",
    "avg_nights_per_stay",
    "cancellation_rate",
]
CATEGORICAL_COLUMNS = ["room_type", "booking_channel"]


@pytest.fixture(params=["small", "medium", "awkward", "worked_example"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def first_mode(values):
    return min(values.mode())


def compute_reference_features(data_dir):
    features = run_reference_sql("master_dataset", data_dir).set_index("customer_id")
    features = features.assign(log_stays=np.log1p(features.frequency_total_bookings))[
        NUMERIC_COLUMNS
    ]
    stays = pd.DataFrame(records(data_dir, "bookings")).query("status == 'Checked-Out'")
    standardised = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    return standardised.join(
        stays.groupby("customer_id")[CATEGORICAL_COLUMNS].agg(first_mode)
    )


def dissimilarities(left, right):
    distances = (
        (left[NUMERIC_COLUMNS].to_numpy()[:, None] - right[NUMERIC_COLUMNS].to_numpy())
        ** 2
    ).sum(axis=2)
    return distances + 0.5 * (
        left[CATEGORICAL_COLUMNS].to_numpy()[:, None]
        != right[CATEGORICAL_COLUMNS].to_numpy()
    ).sum(axis=2)


def assert_converged(features, personas, num_clusters):
    """Assert that at least 98% of guests are nearest to their own prototype; return each guest's dissimilarity to it."""
    assert sorted(set(personas)) == list(range(min(num_clusters, len(features))))
    centres = features.groupby(personas).agg(
        dict.fromkeys(NUMERIC_COLUMNS, "mean")
        | dict.fromkeys(CATEGORICAL_COLUMNS, first_mode)
    )
    distances = dissimilarities(features, centres)
    assigned_distances = distances[np.arange(len(features)), personas]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    return assigned_distances


def test_personas_are_converged_profiled_and_reloadable(spark, data_dir, tmp_path):
    features = compute_reference_features(data_dir)
    actual = (
        guest_personas(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("customer_id")
    )
    assert sorted(actual.index) == sorted(features.index)
    actual = actual.loc[features.index]
    assert (
        actual[["favourite_room", "favourite_channel"]].to_numpy()
        == features[CATEGORICAL_COLUMNS].to_numpy()
    ).all()
    expected_distances = assert_converged(features, actual.persona.to_numpy(), 4)
    assert actual.dissimilarity.to_numpy() == pytest.approx(
        expected_distances, abs=1e-9
    )

    profiles = read_saved_report(tmp_path, "persona_profiles").set_index("persona")
    assert profiles.customer_count.to_dict() == actual.persona.value_counts().to_dict()
    reloaded = Clustering.load(spark, f"{tmp_path}/{PERSONAS_FILE}")
    features_df = build_persona_features(
        read_guests(spark, data_dir), BOOKINGS.read(spark, data_dir)
    )
    assert (
        dict(features_df.select("customer_id", reloaded.cluster()).collect())
        == actual.persona.to_dict()
    )


def test_personas_do_not_depend_on_query_plan(spark, medium, request):
    baseline = sorted(
        guest_personas(spark, medium).select("customer_id", "persona").collect()
    )
    request.getfixturevalue("as_if_large")
    assert (
        sorted(guest_personas(spark, medium).select("customer_id", "persona").collect())
        == baseline
    )


def test_silhouettes_match_pairwise_reference(spark, data_dir, as_if_large):
    features = compute_reference_features(data_dir)
    actual = persona_silhouette(spark, data_dir).toPandas()
    distances = dissimilarities(features, features)
    assert len(actual) == 3 * len(features)
    for num_clusters, rows in actual.groupby("persona_count"):
        rows = rows.set_index("customer_id").loc[features.index]
        assert_converged(features, rows.persona.to_numpy(), num_clusters)
        membership = pd.get_dummies(rows.persona).to_numpy()
        sums = distances @ membership
        peer_counts = membership @ membership.sum(axis=0) - 1
        intra_cluster = sums[membership] / np.maximum(peer_counts, 1)
        inter_cluster = np.where(membership, np.inf, sums / membership.sum(axis=0)).min(
            axis=1
        )
        expected = np.where(
            peer_counts > 0,
            (inter_cluster - intra_cluster) / np.maximum(inter_cluster, intra_cluster),
            0,
        )
        assert rows.silhouette.to_numpy() == pytest.approx(expected, abs=1e-9)
        assert rows.mean_silhouette.to_numpy() == pytest.approx(expected.mean())
    assert set(actual[actual.is_best].persona_count) == {
        actual.groupby("persona_count").silhouette.mean().idxmax()
    }


def test_identical_guests_form_one_persona_with_zero_silhouettes(spark, tmp_path):
    stays = [
        booking(str(customer_id), customer_id, amount=0.1) for customer_id in range(30)
    ]
    input_dir = write_tables(
        tmp_path, customers=list(map(customer, range(30))), bookings=stays
    )
    assert {row[3:] for row in guest_personas(spark, input_dir).collect()} == {(0, 0.0)}
    actual = {
        (row.persona_count, row.silhouette, row.is_best)
        for row in persona_silhouette(spark, input_dir).collect()
    }
    assert actual == {(3, 0.0, True), (4, 0.0, False), (5, 0.0, False)}


def test_empty_input_returns_no_rows(spark, empty):
    assert (
        guest_personas(spark, empty).isEmpty()
        and persona_silhouette(spark, empty).isEmpty()
    )


def test_rare_points_missing_from_seed_sample_still_get_clusters(spark, monkeypatch):
    monkeypatch.setattr(prototypes, "_SEED_SAMPLE_ROWS", 5)
    rare = [(-1, 5.0, "usual"), (-2, 9.0, "usual"), (-3, 0.1, "rare")]
    df = create_small_df(
        spark,
        [*rare, *[(n, 0.1, "usual") for n in range(3000)]],
        "id bigint, x double, kind string",
    )
    clustering = fit_prototypes(df, ["x"], ["kind"], "id", [4], seed=1)[4]
    assert sorted(
        row["count"] for row in df.groupBy(clustering.cluster()).count().collect()
    ) == [1, 1, 1, 3000]


@pytest.mark.parametrize("newcomers", [0, 200])
def test_drift_is_detected_only_when_new_guest_segment_appears(
    spark, tmp_path, newcomers
):
    rng = random.Random(0)
    stay_profiles = [(1, 100), (1, 2000), (14, 100), (14, 2000)]
    stays = [
        booking(str(n), n, "2023-06-01", nights, amount + rng.randrange(50))
        for n, (nights, amount) in enumerate(stay_profiles * 50)
    ]
    stays += [
        booking(str(n), n, "2024-06-01", 30, 4900) for n in range(200, 200 + newcomers)
    ]
    input_dir = write_tables(
        tmp_path, customers=list(map(customer, range(400))), bookings=stays
    )
    report = persona_drift(spark, input_dir, until=date(2024, 12, 31)).toPandas()
    assert sorted(report.old_persona) == sorted(report.new_persona) == [0, 1, 2, 3]
    assert (report.old_guests.sum(), report.new_guests.sum()) == (200, 200 + newcomers)
    assert set(report.should_retrain) == {newcomers > 0}
    assert newcomers or (set(report.agreement), report.prototype_shift.max()) == (
        {1.0},
        pytest.approx(0),
    )


def test_saved_personas_can_be_used_as_drift_baseline(spark, small, awkward, tmp_path):
    guest_personas(spark, awkward, str(tmp_path), count=3)
    report = persona_drift(spark, small, str(tmp_path)).collect()
    assert [row.should_retrain for row in report] == [True] * 3


def test_churn_and_model_metrics_by_persona(spark, awkward, tmp_path):
    personas = guest_personas(spark, awkward, str(tmp_path)).toPandas()
    labels = (
        run_reference_sql("churn_labels", awkward)
        .merge(personas)
        .groupby(["persona", "job_category"])
    )
    expected = [
        (
            *group,
            len(rows),
            rows.is_churned.sum(),
            rows.days_since_last_booking.mean(),
            100 * rows.is_churned.mean(),
        )
        for group, rows in labels
    ]
    assert_same_rows(
        churn_by_persona(spark, awkward).collect(),
        pd.DataFrame(expected).to_numpy().tolist(),
    )

    predictions = (
        run_reference_sql("scored_labels", awkward)
        .merge(personas)
        .eval("hit = predicted * is_churned")
    )
    sums = predictions.groupby(["model_name", "persona"])[
        ["hit", "predicted", "is_churned"]
    ].sum()
    f1 = (2 * sums.hit / (sums.predicted + sums.is_churned)).fillna(0)
    actual = persona_metrics(spark, awkward, str(tmp_path)).collect()
    assert {row[:2]: row.f1_score for row in actual} == pytest.approx(f1.to_dict())
    assert {row.model_name: row.macro_f1 for row in actual} == pytest.approx(
        f1.groupby("model_name").mean().to_dict()
    )


def test_mode_change_between_nearly_tied_categories_is_not_drift(spark, tmp_path):
    def make_stay(customer_id, day, use_defaults):
        nights, amount = [(1, 100), (1, 2000), (14, 100), (14, 2000)][customer_id % 4]
        overrides = (
            {}
            if use_defaults
            else {"room_type": "King Bed", "booking_channel": "Walk-in"}
        )
        return booking(str(customer_id), customer_id, day, nights, amount, **overrides)

    # In each persona, the default room type and booking channel lead 25 to 24 at first, then trail 25 to 26.
    stays = [make_stay(n, "2023-06-01", n < 100) for n in range(196)]
    stays += [make_stay(n, "2024-06-01", False) for n in range(196, 204)]
    report = persona_drift(
        spark,
        write_tables(
            tmp_path, customers=list(map(customer, range(204))), bookings=stays
        ),
    )
    assert_same_rows(
        report.select("should_retrain", "prototype_shift").collect(),
        [(False, 25 / 49 - 25 / 51)] * 4,
    )
