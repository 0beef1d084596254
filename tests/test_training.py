"""Tests for preprocessing and the logistic churn model, checked against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from guestkeep.operators import neighbours
from guestkeep.operators.encoding import CategoryCodes
from guestkeep.operators.logistic import balanced_weights, fit_logistic
from guestkeep.operators.oversampling import Oversampling, generate_synthetic_rows
from guestkeep.plans.training import churn_model
from guestkeep.plans.training.churn_model import (
    churn_model_end_to_end,
    load_model,
    logistic_fit,
    train_churn_model,
    weekly_churn_scoring,
)
from guestkeep.plans.training.preparation import (
    ENCODERS_FILE,
    FEATURE_TYPES,
    approx_minority_neighbours,
    encode_features,
    preprocess_splits,
    read_prepared,
    smote_oversample,
)
from guestkeep.plans.training.reasons import churn_reasons
from guestkeep.plans.training.splitting import (
    read_splits,
    split_saved_master,
    stratified_split,
)
from guestkeep.plans.training.tuning import tune_churn_model
from guestkeep.session import create_small_df
from guestkeep.sources.scratch import materialize
from tests.support import (
    LogisticProblem,
    assert_count_near_mean,
    assert_matches_sql,
    assert_same_rows,
    brute_force_neighbours,
    run_reference_sql,
    pairwise_auc,
    read_saved_report,
    stopping_at,
)

FEATURES = list(FEATURE_TYPES)


@pytest.fixture(params=["small", "medium", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_coefficient_vector(model):
    return np.array([*model.coefficients.values(), model.intercept])


def predict_probabilities(df, coefficients):
    return np.exp(
        -np.logaddexp(
            0, -(df[FEATURES].to_numpy(float) @ coefficients[:-1] + coefficients[-1])
        )
    )


def assert_oversampled(synthetic_df, train_df):
    """Check the row count and that each row lies between a minority row and a top-5 neighbour; return their ranks."""
    class_counts = train_df.is_churned.value_counts()
    minority_df = train_df[train_df.is_churned == class_counts.idxmin()].set_index(
        "customer_id"
    )[FEATURES]
    assert len(synthetic_df) == max(0, 3 * class_counts.max() // 5 - class_counts.min())
    assert (synthetic_df.is_churned == class_counts.idxmin()).all()
    base, neighbour = (
        minority_df.loc[synthetic_df[id_col]].to_numpy(float)
        for id_col in ("base_id", "neighbour_id")
    )
    actual = synthetic_df[FEATURES].to_numpy(float)
    assert (actual >= np.minimum(base, neighbour) - 1e-9).all() and (
        actual <= np.maximum(base, neighbour) + 1e-9
    ).all()
    if "blend" in synthetic_df:
        expected = base + synthetic_df.blend.to_numpy()[:, None] * (neighbour - base)
        assert (
            actual
            == np.where(
                [dtype == "double" for dtype in FEATURE_TYPES.values()],
                expected,
                np.trunc(expected),
            )
        ).all()
    nearest = brute_force_neighbours(
        minority_df.index.to_numpy("int64"), minority_df.to_numpy(float), 5
    )
    ranks = {
        (base_id, neighbour_id): rank for base_id, rank, neighbour_id, _ in nearest
    }
    return [
        ranks[pair] for pair in zip(synthetic_df.base_id, synthetic_df.neighbour_id)
    ]


def to_pandas_lossless(df):
    """Convert to pandas without casting integer IDs to floats when a column contains nulls."""
    return df.toArrow().to_pandas(integer_object_nulls=True)


def test_stratified_split_meets_quotas_and_saves_all_columns(spark, data_dir, tmp_path):
    assignments_df = stratified_split(spark, data_dir, str(tmp_path))
    counts_df = assignments_df.groupBy("split").agg(
        F.count("*"), F.count_if(F.col("is_churned") == 0)
    )
    assert_same_rows(
        counts_df.collect(),
        run_reference_sql("stratified_quotas", data_dir).to_numpy().tolist(),
    )
    saved_df = read_splits(spark, str(tmp_path))
    assert_matches_sql(saved_df.drop("split"), "master_dataset", data_dir)
    assert_same_rows(
        saved_df.select(assignments_df.columns).collect(), assignments_df.collect()
    )
    assert (
        read_saved_report(tmp_path, "split_sizes").customer_count.sum()
        == assignments_df.count()
    )


def test_split_raises_when_master_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="saved master table"):
        split_saved_master(spark, str(tmp_path))


def test_category_codes_sort_by_code_point_and_reject_unseen_values(spark):
    df = create_small_df(
        spark, [("b",), ("b",), ("B",), ("😀",), ("￮",), ("late",)], "kind string"
    )
    encoder = CategoryCodes.fit(df.where("kind <> 'late'"), ["kind"])
    assert encoder.values == {"kind": ["B", "b", "￮", "😀"]}
    with pytest.raises(ValueError, match="unseen in training: kind = 'late'"):
        CategoryCodes.fit(df, ["kind"], F.col("kind") != "late")
    with pytest.raises(PySparkException, match="unseen in training: kind = 'late'"):
        encoder.encode(df).collect()


def test_saved_category_codes_can_be_loaded(spark, small, tmp_path):
    encode_features(spark, small, str(tmp_path))
    assert CategoryCodes.load(spark, f"{tmp_path}/{ENCODERS_FILE}").values == {
        "job_category": [
            "business_traveler",
            "occasional_visitor",
            "vacation_traveler",
        ],
        "value_tier": ["High", "Low", "Medium", "VIP"],
    }


def test_smote_oversamples_full_dataset(spark, data_dir, tmp_path, as_if_large):
    synthetic_df = smote_oversample(spark, data_dir, str(tmp_path)).toPandas()
    train_df = run_reference_sql("model_features", data_dir)
    ranks = assert_oversampled(synthetic_df, train_df)
    assert sorted(synthetic_df.sample_no) == list(range(1, len(synthetic_df) + 1))
    assert synthetic_df.blend.between(0, 1, inclusive="left").all()
    assert_count_near_mean((synthetic_df.blend < 0.5).sum(), len(synthetic_df) / 2)
    for rank in range(1, 6):
        assert_count_near_mean(ranks.count(rank), len(synthetic_df) / 5)
    assert pd.read_parquet(tmp_path / "oversampled").is_synthetic.tolist().count(
        False
    ) == len(train_df)


def _make_binary_class_frame(spark, sizes):
    return spark.range(sum(sizes)).withColumns(
        {"label": (F.col("id") >= sizes[0]).cast("int"), "x": F.col("id") * 1.5}
    )


@pytest.mark.parametrize(
    "sizes, added", [((2070, 921), 321), ((100, 70), 0), ((6, 500), 294), ((3, 3), 0)]
)
def test_oversampling_reaches_target_ratio_regardless_of_partitioning(
    spark, sizes, added
):
    df = _make_binary_class_frame(spark, sizes)
    synthetic_rows, repartitioned_rows = (
        generate_synthetic_rows(
            input_df, ["x"], "label", "id", sizes, Oversampling(), 42
        ).collect()
        for input_df in (df, df.repartition(5))
    )
    assert [row.label for row in synthetic_rows] == [int(np.argmin(sizes))] * added
    assert sorted(synthetic_rows) == sorted(repartitioned_rows)


def test_oversampling_raises_with_fewer_than_five_minority_neighbours(spark):
    with pytest.raises(ValueError, match="minority"):
        generate_synthetic_rows(
            _make_binary_class_frame(spark, (100, 5)),
            ["x"],
            "label",
            "id",
            (100, 5),
            Oversampling(),
            42,
        )


def test_preprocessing_preserves_real_rows_and_oversamples_only_train_split(
    spark, data_dir
):
    prepared_df = preprocess_splits(spark, data_dir)
    real_df = prepared_df.where(
        "NOT is_synthetic AND base_id IS NULL AND neighbour_id IS NULL"
    )
    assert_matches_sql(
        real_df.select("customer_id", "is_churned", *FEATURES),
        "model_features",
        data_dir,
    )
    synthetic_df = prepared_df.where("is_synthetic").toPandas()
    assert (
        synthetic_df.customer_id.isna().all() and (synthetic_df.split == "train").all()
    )
    assert_oversampled(synthetic_df, real_df.where("split = 'train'").toPandas())


def test_approximate_neighbours_have_high_recall_with_fewer_cell_probes(
    spark, large, monkeypatch
):
    def count_probes(points_df, *args, original_fn=neighbours._visit_other_cells):
        probe_counts.append(
            points_df.where("travels").selectExpr("explode(visits)").count()
        )
        return original_fn(points_df, *args)

    probe_counts = []
    monkeypatch.setattr(neighbours, "_visit_other_cells", count_probes)
    approx_minority_neighbours(spark, large, exact_share=1)
    minority_df = (
        run_reference_sql("model_features", large)
        .query("is_churned == 1")
        .set_index("customer_id")[FEATURES]
    )
    exact_neighbours = brute_force_neighbours(
        minority_df.index.to_numpy(), minority_df.to_numpy(float), 5
    )
    kth_distances = {
        customer_id: distance
        for customer_id, rank, _, distance in exact_neighbours
        if rank == 5
    }
    approx_df = approx_minority_neighbours(spark, large).toPandas()
    diffs = minority_df.loc[approx_df.customer_id].to_numpy(float) - minority_df.loc[
        approx_df.neighbour_id
    ].to_numpy(float)
    assert (
        len(approx_df.drop_duplicates(["customer_id", "neighbour_id"]))
        == len(approx_df)
        == len(exact_neighbours)
    )
    assert (approx_df.customer_id != approx_df.neighbour_id).all()
    assert approx_df.distance.to_numpy() == pytest.approx(np.linalg.norm(diffs, axis=1))
    assert (
        approx_df.distance <= approx_df.customer_id.map(kth_distances) + 1e-9
    ).mean() > 0.95
    assert probe_counts[1] < probe_counts[0] / 2


def test_logistic_fit_minimises_objective(spark, data_dir, tmp_path):
    df = run_reference_sql("model_features", data_dir)
    problem = LogisticProblem(df[FEATURES], df.is_churned)
    coefficients = dict(logistic_fit(spark, data_dir, str(tmp_path)).collect())
    assert list(coefficients) == [*FEATURES, "intercept"]
    assert problem.objective(list(coefficients.values())) <= problem.objective(
        problem.minimiser()
    ) * (1 + 1e-6)
    assert get_coefficient_vector(load_model(spark, str(tmp_path))[0]).tolist() == list(
        coefficients.values()
    )


@pytest.mark.parametrize("factor, label", [(1e3, 0), (1e5, 0), (1e5, 1)])
def test_logistic_fit_converges_with_extreme_outlier(spark, medium, factor, label):
    df = run_reference_sql("model_features", medium).astype(
        dict.fromkeys(FEATURES, float)
    )
    scaled_cols = [
        name
        for name in FEATURES
        if name.startswith(("frequency", "total", "monetary_total", "engagement"))
    ]
    df.loc[df.customer_id == 1, scaled_cols] *= factor
    df.loc[df.customer_id == 1, "is_churned"] = label
    weights = balanced_weights(tuple(np.bincount(df.is_churned)))
    model = fit_logistic(
        materialize(spark.createDataFrame(df).repartition(3)),
        FEATURES,
        "is_churned",
        weights,
    )
    problem = LogisticProblem(df[FEATURES], df.is_churned)
    assert problem.objective(get_coefficient_vector(model)) <= problem.objective(
        problem.minimiser()
    ) * (1 + 1e-5)


def test_logistic_fit_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both classes"):
        fit_logistic(
            _make_binary_class_frame(spark, (9, 0)),
            ["x"],
            "label",
            balanced_weights((9, 0)),
        )


def test_model_fits_only_train_split_and_meets_recency_baseline(
    spark, data_dir, tmp_path
):
    scored_df = (
        train_churn_model(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("customer_id")
    )
    prepared_df = to_pandas_lossless(read_prepared(spark, str(tmp_path)))
    train_df = prepared_df[prepared_df.split == "train"]
    real_df = prepared_df[~prepared_df.is_synthetic]
    scored_df = scored_df.loc[real_df.customer_id.tolist()]
    optimal_coefs = LogisticProblem(train_df[FEATURES], train_df.is_churned).minimiser()
    assert scored_df.churn_probability.to_numpy() == pytest.approx(
        predict_probabilities(real_df, optimal_coefs), abs=1e-3
    )
    assert (scored_df.predicted == (scored_df.churn_probability > 0.5)).all()

    val_df = scored_df[scored_df.split == "val"]
    model_auc = pairwise_auc(val_df.is_churned, val_df.churn_probability)
    baseline_auc = pairwise_auc(
        val_df.is_churned, real_df[real_df.split == "val"].recency_days
    )
    assert model_auc >= baseline_auc - val_df.is_churned.value_counts().min() ** -0.5
    assert read_saved_report(tmp_path, "model_metrics").roc_auc.item() == pytest.approx(
        model_auc
    )
    assert read_saved_report(tmp_path, "confusion_matrix").customer_count.sum() == len(
        val_df
    )
    roc_df = read_saved_report(tmp_path, "roc_curve").sort_values("point_no")
    assert np.trapezoid(roc_df.tpr, roc_df.fpr) == pytest.approx(model_auc)


def test_end_to_end_run_resumes_from_incomplete_stage(
    spark, medium, tmp_path, monkeypatch
):
    baseline_rows = churn_model_end_to_end(spark, medium).collect()
    quotas = run_reference_sql("stratified_quotas", medium).set_index("split")
    assert {row.split for row in baseline_rows} == {"val", "test"}
    for row in baseline_rows:
        assert (
            row.tp + row.fp + row.fn + row.tn
            == row.customer_count
            == quotas.customer_count[row.split]
        )
        assert (
            row.tp + row.fn
            == row.churned_count
            == row.customer_count - quotas.active_count[row.split]
        )
        assert row.roc_auc > 0.9

    with stopping_at(churn_model, "fit_logistic"):
        churn_model_end_to_end(spark, medium, str(tmp_path))
    for completed_stage in (
        "master_dataset",
        "split_saved_master",
        "prepare_saved_splits",
    ):
        monkeypatch.setattr(
            churn_model,
            completed_stage,
            lambda *_, **__: pytest.fail("A finished stage ran again"),
        )
    assert_same_rows(
        churn_model_end_to_end(spark, medium, str(tmp_path)).collect(), baseline_rows
    )
    with pytest.raises(ValueError, match="other settings"):
        churn_model_end_to_end(spark, medium, str(tmp_path), seed=7)


def test_tuning_saves_and_reports_test_auc_for_best_trial_only(spark, medium, tmp_path):
    trials = (
        tune_churn_model(spark, medium, str(tmp_path))
        .toPandas()
        .set_index("trial_no")
        .sort_index()
    )
    (best_trial,) = trials[trials.is_best].itertuples()
    assert len(trials.drop_duplicates(["penalty", "churned_weight_factor"])) == 10
    assert best_trial.val_log_loss == trials.val_log_loss.min() < trials.val_log_loss[0]
    assert trials.test_roc_auc.notna().tolist() == trials.is_best.tolist()

    prepared_df = read_prepared(spark, str(tmp_path)).toPandas()
    prepared_df["p"] = predict_probabilities(
        prepared_df, get_coefficient_vector(load_model(spark, str(tmp_path))[0])
    )
    val_df, test_df = (
        prepared_df[prepared_df.split == split] for split in ("val", "test")
    )
    assert best_trial.val_log_loss == pytest.approx(
        -np.log(val_df.p.where(val_df.is_churned == 1, 1 - val_df.p)).mean()
    )
    assert best_trial.test_roc_auc == pytest.approx(
        pairwise_auc(test_df.is_churned, test_df.p)
    )


def test_churn_reasons_are_top_log_odds_contributions(spark, awkward, tmp_path):
    coefficients = (
        logistic_fit(spark, awkward, str(tmp_path)).toPandas().coefficient.to_numpy()
    )
    df = run_reference_sql("model_features", awkward).set_index("customer_id")
    contributions = ((df[FEATURES] - df[FEATURES].mean()) * coefficients[:-1])[
        predict_probabilities(df, coefficients) > 0.5
    ]
    expected = {
        (customer_id, rank, feature): contribution
        for customer_id, row in contributions.iterrows()
        for rank, (feature, contribution) in enumerate(
            row[row > 0].nlargest(3).items(), start=1
        )
    }
    actual = churn_reasons(spark, awkward, str(tmp_path)).collect()
    assert {
        (r.customer_id, r.reason_rank, r.feature): r.log_odds_added for r in actual
    } == pytest.approx(expected)
    assert len(actual) == len(expected) > 0
