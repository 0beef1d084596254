"""Tests for forecast models and support note features, evaluated on held-out data."""

import math
import random
import re
from datetime import date, datetime, time
from itertools import islice, product

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from guestkeep import session
from guestkeep.operators.prototypes import Clustering
from guestkeep.operators.splits import SplitRatios, class_quotas
from guestkeep.operators.word_mixture import fit_word_mixture
from guestkeep.plans.features.forecast import CUTOFF, forecast_dataset
from guestkeep.plans.features.topics import support_log_topics
from guestkeep.plans.marketing import weekly_run
from guestkeep.plans.marketing.targeting import forecast_target_list
from guestkeep.plans.personas.grouping import PERSONAS_FILE, build_persona_features
from guestkeep.plans.training import walk_forward
from guestkeep.plans.training.forecasting import (
    MODEL_FOLDER,
    boosted_churn_forecast,
    logistic_churn_forecast,
    neural_churn_forecast,
    with_probability,
)
from guestkeep.plans.training.walk_forward import forecast_walk_forward
from guestkeep.session import run_concurrently
from guestkeep.sources.tables import BOOKINGS, CUSTOMERS, SUPPORT_LOGS
from tests.samples import RULES, customer, note, write_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    pairwise_auc,
    records,
    read_saved_report,
    stopping_at,
)

SIZES = ["small", "medium", "large", "awkward"]


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize(
    "job", [boosted_churn_forecast, neural_churn_forecast, logistic_churn_forecast]
)
def test_models_meet_days_left_baseline_and_reload(
    spark, request, tmp_path, side_by_side, job, size
):
    data_dirs = {size: request.getfixturevalue(size) for size in SIZES}
    side_by_side(
        lambda job, size: check_forecasts(
            spark, job, size, data_dirs[size], tmp_path / job.__name__ / size
        )
    )


def check_forecasts(spark, job, size, data_dir, tmp_path):
    forecasts = job(spark, data_dir, str(tmp_path))
    expected = run_reference_sql("forecast_dataset", data_dir)
    rows = forecasts.toPandas().merge(
        expected, on=["customer_id", "will_churn"], validate="1:1"
    )
    quotas = class_quotas(
        tuple(int((expected.will_churn == label).sum()) for label in (0, 1)),
        SplitRatios(),
    )
    assert {
        split: tuple(group.groupby("will_churn").size())
        for split, group in rows.groupby("split")
    } == quotas
    assert rows.churn_probability.between(0, 1).all()

    holdout = rows[rows.split != "train"]
    val = rows[rows.split == "val"]
    baseline_auc = pairwise_auc(
        holdout.will_churn, holdout.days_since_last_booking - holdout.churn_threshold
    )
    tolerance = (
        0 if size == "large" else 0.01 + holdout.will_churn.value_counts().min() ** -0.5
    )
    assert (
        pairwise_auc(holdout.will_churn, holdout.churn_probability)
        >= baseline_auc - tolerance
    )
    reported_auc = read_saved_report(tmp_path, "forecast_roc_auc").roc_auc.item()
    assert reported_auc == pytest.approx(
        pairwise_auc(val.will_churn, val.churn_probability)
    )

    inputs = forecast_dataset(spark, data_dir).drop("will_churn")
    if job is boosted_churn_forecast:
        persona_features = build_persona_features(
            inputs, BOOKINGS.read(spark, data_dir).where(f"check_in_date <= '{CUTOFF}'")
        )
        persona = (
            Clustering.load(spark, f"{tmp_path}/{PERSONAS_FILE}")
            .cluster()
            .alias("persona")
        )
        inputs = inputs.join(
            persona_features.select("customer_id", persona), "customer_id"
        )
    rescored = with_probability(
        PipelineModel.load(f"{tmp_path}/{MODEL_FOLDER}"), inputs
    )
    assert_same_rows(
        *(
            df.select("customer_id", "churn_probability").collect()
            for df in (rescored, forecasts)
        )
    )


@pytest.mark.parametrize("size, least_lift", [("medium", 3), ("awkward", 1)])
def test_backtested_target_list_exceeds_minimum_lift(spark, request, size, least_lift):
    data_dir = request.getfixturevalue(size)
    active = run_reference_sql("forecast_dataset", data_dir)
    targets = forecast_target_list(
        spark, data_dir, as_of=datetime.combine(CUTOFF, time(12))
    ).toPandas()
    targets = targets.merge(active, on="customer_id").sort_values("risk_rank")
    assert targets.risk_rank.tolist() == list(range(1, math.ceil(len(active) / 5) + 1))
    assert (
        targets.churn_probability.is_monotonic_decreasing
        and (targets.days_left >= 0).all()
    )
    assert targets.will_churn.mean() > least_lift * active.will_churn.mean()


def test_forecast_raises_without_active_guests(spark, empty):
    with pytest.raises(ValueError, match="Too few guests"):
        boosted_churn_forecast(spark, empty)


def test_bookings_after_the_cutoff_change_only_the_label(spark, awkward, tmp_path):
    cutoff = date(2024, 7, 3)
    tables = {
        name: records(awkward, name)
        for name in ("segment_rules", "customers", "bookings")
    }
    tables["bookings"] = [
        row for row in tables["bookings"] if row["check_in_date"] <= cutoff
    ]
    data_dirs = (awkward, write_tables(tmp_path, **tables))
    full, truncated = (
        forecast_dataset(spark, data_dir, cutoff=cutoff, horizon_days=120)
        for data_dir in data_dirs
    )
    assert_same_rows(
        full.drop("will_churn").collect(), truncated.drop("will_churn").collect()
    )
    assert (
        full.where("will_churn = 1").count() < truncated.where("will_churn = 1").count()
    )


def test_learns_topics_and_sentiment_from_notes(spark, tmp_path):
    # Synthetic notes: even guest ids write about the spa and odd ids about plumbing, and only the first 100 use a
    # word from the sentiment lexicon. Guest 201's topic words come at the end of a very long note.
    rng = random.Random(0)
    topic_words = [
        "sauna massage pool terrace robe lounger".split(),
        "drain pipe boiler valve basin plumber".split(),
    ]

    def make_text(guest_id):
        sentiment_word = (
            ["wonderful", "terrible"][guest_id % 2] if guest_id < 100 else ""
        )
        return f"Desk note: {' '.join(rng.sample(topic_words[guest_id % 2], 4))} {sentiment_word}"

    notes = [
        note(f"{guest_id}/{n}", guest_id, text=make_text(guest_id))
        for guest_id in range(200)
        for n in range(2)
    ]
    notes += [
        note("blank", 200, text=" "),
        note("long", 201, text="the " * 20_000 + make_text(201)),
    ]
    data_dir = write_tables(
        tmp_path, customers=list(map(customer, range(203))), support_logs=notes
    )
    actual = (
        support_log_topics(spark, data_dir, topics=2, stock_word_share=0.5)
        .toPandas()
        .set_index("customer_id")
    )

    spa = actual.loc[range(100, 200, 2)]
    plumbing = actual.loc[range(101, 202, 2)]
    assert {*spa.main_topic, *plumbing.main_topic} == {
        0,
        1,
    } and spa.main_topic.nunique() == 1
    assert (
        plumbing.main_topic.nunique() == 1
        and plumbing.main_topic_words.iloc[0].split()[0] in topic_words[1]
    )
    assert spa.mean_tone.min() > 0.5 and plumbing.mean_tone.max() < -0.5
    assert (spa.complaint_share.max(), plumbing.complaint_share.min()) == (0, 1)
    assert (actual.note_count[200], actual.mean_tone[200], actual.note_count[202]) == (
        1,
        0,
        0,
    )
    assert actual.main_topic[[200, 202]].isna().all()


@pytest.mark.parametrize("size", ["medium", "awkward", "worked_example", "empty"])
def test_note_features_cover_every_customer_and_note(spark, request, size):
    data_dir = request.getfixturevalue(size)
    actual = support_log_topics(spark, data_dir).toPandas()
    expected = run_reference_sql("support_engagement_features", data_dir)
    assert dict(zip(actual.customer_id, actual.note_count)) == dict(
        zip(expected.customer_id, expected.log_count)
    )
    assert actual.mean_tone.dropna().between(-1, 1).all()
    assert actual.filter(regex=r"topic_\d+_share").dropna().sum(
        axis=1
    ).to_numpy() == pytest.approx(1)


def test_note_features_handle_rare_words_and_negation(spark, tmp_path):
    # Synthetic notes with 64,000 distinct filler words, each more frequent than the rare words in the final notes.
    fillers = [
        "zz" + "".join(letters)
        for letters in islice(product("bcdfghjklmnpqrstvw", repeat=4), 64_000)
    ]
    texts = [
        " ".join(fillers[start : start + 40]) for start in range(0, 64_000, 40)
    ] * 2
    texts += [
        "terrible rude dirty",
        "good",
        "not good",
        "wasn't very good",
        "not bad",
        "it did not work",
    ]
    logs = [
        note(str(guest_id), guest_id, text=text) for guest_id, text in enumerate(texts)
    ]
    data_dir = write_tables(
        tmp_path, customers=list(map(customer, range(len(texts)))), support_logs=logs
    )
    actual = (
        support_log_topics(spark, data_dir, data_dir, steps=2)
        .toPandas()
        .sort_values("customer_id")
    )
    complaint, good, not_good, was_not_good, not_bad, did_not_work = actual.mean_tone[
        -6:
    ]
    assert (
        max(complaint, not_good, was_not_good, did_not_work) < -0.5
        and min(good, not_bad) > 0.5
    )
    assert actual.main_topic.notna().all()


def test_topic_model_iteration_counts_all_tokens_in_all_documents(spark):
    documents = spark.range(50_000).selectExpr("array(id % 7, 7 + id) AS words")
    mixture = fit_word_mixture(documents, np.arange(50_007), topics=1, steps=1, seed=0)
    word_probs = np.exp(mixture.log_chances[0])
    assert np.ptp(word_probs[7:]) == 0 and word_probs[0] / word_probs[
        7
    ] == pytest.approx(7143.05 / 1.05)


def test_topics_are_independent_of_partitioning(spark, medium, tmp_path):
    CUSTOMERS.read(spark, medium).write.parquet(CUSTOMERS.path(tmp_path))
    SUPPORT_LOGS.read(spark, medium).repartition(7).write.parquet(
        SUPPORT_LOGS.path(tmp_path)
    )
    expected = support_log_topics(spark, medium).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert_same_rows(support_log_topics(spark, str(tmp_path)).collect(), expected)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_walk_forward_is_accurate_without_data_leakage(spark, medium, tmp_path):
    past_bookings = [
        row for row in records(medium, "bookings") if row["check_in_date"] <= CUTOFF
    ]
    truncated_dir = write_tables(
        tmp_path / "cut", customers=records(medium, "customers"), bookings=past_bookings
    )
    full, truncated = run_concurrently(
        spark,
        lambda: forecast_walk_forward(spark, medium, str(tmp_path)).toPandas(),
        lambda: forecast_walk_forward(
            spark, truncated_dir, cutoffs=(CUTOFF,)
        ).toPandas(),
    )
    assert sorted(map(str, set(full.cutoff_date))) == [
        "2024-01-06",
        "2024-04-05",
        "2024-07-04",
        "2024-10-02",
    ]
    by_risk = full.sort_values(
        ["churn_probability", "customer_id"], ascending=[False, True]
    )
    for _, rows in by_risk.groupby("cutoff_date"):
        top_count = -(-len(rows) // 5)
        assert list(rows.in_top) == [True] * top_count + [False] * (
            len(rows) - top_count
        )
        assert list(set(rows.top_precision)) == [
            pytest.approx(rows.will_churn[:top_count].mean())
        ]

    last_fold = full[full.cutoff_date == CUTOFF].merge(
        run_reference_sql("forecast_dataset", medium), validate="1:1"
    )
    baseline_auc = pairwise_auc(
        last_fold.will_churn,
        last_fold.days_since_last_booking - last_fold.churn_threshold,
    )
    assert (
        pairwise_auc(last_fold.will_churn, last_fold.churn_probability)
        >= baseline_auc - 0.02
    )
    assert dict(zip(last_fold.customer_id, last_fold.churn_probability)) == dict(
        zip(truncated.customer_id, truncated.churn_probability)
    )
    assert len(read_saved_report(tmp_path, "walk_forward")) == 4 * 3


def test_walk_forward_does_not_broadcast_guest_tables(spark, small, executed_plans):
    forecast_walk_forward(spark, small, cutoffs=(CUTOFF,), trees=1)
    joins = re.findall(
        r"(\w+Join) \[customer_id#",
        "\n".join(plan for run in executed_plans.values() for plan in run),
    )
    assert set(joins) == {"SortMergeJoin"}


def test_walk_forward_releases_memory_every_two_periods(spark, awkward, monkeypatch):
    def spy_on(name):
        def wrapper(*args, original=getattr(walk_forward, name)):
            call_batches[-1].append(name)
            return original(*args)

        monkeypatch.setattr(walk_forward, name, wrapper)

    call_batches = [[]]
    spy_on("traits_at")
    spy_on("ranked_by_risk")
    monkeypatch.setattr(
        session, "release_memory", lambda _: call_batches.append([]), raising=False
    )
    forecast_walk_forward(spark, awkward, trees=1)
    feature_calls = ["traits_at"] * 2
    ranking_calls = ["ranked_by_risk"] * 2
    assert call_batches == [
        feature_calls,
        feature_calls,
        ["traits_at"],
        ranking_calls,
        ranking_calls,
        [],
    ]


def test_resumed_weekly_run_matches_uninterrupted_run(spark, medium, tmp_path):
    with stopping_at(weekly_run, "ranked_by_risk"):
        weekly_run.weekly_marketing_run(spark, medium, output_dir=str(tmp_path))
    run_dir = tmp_path / "marketing_runs" / "run_date=2025-01-28"
    assert (run_dir / MODEL_FOLDER).exists() and not (run_dir / "scores").exists()
    resumed, uninterrupted = run_concurrently(
        spark,
        lambda: weekly_run.weekly_marketing_run(
            spark, medium, None, str(tmp_path), datetime(2025, 1, 28, 18)
        ),
        lambda: weekly_run.weekly_marketing_run(spark, medium),
    )
    assert_same_rows(resumed.collect(), uninterrupted.collect())
    assert (
        not (run_dir / "_replaced").exists()
        and len(read_saved_report(run_dir, "persona_profiles")) == 4
    )

    rows = resumed.toPandas().sort_values(
        ["churn_probability", "customer_id"], ascending=[False, True]
    )
    assert list(rows.risk_rank) == list(range(1, len(rows) + 1))
    assert (
        spark.read.parquet(str(run_dir / "target_list")).count()
        == rows.is_target.sum()
        == -(-len(rows) // 5)
    )
    can_churn = rows.days_since_last_booking + 90 > rows.job_category.map(
        {name: days for name, days, *_ in RULES}
    )
    assert (
        rows.churn_probability[can_churn].mean()
        > rows.churn_probability[~can_churn].mean()
    )
