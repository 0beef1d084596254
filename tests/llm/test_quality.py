"""Tests for the line CRF against brute-force enumeration, and for the quality classifier on held-out documents."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from guestkeep.llm.line_crf import LineCrf, LineBatch, forward_backward
from guestkeep.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from guestkeep.llm.queries import train_quality_model, quality_scores, read_table
from guestkeep.session import create_small_df
from tests.llm.support import (
    assert_passed_through,
    assert_same_multiset,
    make_documents_df,
    junk,
    prose,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    docs = [
        (n, prose(rng) if n % 4 else f"{prose(rng, 1)}\n{junk(rng, 6)}")
        for n in range(400)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(402)]
    return make_documents_df(spark, [*docs, (400, None), (None, "x")]), create_small_df(
        spark, [*labels, (None, 1), (1, None)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled)


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force_enumeration(coupling):
    offsets = np.array([0, 0, 1, 7, 7, 10])
    emissions = np.random.default_rng(1).normal(0, 2, 10)
    marginals = []
    expected_agreements = 0
    log_partition = 0
    for doc_emissions in filter(len, np.split(emissions, offsets)):
        labellings = np.array(list(product([0, 1], repeat=len(doc_emissions))))
        agreements = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
        weights = np.exp(labellings @ doc_emissions + coupling * agreements)
        marginals += list(weights @ labellings / weights.sum())
        expected_agreements += weights @ agreements / weights.sum()
        log_partition += np.log(weights.sum())
    actual = forward_backward(emissions, coupling, offsets)
    assert [*actual[0], *actual[1:]] == pytest.approx(
        [*marginals, expected_agreements, log_partition]
    )


def test_lines_are_labelled_and_weighted_by_length(spark, model):
    rng = random.Random(2)
    good_text, bad_text = prose(rng, 5), junk(rng, 3)
    actual = score_quality(
        make_documents_df(spark, [(1, f"{good_text}\n\n{bad_text}\n{prose(rng, 5)}")]),
        model,
    ).first()
    assert actual.bad_lines == [6, 7, 8]
    assert actual.score == pytest.approx(1 - len(bad_text) / len(actual.text), abs=0.04)


def test_line_probability_depends_on_adjacent_lines(model):
    rng = random.Random(3)
    lines = LineBatch.of_texts(
        pa.array(
            [
                f"{make_text(rng, 1)}\nSee | more\n{make_text(rng, 1)}"
                for make_text in (prose, junk)
            ]
        )
    )
    marginals = model.good_chances(lines.features, lines.offsets)
    assert marginals[1] > marginals[4] + 0.1


def test_edge_case_rows(spark, model):
    rng = random.Random(4)
    clean_text = prose(rng)
    rejected = [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, f"{prose(rng, 3000)}\n{junk(rng, 9000)}"),
    ]
    accepted = [
        (None, clean_text),
        (5, clean_text),
        (5, clean_text),
        (6, f"{junk(rng, 300)}\n{prose(rng, 20_000)}"),
    ]
    docs = with_colliding_columns(
        make_documents_df(spark, rejected + accepted), "score"
    )
    scores = {row.doc_id: row.score for row in score_quality(docs, model).collect()}
    assert [scores[n] for n in (1, 2, 3)] == [0, 0, 0] and all(
        0 <= score <= 1 for score in scores.values()
    )
    actual = filter_by_quality_score(docs, model).collect()
    assert_same_multiset(
        [(*row[:2], row.score) for row in actual], [(*row, "score") for row in accepted]
    )
    assert_passed_through(actual)
    assert filter_by_quality_score(make_documents_df(spark, []), model).collect() == []


def test_model_fit_without_labels_accepts_all_non_empty_documents(spark, labelled):
    untrained_model = fit_quality_model(
        labelled[0], create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert filter_by_quality_score(labelled[0], untrained_model).count() == 401


def test_training_sample_is_bounded_and_contains_whole_documents(labelled, monkeypatch):
    monkeypatch.setattr(
        LineCrf, "fit", lambda features, offsets, is_good: np.diff(offsets)
    )
    assert 48 <= len(fit_quality_model(*labelled, max_documents=50)) <= 50
    line_counts = fit_quality_model(*labelled, max_lines=100)
    assert 93 < line_counts.sum() <= 100 and set(line_counts) <= {0, 4, 7}


def test_held_out_accuracy(spark, medium):
    scored = (
        quality_scores(spark, medium)
        .join(read_table(spark, medium, "labels"), "doc_id")
        .toPandas()
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, medium, tmp_path):
    read_table(spark, medium, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    read_table(spark, medium, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert train_quality_model(spark, str(tmp_path)) == train_quality_model(
        spark, medium
    )
