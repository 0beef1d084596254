"""Tests for sequence packing against a reference best-fit implementation, and for packing plan invariants."""

import random

import pytest
from pyspark.errors import PySparkException

from guestkeep.llm.packing import (
    SEQUENCE_LENGTHS,
    best_fit,
    fill_sequences,
    pack_sequences,
    training_costs,
)
from guestkeep.llm.queries import packed_sequences, token_counts
from guestkeep.session import create_small_df
from tests.llm.support import assert_same_multiset, with_colliding_columns

COUNTS_SCHEMA = "doc_id bigint, n_tokens int"


def reference_best_fit(sizes, costs):
    bins = []
    for size in sizes:
        if not (
            candidate_bins := [
                entry for entry in bins if sum(entry[1]) + size <= entry[0]
            ]
        ):
            bins += (
                candidate_bins := [
                    (
                        min(
                            (n for n in costs if n >= size), key=lambda n: costs[n] / n
                        ),
                        [],
                    )
                ]
            )
        min(candidate_bins, key=lambda entry: entry[0] - sum(entry[1]))[1].append(size)
    return [
        (min((n for n in costs if n >= sum(item_sizes)), key=costs.get), item_sizes)
        for _, item_sizes in bins
    ]


def assert_valid_sequences(plan, lengths):
    for _, pieces in (
        plan.dropna(subset="sequence_id")
        .sort_values("sequence_offset")
        .groupby("sequence_id")
    ):
        assert list(pieces.sequence_offset) == list(
            pieces.n_tokens.cumsum() - pieces.n_tokens
        )
        assert set(pieces.sequence_length) == {
            min(n for n in lengths if n >= pieces.n_tokens.sum())
        }


def test_best_fit_worked_example():
    # Length 8 is the cheapest per token. The 11-token piece needs length 16, and the last sequence shrinks from 8 to 4.
    sequence_ids, offsets, lengths = best_fit([11, 6, 5, 3, 2], {4: 6, 8: 9, 16: 20})
    assert (list(sequence_ids), list(offsets), list(lengths)) == (
        [0, 1, 0, 2, 1],
        [0, 0, 11, 0, 6],
        [16, 8, 4],
    )


@pytest.mark.parametrize("seed", range(20))
def test_best_fit_matches_reference_implementation(seed):
    rng = random.Random(seed)
    costs = {
        length: length * rng.uniform(0.5, 2) for length in rng.sample(range(5, 100), 3)
    }
    sizes = sorted((rng.randint(1, max(costs)) for _ in range(120)), reverse=True)
    sequence_ids, _, lengths = best_fit(sizes, costs)
    actual = [
        (
            length,
            [
                size
                for size, sequence_id in zip(sizes, sequence_ids)
                if sequence_id == n
            ],
        )
        for n, length in enumerate(lengths)
    ]
    assert actual == reference_best_fit(sizes, costs)


def test_edge_case_rows_under_any_partitioning(spark):
    rows = [(1, None), (2, 0), (3, -4), (None, 5), (4, 16), (5, 1_003), (6, 7), (6, 7)]
    rows += [(n, 3) for n in range(10, 99)]
    docs = with_colliding_columns(
        create_small_df(spark, rows, COUNTS_SCHEMA), "copy", "total"
    )
    costs = training_costs([4, 8, 16])
    plan, repartitioned_plan = (
        pack_sequences(df, costs, shard_pieces=40) for df in (docs, docs.repartition(5))
    )
    expected = [(n, 0, 0, 0) for n in (1, 2, 3)] + [
        (None, 0, 0, 5),
        (4, 0, 0, 16),
        (6, 0, 0, 7),
        (6, 1, 0, 7),
    ]
    expected += [(5, 0, start, min(16, 1_003 - start)) for start in range(0, 1_003, 16)]
    assert_same_multiset(
        [row[:4] for row in plan.collect()],
        expected + [(n, 0, 0, 3) for n in range(10, 99)],
    )
    assert_same_multiset(plan.collect(), repartitioned_plan.collect())
    plan = plan.toPandas()
    assert list(plan.sequence_id.isna()) == list(plan.n_tokens == 0)
    assert_valid_sequences(plan, costs)
    assert pack_sequences(create_small_df(spark, [], COUNTS_SCHEMA)).collect() == []


def test_filled_sequences_preserve_all_document_tokens(spark):
    tokens_by_doc = {
        n: list(range(100 * n, 100 * n + size))
        for n, size in enumerate([0, 3, 5, 8, 19, 2])
    }
    docs = create_small_df(
        spark, tokens_by_doc.items(), "doc_id bigint, tokens array<int>"
    )
    plan = pack_sequences(
        docs.union(docs).selectExpr("doc_id", "size(tokens) AS n_tokens"),
        training_costs([4, 8]),
    )
    sequences_by_id = {
        row.sequence_id: row for row in fill_sequences(plan, docs, padding=-1).collect()
    }
    for doc_id, _, start, size, sequence_id, length, offset in plan.dropna().collect():
        _, tokens, piece_starts = sequences_by_id[sequence_id]
        assert tokens[offset:][:size] == tokens_by_doc[doc_id][start:][:size]
        assert len(tokens) == length and offset in piece_starts
    assert (
        sum(token >= 0 for row in sequences_by_id.values() for token in row.tokens)
        == 2 * 37
    )
    with pytest.raises(PySparkException, match="Document 4 lacks"):
        fill_sequences(plan, docs.where("doc_id <> 4"), padding=-1).collect()


def test_job_packs_all_tokens_with_little_padding(spark, medium):
    plan = packed_sequences(spark, medium).toPandas()
    counts = token_counts(spark, medium).select("doc_id", "n_tokens").collect()
    assert plan.groupby("doc_id").n_tokens.sum().to_dict() == dict(counts)
    assert_valid_sequences(plan, SEQUENCE_LENGTHS)
    lengths = plan.groupby("sequence_id").sequence_length.first()
    assert plan.n_tokens.sum() / lengths.sum() > 0.99 and lengths.nunique() >= 3
