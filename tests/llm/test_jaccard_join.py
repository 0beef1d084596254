"""Tests for the near-duplicate Jaccard join, checked against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from guestkeep.llm import components, jaccard_join
from guestkeep.llm.count_tree import CountTree
from guestkeep.llm.jaccard_join import drop_near_copies, find_near_duplicates
from guestkeep.llm.shingles import ShingleSets
from guestkeep.session import create_small_df
from guestkeep.sources.scratch import materialize
from tests.llm.support import (
    assert_passed_through,
    assert_same_multiset,
    make_documents_df,
    with_colliding_columns,
    words,
)


def shingles_of(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[n : n + width]) for n in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force(rows, width, percent):
    shingle_sets = {doc_id: shingles_of(text, width) for doc_id, text in rows}
    component_by_id, link_counts = {
        doc_id: {doc_id} for doc_id in shingle_sets
    }, dict.fromkeys(shingle_sets, 0)
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 100 * (overlap := len(set_a & set_b)) >= percent * (
            len(set_a) + len(set_b) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if component_by_id[a] is not component_by_id[b]:
                merged = component_by_id[a] | component_by_id[b]
                component_by_id |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(component_by_id[doc_id]),
            link_counts[doc_id],
        )
        for doc_id in shingle_sets
    ]


def apply_random_edits(rng, tokens, edit_count):
    tokens = list(tokens)
    for _ in range(edit_count):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return tokens


def make_near_duplicate_groups(seed):
    """Generate near-threshold groups at many text lengths, a long chain, and a skewed group with a third of the rows."""
    rng, texts = random.Random(seed), []
    for length in (1, 2, 4, 9, 12, 20, 45, 90, 100, 190, 400, 1500):
        base = words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 40))
            for _ in range(12)
        ]
        texts += [
            base[: length * prefix_percent // 100]
            for prefix_percent in (79, 82, 89, 92)
        ]
    chain = words(rng, 500)
    texts += [chain[start : start + 100] for start in range(0, 400, 4)]
    skewed_base = words(rng, 120)
    texts += [
        apply_random_edits(rng, skewed_base, rng.randint(0, 3))
        for _ in range(len(texts) // 2)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "width, percent, page_sets, count_links",
    [
        (3, 90, 4, False),
        (5, 80, 4, False),
        (5, 80, 16, True),
        (1, 50, 256, True),
        (2, 100, 256, True),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, as_if_large, side_by_side, width, percent, page_sets, count_links
):
    def check(width, percent, page_sets, count_links):
        rows = make_near_duplicate_groups(percent)
        actual = find_near_duplicates(
            make_documents_df(spark, rows),
            width,
            percent,
            page_sets=page_sets,
            count_links=count_links,
        )
        assert_same_multiset(
            actual.collect(),
            [row[: 3 + count_links] for row in brute_force(rows, width, percent)],
        )

    side_by_side(check)


@pytest.mark.parametrize("percent", [30, 80, 90, 99])
def test_signature_overlap_exceeds_slack_at_exact_threshold(percent):
    for union_size in range(1, 260):
        overlap = -(-union_size * percent // 100)
        for left_only_count in {0, (union_size - overlap) // 2}:
            tokens = [f"{union_size}-{n}" for n in range(union_size)]
            shingle_sets = ShingleSets.of_texts(
                pa.array(
                    [
                        " ".join(tokens[: overlap + left_only_count]),
                        " ".join(tokens[left_only_count:]),
                    ]
                ),
                1,
            )
            signature_pairs = [
                (slack, *signatures.to_pylist())
                for _, slack, _, signatures in shingle_sets.signatures(percent)
                if len(signatures) == 2
            ]
            assert any(
                len(set(left) & set(right)) > slack
                for slack, left, right in signature_pairs
            )


def test_count_tree_finds_each_candidate_pair_once_and_prunes_bounding_boxes(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 60, (16, 8)).repeat(64, axis=0) + rng.integers(
        0, 4, (1024, 8)
    )
    overlap_bounds = np.minimum(points[:, None], points).sum(axis=2)
    sizes = points.sum(axis=1)
    expected = np.argwhere(
        np.triu(
            100 * overlap_bounds >= 95 * (sizes[:, None] + sizes - overlap_bounds), 1
        )
    )
    tree = CountTree(points, np.arange(1024))
    leaf_comparisons = []
    original_nonzero = np.nonzero
    monkeypatch.setattr(
        np, "nonzero", lambda mask: leaf_comparisons.append(1) or original_nonzero(mask)
    )
    actual = np.hstack([np.stack(pairs) for pairs in tree.candidates(tree, 95)])
    assert_same_multiset(np.sort(actual.T).tolist(), expected.tolist())
    assert len(leaf_comparisons) < 16 * 17 / 4


def test_shared_passage_produces_no_candidate_blocks(spark):
    rng = random.Random(4)
    passage = words(rng, 60)
    rows = [(n, n, " ".join(words(rng, 140) + passage)) for n in range(600)]
    texts = create_small_df(spark, rows, "id bigint, variant bigint, text string")
    assert jaccard_join._assign_blocks(
        materialize(jaccard_join._compute_signatures(texts, 5, 80))
    ).isEmpty()


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    def join_pages_spy(paged, *args, join_pages=jaccard_join._join_pages):
        comparison_counts.append(paged.selectExpr("explode(others)").count())
        return join_pages(paged, *args)

    comparison_counts = []
    text = " ".join(words(random.Random(6), 60))
    monkeypatch.setattr(jaccard_join, "_join_pages", join_pages_spy)
    actual = find_near_duplicates(
        make_documents_df(spark, [(n, f"{text} {n}") for n in range(3000)]),
        page_sets=32,
    )
    assert_same_multiset(
        actual.select("doc_id", "component_id").collect(), [(n, 0) for n in range(3000)]
    )
    assert sum(comparison_counts) < 3 * 3000


def test_deduplicates_edge_case_rows(spark):
    long_text = " ".join(f"w{n}" for n in range(150_000))
    ten_shingle_text = "a b c d e f g h i j k l"
    # Input doc_id and text, followed by the expected shingle count, component id and link count.
    cases = [
        (1, None, 0, 1, 0),
        (2, " \n", 0, 2, 0),
        (3, "Two  WORDS", 1, 3, 3),
        (None, "two words", 1, 3, 3),
        (4, "two\twords ", 1, 3, 3),
        (4, "two\twords ", 1, 3, 3),
        (4, "another text under a used id", 4, 4, 0),
        (5, "É", 1, 5, 0),
        (6, "é", 1, 6, 0),
        (7, ten_shingle_text, 10, 7, 1),
        (8, ten_shingle_text[:-2], 9, 7, 1),
        (9, ten_shingle_text[4:], 8, 9, 0),
        (11, long_text, 149_998, 10, 1),
        (10, f"first {long_text}", 149_999, 10, 1),
        (12, "sent twice", 1, 12, 1),
        (12, "sent twice", 1, 12, 1),
    ]
    docs = with_colliding_columns(
        make_documents_df(spark, [case[:2] for case in cases]),
        "n_links",
        "size",
        "node",
    )
    actual = find_near_duplicates(docs, 3, 90, count_links=True)
    assert_same_multiset(
        actual.collect(),
        [(doc_id, *expected_values) for doc_id, _, *expected_values in cases],
    )
    deduplicated = drop_near_copies(docs, 3, 90).collect()
    assert_same_multiset(
        [row[:2] for row in deduplicated],
        {case[:2] for case in cases if case[0] == case[3]},
    )
    assert_passed_through(deduplicated)


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_converges_quickly_on_long_chains(spark, monkeypatch):
    shuffled_nodes = random.Random(5).sample(range(1000, 2000), 1000)
    materialize_calls = []
    edges = [
        (max(pair), min(pair))
        for path in (range(1000), shuffled_nodes)
        for pair in zip(path, path[1:])
    ]
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: materialize_calls.append(1) or materialize(df),
    )
    roots = components.connected_components(
        create_small_df(spark, edges, "node bigint, lower bigint")
    ).collect()
    assert_same_multiset(
        roots, [(node, node // 1000 * 1000) for node in range(2000) if node % 1000]
    )
    assert len(materialize_calls) <= 2 * 16
