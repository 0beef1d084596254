"""Tests for exact deduplication, with texts that are distinguished at each refinement stage."""

from guestkeep.llm.exact_copies import (
    _group_duplicates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    assert_passed_through,
    assert_same_multiset,
    make_documents_df,
    with_colliding_columns,
)

LONG_TEXT = "word " * 200_000
# Input doc_id and text, followed by the expected keep_id, group_size and kept flag.
CASES = [
    (7, "a b", 3, 3, False),
    (3, "a \t\r\n\x0b\x0cb", 3, 3, True),
    (None, "a\nb", 3, 3, False),
    (8, " a b", 8, 1, True),
    (9, "a\xa0b", 9, 1, True),
    (10, "A b", 10, 1, True),
    (12, None, 11, 2, False),
    (11, "", 11, 2, True),
    (13, "\n\n", 13, 1, True),
    (20, LONG_TEXT + "x", 20, 2, True),
    (21, LONG_TEXT + "y", 21, 1, True),
    (22, LONG_TEXT + " x", 20, 2, False),
    (30, "sent twice", 30, 2, True),
    (30, "sent twice", 30, 2, False),
    (7, "another text under a used id", 7, 1, True),
    (None, "the only one without an id", None, 1, True),
]


def test_deduplicates_edge_case_rows(spark, as_if_large):
    docs = with_colliding_columns(
        make_documents_df(spark, [case[:2] for case in CASES]), "kept", "Keep_Id"
    )
    actual = find_exact_duplicates(docs).collect()
    expected = [(doc_id, *expected_values) for doc_id, _, *expected_values in CASES]
    assert_same_multiset(
        [(row.doc_id, row.keep_id, row.group_size, row.kept) for row in actual],
        expected,
    )
    deduplicated = drop_exact_duplicates(docs).collect()
    assert_same_multiset(
        [row[:2] for row in deduplicated], [case[:2] for case in CASES if case[-1]]
    )
    assert_passed_through(actual + deduplicated)


def test_hashes_only_texts_with_matching_length_and_prefix(spark):
    docs = make_documents_df(
        spark, enumerate(["abc1", "abc2", "abd3", "abc longer", "xyz", "xyz"])
    )
    _, hashed = _group_duplicates(docs, "doc_id", "text", prefix_chars=3)
    assert sorted(row.id for row in hashed.collect()) == [0, 1, 4, 5]


def test_handles_skewed_duplicate_group(spark, as_if_large):
    actual = find_exact_duplicates(
        make_documents_df(
            spark, [(n, f"text {n}" if n % 3 else "copy") for n in range(6000)]
        )
    ).collect()
    assert_same_multiset(
        actual,
        [(n, n, 1, True) if n % 3 else (n, 0, 2000, n == 0) for n in range(6000)],
    )


def test_deduplicates_heavily_repeated_row_without_window(
    spark, as_if_large, executed_plans
):
    rows = [(n, f"text {n}") if n % 3 else (None, "copy") for n in range(6000)]
    actual = (
        find_exact_duplicates(make_documents_df(spark, rows))
        .where("doc_id IS NULL")
        .collect()
    )
    assert_same_multiset(actual, [(None, None, 2000, n == 0) for n in range(2000)])
    assert_same_multiset(
        drop_exact_duplicates(make_documents_df(spark, rows)).collect(), set(rows)
    )
    assert not any(
        "Window" in plan for plans in executed_plans.values() for plan in plans
    )


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
