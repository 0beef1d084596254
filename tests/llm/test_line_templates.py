"""Tests that boilerplate template lines are removed and prose is preserved."""

import random

import duckdb
import pytest

from guestkeep import session
from guestkeep.llm import line_templates
from guestkeep.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_templates,
)
from guestkeep.llm.queries import TEXTS_WITHOUT_TEMPLATES_SQL
from tests.llm.support import (
    assert_passed_through,
    assert_same_multiset,
    make_documents_df,
    prose,
    with_colliding_columns,
    words,
)


def unchanged_ids(spark, texts):
    """Assert that Spark matches the reference SQL and return the IDs of documents with no dropped lines."""
    docs = make_documents_df(spark, enumerate(texts))
    actual = drop_template_lines(docs).collect()
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", docs.toArrow())
            .sql(TEXTS_WITHOUT_TEMPLATES_SQL)
            .fetchall()
        )
    assert_same_multiset(actual, expected)
    return sorted(row.doc_id for row in actual if not row.dropped_lines)


def test_variable_fields_are_generalised(spark, as_if_large):
    rng = random.Random(0)
    days = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
    # The trailing lines map to the same parse tree leaf but have nothing else in common.
    bodies = [
        f"{prose(rng)}\n\nIt was {' '.join(words(rng, 4))}\n{n} 2{n}" for n in range(90)
    ]
    rows = []
    for n, body in enumerate(bodies):
        name = "".join(words(rng, 3))
        byline = (
            f"{name} on {days[n % 7]} in the forum"
            if n % 2
            else f"our own team for {name} readers"
        )
        rows.append(
            (
                n,
                f"Posted by {byline}\n{body}\n  {n} comments,\twrite to {name}@example.com\r",
            )
        )
    assert_same_multiset(
        find_recurring_templates(make_documents_df(spark, rows)).collect(),
        [
            ("Posted by <*> on <*> in the forum", 45),
            ("Posted by our own team for <*> readers", 45),
            ("<*> comments, write to <*>", 90),
        ],
    )
    cleaned = drop_template_lines(
        make_documents_df(spark, rows), keep_first=False
    ).collect()
    assert_same_multiset(cleaned, [(n, body, 2) for n, body in enumerate(bodies)])


def test_matches_sql_with_leaves_split_across_tasks_and_tokens_near_thresholds(
    spark, as_if_large
):
    rng = random.Random(2)

    def make_line():
        prefix = rng.choices(
            ["Hot leaf", "12 34", "Rare leaf", f"Leaf {rng.choice('abcdefgh')}"],
            [20, 6, 1, 4],
        )[0]
        tokens = [
            rng.choices(["on", "at", "7", *words(rng, 1)], [4, 4, 4, 9])[0]
            for _ in range(rng.randint(0, 7))
        ]
        return " ".join([prefix, *tokens])

    docs = make_documents_df(
        spark, [(n, "\n".join(make_line() for _ in range(8))) for n in range(1000)]
    )
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", docs.toArrow())
            .sql(TEXTS_WITHOUT_TEMPLATES_SQL)
            .fetchall()
        )
    assert 2000 < sum(dropped for *_, dropped in expected) < 6000
    assert_same_multiset(drop_template_lines(docs).collect(), expected)


def test_frequent_line_does_not_mask_template_in_same_leaf(spark):
    rng = random.Random(4)
    # The bylines and names are synthetic.
    texts = [
        f"Posted by {''.join(words(rng, 3))} on Monday in the forum"
        for _ in range(1000)
    ]
    texts += ["Posted by the staff of our own site"] * 5000
    texts += [f"Posted by {' '.join(words(rng, 6))}" for _ in range(50)]
    assert unchanged_ids(spark, texts) == [0, 1000, *range(6000, 6050)]


@pytest.mark.parametrize("templates, uses", [(6, 100), (40, 12)])
def test_many_templates_in_one_leaf(spark, templates, uses):
    rng = random.Random(5)
    # Synthetic bylines sharing the same names. With 40 templates, each name is more frequent than any template's words.
    names = ["".join(words(rng, 3)) for _ in range(uses)]
    suffixes = [
        " ".join("".join(words(rng, 2)) for _ in range(5)) for _ in range(templates)
    ]
    texts = [f"Posted by {name} {suffix}" for suffix in suffixes for name in names]
    assert unchanged_ids(spark, texts) == list(range(0, len(texts), uses))


def test_long_lines_need_only_two_documents_to_count_as_recurring(spark):
    rng = random.Random(6)
    long_line, template, short_line, repeated_in_doc = (
        " ".join(words(rng, count)) for count in (51, 50, 50, 60)
    )
    texts = [
        long_line,
        long_line,
        f"{template} east",
        f"{template} west",
        f"{repeated_in_doc}\n{repeated_in_doc}",
        *[short_line] * 9,
    ]
    assert unchanged_ids(spark, texts) == [0, 2, *range(4, 14)]


def test_prose_and_exact_duplicates_skip_constant_token_matching(spark, monkeypatch):
    def generalise_spy(lines, constants, rules, generalise=line_templates._generalise):
        leaf_constants.extend(row.constants for row in constants.collect())
        return generalise(lines, constants, rules)

    rng, leaf_constants = random.Random(3), []
    monkeypatch.setattr(line_templates, "_generalise", generalise_spy)
    texts = [
        f"It was {' '.join(words(rng, 9))}\nBack to top\nSent by {words(rng, 1)[0]} today"
        for _ in range(200)
    ]
    actual = drop_template_lines(
        make_documents_df(spark, enumerate(texts)), keep_first=False
    ).collect()
    assert {row.dropped_lines for row in actual} == {2}
    assert leaf_constants == [[["Sent"], ["by"], None, ["today"]]]


def test_constant_tokens_preserve_positions_with_gaps_and_alternatives(spark):
    tokens = [
        (1, "by"),
        (2, "car"),
        (2, "rail"),
        (2, "sea"),
        (5, "on"),
        (6, "time"),
        (6, "trial"),
    ]
    rows = [(1, 8, position, token, 10) for position, token in reversed(tokens)]
    frequent_tokens = spark.createDataFrame(
        rows, "leaf long, size int, place int, token string, lines long"
    )
    leaf_counts = spark.createDataFrame([(1, 30)], "leaf long, leaf_lines long")
    (leaf,) = line_templates._find_constant_tokens(
        frequent_tokens, leaf_counts, TemplateRules()
    ).collect()
    assert leaf.constants == [
        None,
        ["by"],
        ["car", "rail", "sea"],
        None,
        None,
        ["on"],
        ["time", "trial"],
    ]


def test_preserves_blank_lines_without_running_regex_on_every_line(
    spark, executed_plans
):
    blanks = "\n".join(["", " ", "\t", "\v", "\f", "\r", " \t \r"])
    docs = make_documents_df(
        spark, [(n, f"{blanks}\n\t\N{NO-BREAK SPACE}") for n in range(10)]
    )
    assert_same_multiset(
        drop_template_lines(docs, keep_first=False).collect(),
        [(n, blanks, 1) for n in range(10)],
    )
    assert not any("Filter RLIKE(line#" in plan for plan in executed_plans[None])


def test_duplicate_paragraphs_skip_token_counting_and_clustering(spark, monkeypatch):
    def spy_on(name):
        def spy(lines, *args, original=getattr(line_templates, name)):
            first_tokens_by_step.setdefault(name, set()).update(
                row.line.split()[0] for row in lines.collect()
            )
            return original(lines, *args)

        monkeypatch.setattr(line_templates, name, spy)

    rng, first_tokens_by_step = random.Random(7), {}
    spy_on("_frequent_tokens")
    spy_on("_judge")
    prefixes = ("Alone here", "Unlike lines", "Unlike lines", "Nearly equal")
    isolated, dissimilar_a, dissimilar_b, template = (
        " ".join([prefix, *words(rng, 60)]) for prefix in prefixes
    )
    texts = [
        isolated,
        isolated,
        dissimilar_a,
        dissimilar_a,
        dissimilar_b,
        f"{template} east",
        f"{template} east",
        f"{template} west",
    ]
    assert unchanged_ids(spark, texts) == [0, 2, 4, 5, 7]
    assert first_tokens_by_step == {
        "_frequent_tokens": {"Unlike", "Nearly"},
        "_judge": {"Nearly"},
    }


def test_detects_template_in_leaf_dominated_by_prose(spark, as_if_large):
    rng = random.Random(8)
    # The bylines and names are synthetic.
    texts = [
        f"Posted by {''.join(words(rng, 3))} on Monday in the forum" for _ in range(6)
    ] * 2
    texts += [
        f"Posted by {' '.join(''.join(words(rng, 2)) for _ in range(6))}"
        for _ in range(200)
    ]
    assert unchanged_ids(spark, texts) == [0, *range(12, 212)]


def test_releases_memory_after_each_pass(spark, monkeypatch):
    def judge_spy(*args, judge=line_templates._judge):
        events.append("pass")
        return judge(*args)

    def release_memory_spy(spark):
        events.append("release")
        session.release_memory(spark)

    rng, events = random.Random(9), []
    monkeypatch.setattr(line_templates, "_judge", judge_spy)
    monkeypatch.setattr(
        line_templates, "release_memory", release_memory_spy, raising=False
    )
    # Synthetic bylines. Each name is more frequent than any template's words, which forces multiple passes.
    names = ["".join(words(rng, 3)) for _ in range(12)]
    suffixes = [" ".join("".join(words(rng, 2)) for _ in range(5)) for _ in range(40)]
    texts = [f"Posted by {name} {suffix}" for suffix in suffixes for name in names]
    assert unchanged_ids(spark, texts) == list(range(0, len(texts), 12))
    num_passes = events.count("pass")
    assert num_passes > 1 and events == ["release", *["pass", "release"] * num_passes]


def test_edge_case_rows(spark):
    rng = random.Random(1)
    long_line = " ".join(words(rng, 30_000))
    many_lines = "\n".join("".join(words(rng, 6)) for _ in range(40_000))
    # (doc_id, input text, expected text, expected number of dropped lines)
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "Menu\n \nfirst\nMenu", "Menu\n \nfirst\nMenu", 0),
        (4, "Menu\n \nsecond\nMenu\n", " \nsecond\n", 2),
        (None, "Menu", "", 1),
        (5, "In two documents\n \nMenu", "In two documents\n ", 1),
        (5, "In two documents\n \nMenu", "In two documents\n ", 1),
        (
            5,
            "In two documents\nagain\nagain\nagain",
            "In two documents\nagain\nagain\nagain",
            0,
        ),
        (6, f"{long_line} a", f"{long_line} a", 0),
        (7, f"{long_line} b", "", 1),
        (8, f"{many_lines}\n{long_line} c", many_lines, 1),
    ]
    docs = with_colliding_columns(
        make_documents_df(spark, [case[:2] for case in cases]),
        "dropped_lines",
        "doomed",
    )
    actual = drop_template_lines(docs, TemplateRules(min_documents=3)).collect()
    assert_same_multiset(
        [(*row[:2], row.dropped_lines) for row in actual],
        [(doc_id, *rest) for doc_id, _, *rest in cases],
    )
    assert_passed_through(actual)


def test_empty_input(spark):
    assert drop_template_lines(make_documents_df(spark, [])).collect() == []
