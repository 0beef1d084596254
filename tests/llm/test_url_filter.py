"""Tests for URL classification against brute-force rule matching. All hosts are synthetic."""

import random

import pyarrow as pa
import pytest

from guestkeep.llm.bloom_cascade import build_cascade, fingerprints
from guestkeep.llm.queries import URL_RULES
from guestkeep.llm.url_filter import classify_urls
from guestkeep.session import create_small_df
from tests.llm.support import (
    assert_passed_through,
    assert_same_multiset,
    with_colliding_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"


def test_bloom_cascade_is_exact_over_its_universe_with_few_bits_per_key(spark):
    universe = spark.range(100_000).selectExpr("id", "string(id) AS key")
    cascade = build_cascade(universe.where("id % 20 = 0"), universe)
    is_member = cascade.contains(fingerprints(pa.array(map(str, range(100_000)))))
    assert is_member.nonzero()[0].tolist() == list(range(0, 100_000, 20))
    assert (
        len(cascade.levels) >= 3
        and sum(words.nbytes for _, words in cascade.levels) * 8 < 16 * 5_000
    )
    with pytest.raises(ValueError, match="larger than"):
        build_cascade(universe, universe, max_bytes=1000)


def test_many_overlapping_rules(spark):
    rng = random.Random(0)

    def make_address():
        return ".".join(
            rng.choices(["a", "b", "c", "ab"], k=rng.randint(1, 5))
        ), "/" + "".join(rng.choices("xy/", k=4))

    addresses = [make_address() for _ in range(3000)]
    rules = [
        (host, path[: rng.randint(0, 5)], rng.choice(["allow", "block"]))
        for host, path in addresses[:300]
    ]
    expected = []
    for host, path in addresses:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        *_, verdict, rule = max(
            ((len(h + p), len(h), v, h + p) for h, p, v in matching_rules),
            default=("block", None),
        )
        expected.append((f"http://{host}{path}", host, path, rule, verdict))
    pages = create_small_df(spark, [row[:1] for row in expected], "url string")
    actual = classify_urls(
        pages, create_small_df(spark, rules, RULES_SCHEMA), default="block"
    )
    assert_same_multiset(actual.collect(), expected)
    assert "Join" not in actual._jdf.queryExecution().executedPlan().toString()


def test_edge_case_rows(spark):
    long_host = "a." * 100_000 + "net"
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "HTTP://É.Example.COM/en/a\nb#/?",
            "É.example.com",
            "/en/a\nb",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        (
            "://m.www.example.com/en/?u=x://net/es/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://net:80/es/", "net:80", "/es/", None, "allow"),
        (f"x://{long_host}/fr/", long_host, "/fr/", "net/fr/", "block"),
    ]
    pages = with_colliding_columns(
        create_small_df(spark, [case[:1] for case in cases * 2], "url string"),
        "host",
        "Verdict",
    )
    actual = classify_urls(
        pages, create_small_df(spark, URL_RULES, RULES_SCHEMA)
    ).collect()
    assert_same_multiset(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in actual],
        cases * 2,
    )
    assert_passed_through(actual)


def test_empty_pages_or_rules(spark):
    pages = create_small_df(spark, [("http://example.com/en/",)], "url string")
    assert (
        classify_urls(
            pages.limit(0), create_small_df(spark, URL_RULES, RULES_SCHEMA)
        ).collect()
        == []
    )
    assert classify_urls(pages, create_small_df(spark, [], RULES_SCHEMA)).first()[
        -2:
    ] == (None, "allow")


@pytest.mark.parametrize(
    "rule",
    [
        (None, "/", "block"),
        ("a", "en", "block"),
        ("a", "/", None),
        ("a/b", "", "allow"),
    ],
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="not a valid rule"):
        classify_urls(
            create_small_df(spark, [], "url string"),
            create_small_df(spark, [rule], RULES_SCHEMA),
        )
