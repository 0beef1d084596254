"""Tests that source mixing follows the Poisson distribution and the target proportions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from guestkeep.functions.draws import KeyedRandom
from guestkeep.llm.columns import DOC_KEY_COLUMNS, doc_key_columns
from guestkeep.llm.mixing import mix_sources
from guestkeep.llm.queries import read_table, source_mix
from guestkeep.session import create_small_df
from tests.llm.support import (
    assert_passed_through,
    assert_same_multiset,
    with_colliding_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def poisson_quantile(probability, rate):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_inverse_poisson_cdf_at_any_rate(spark, as_if_large):
    sources = (
        ["hot"] * 5000 + [None] * 995 + ["tiny"] * 2 + ["unlisted"] * 2 + ["unwanted"]
    )
    docs = create_small_df(
        spark, [(n, "text", source) for n, source in enumerate(sources)], DOCS_SCHEMA
    )
    mix = mix_sources(
        docs,
        {"hot": 1, None: 1, "tiny": 2, "unwanted": 0, "absent": 9},
        size=F.lit(1),
        seed=7,
    )
    rates = {"hot": 1500 / 5000, None: 1500 / 995, "tiny": 3000 / 2}
    draws = (
        docs.select(*doc_key_columns("doc_id", "text"))
        .select("id", KeyedRandom(7, *DOC_KEY_COLUMNS).uniform("copies"))
        .collect()
    )
    counts = {
        n: poisson_quantile(draw, rates[sources[n]])
        for n, draw in draws
        if sources[n] in rates
    }
    assert_same_multiset(
        mix.select("doc_id", "copy").collect(),
        [(n, copy) for n in counts for copy in range(counts[n])],
    )


def test_byte_proportions_follow_temperature_and_order_is_independent_of_partitioning(
    spark,
):
    rows = [
        (n, "x" * 90, "long") if n < 8000 else (n, "x" * 20, "short")
        for n in range(12_000)
    ]
    docs = create_small_df(spark, rows, DOCS_SCHEMA)
    mix = mix_sources(docs, epochs=2).toPandas()
    bytes_by_source = mix.text.str.len().groupby(mix.source).sum()
    assert bytes_by_source.to_dict() == pytest.approx(
        {"long": 1_200_000, "short": 400_000}, rel=0.03
    )
    assert (
        mix.shuffle_key.is_monotonic_increasing
        and abs(np.corrcoef(mix.doc_id, mix.index)[0, 1]) < 0.03
    )
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert mix_sources(docs.repartition(7), epochs=2).toPandas().equals(mix)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", "empty"),
        (2, None, "a"),
        (3, "twice", "a"),
        (3, "twice", "a"),
    ]
    rows += [(4, "long " * 100_000, "a")]
    actual = mix_sources(
        with_colliding_columns(
            create_small_df(spark, rows, DOCS_SCHEMA), "COPY", "size", "draw"
        ),
        epochs=30,
    ).collect()
    copies_by_row = {
        row: [sampled.copy for sampled in actual if sampled[:3] == row] for row in rows
    }
    assert all(
        sorted(copies) == sorted([*range(max(copies) + 1)] * rows.count(row))
        for row, copies in copies_by_row.items()
    )
    assert all(10 < max(copies) < 55 for copies in copies_by_row.values())
    assert_passed_through(actual)
    assert mix_sources(create_small_df(spark, [], DOCS_SCHEMA)).collect() == []


def test_job_samples_about_one_epoch_of_unchanged_documents(spark, medium):
    docs = read_table(spark, medium, "documents").collect()
    mix = source_mix(spark, medium).collect()
    assert {row[:5] for row in mix} <= set(map(tuple, docs)) and len(
        mix
    ) == pytest.approx(len(docs), rel=0.15)
