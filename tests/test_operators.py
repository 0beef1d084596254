"""Test generic operators against brute-force references on data with ties, duplicates, outliers and key skew."""

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from guestkeep.operators import kd_tree, key_filters
from guestkeep.operators.as_of import join_as_of_day
from guestkeep.operators.bayes_search import propose_trials, latin_hypercube
from guestkeep.operators.joins import (
    SALT,
    WAYS,
    find_hot_keys,
    lookup_join,
    salt_hot_keys,
    join_settings,
)
from guestkeep.operators.key_filters import prefilter_by_keys, named_by, not_named_by
from guestkeep.operators.neighbours import nearest_neighbours
from guestkeep.operators.ordering import OrderedGroups, add_row_numbers
from guestkeep.operators.quantiles import exact_quantiles
from guestkeep.operators.splits import (
    SplitRatios,
    class_quotas,
    split_by_class,
    split_in_order,
)
from guestkeep.session import create_small_df
from guestkeep.sources.scratch import materialize
from tests.support import assert_same_rows, brute_force_neighbours, get_executed_plan

PROBABILITIES = [0, 0.25, 0.5, 0.75, 0.999, 1]


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    df = spark.range(5000).withColumn("grade", F.col("id") % 3)
    numbered_df, row_count = add_row_numbers(df, [F.desc("grade"), "id"], "place")
    sorted_ids = sorted(range(5000), key=lambda row_id: (-(row_id % 3), row_id))
    assert row_count == 5000
    assert {row.id: row.place for row in numbered_df.collect()} == {
        row_id: n + 1 for n, row_id in enumerate(sorted_ids)
    }


def test_running_totals_and_next_values_cross_partition_boundaries(spark, as_if_large):
    groups = {"huge": range(3000), "single": [7], "small": range(5)}
    df = create_small_df(
        spark,
        [(name, n) for name, numbers in groups.items() for n in numbers],
        "name string, n bigint",
    )
    ordered = OrderedGroups.of(df, ["name"], [F.desc("n")])
    expected = []
    for name, numbers in groups.items():
        descending = sorted(numbers, reverse=True)
        rows = zip(
            descending, [*descending[1:], None], itertools.accumulate(descending)
        )
        expected += [(name, *row, sum(descending)) for row in rows]
    assert_same_rows(
        ordered.with_next("n").with_running_totals(so_far=F.col("n")).rows.collect(),
        expected,
    )
    assert (
        ordered.ranged.groupBy("_range").count().agg(F.max("count")).first()[0] < 1000
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.lognormal(5, 3, 400_000),
        lambda rng: rng.integers(0, 4, 100_000),
        lambda rng: np.where(rng.random(100_000) < 1 / 3, 0, rng.normal(size=100_000)),
        lambda rng: np.repeat([1.0, 2.0], 5000),
        lambda rng: np.arange(512),
        lambda rng: np.arange(513),
    ],
    ids=[
        "heavy tail",
        "few values",
        "a third tied",
        "median between two runs",
        "one pass",
        "two passes",
    ],
)
def test_quantiles_are_exact(spark, draw):
    values = draw(np.random.default_rng(0)).astype(float)
    df = materialize(spark.createDataFrame(pd.DataFrame({"x": values})).repartition(7))
    assert exact_quantiles(df, ["x"], PROBABILITIES)["x"] == pytest.approx(
        np.quantile(values, PROBABILITIES), 1e-12
    )


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.integers(-5, 5).map(float) | st.floats(-1e9, 1e9), max_size=40
    )
)
def test_quantiles_of_small_inputs_with_nulls(spark, values):
    actual = exact_quantiles(
        create_small_df(spark, [(value,) for value in values], "x double"),
        ["x"],
        PROBABILITIES,
    )["x"]
    non_null = [value for value in values if value is not None]
    assert actual == (
        pytest.approx(np.quantile(non_null, PROBABILITIES), abs=1e-6)
        if non_null
        else [None] * 6
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id") % 500)
    facts_df = spark.range(30_000).withColumn("key", key)
    lookup_df = spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how, spread_by="id")
    assert_same_rows(
        joined_df.collect(), facts_df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("count", [0, 3, 32, 33])
def test_join_settings_matches_left_join_whether_inlined_or_joined(
    spark, as_if_large, count
):
    facts_df = spark.range(3000).withColumn(
        "key", F.nullif(F.col("id") % 40, F.lit(39))
    )
    settings_df = spark.range(count).select(
        F.col("id").alias("key"), F.nullif(F.col("id"), F.lit(1)).alias("value")
    )
    joined_df = join_settings(facts_df, settings_df, "key", spread_by="id").select(
        "key", "id", "value"
    )
    assert_same_rows(
        joined_df.collect(), facts_df.join(settings_df, "key", "left").collect()
    )


def test_hot_key_is_distributed_across_tasks(spark, as_if_large):
    facts_df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    )
    assert len(find_hot_keys(facts_df, ["key"])) == 1
    joined_df = lookup_join(
        facts_df, spark.range(90_000).toDF("key"), ["key"], "inner", spread_by="id"
    )
    tasks_df = materialize(joined_df.withColumn("task", F.spark_partition_id()))
    assert tasks_df.where("key = 7").select("task").distinct().count() >= 4


def test_only_hot_keys_are_salted(spark):
    df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    )
    buckets = (
        salt_hot_keys(df, ["key"], spread_by="id")
        .groupBy("key", WAYS, SALT)
        .count()
        .collect()
    )
    assert all(
        (key is None) == (n_salts > 1) and 0 <= salt < n_salts and size < 4000
        for key, n_salts, salt, size in buckets
    )
    assert sum(size for *_, size in buckets) == 90_000
    assert salt_hot_keys(df, ["id"], spread_by="id").select(
        WAYS, SALT
    ).distinct().collect() == [(1, 0)]


@pytest.mark.parametrize(
    "words, most_sieved", [(2**21, 1100), (100, 15_000), (1, 50_001)]
)
def test_key_filters_are_exact_at_any_bloom_filter_saturation(
    spark, as_if_large, monkeypatch, words, most_sieved
):
    monkeypatch.setattr(key_filters, "SIEVE_WORDS", words)
    table_df = create_small_df(spark, zip([None, *range(50_000)]), "key bigint")
    batch_df = create_small_df(
        spark, zip([None, -1, *range(0, 50_000, 50)] * 2), "key int"
    )
    matched, unmatched = (
        key_filter(table_df, batch_df, ["key"]).collect()
        for key_filter in (named_by, not_named_by)
    )
    assert_same_rows(matched, zip(range(0, 50_000, 50)))
    assert_same_rows(matched + unmatched, table_df.collect())
    assert prefilter_by_keys(table_df, batch_df, ["key"]).count() <= most_sieved


@pytest.mark.parametrize("copies", [10, 50])
def test_small_batch_uses_bloom_filter_without_duplicating_rows(spark, copies):
    table_df = spark.range(100 * copies).withColumn("key", F.col("id") % 100)
    batch_df = table_df.where("key < 20")
    filtered_df = prefilter_by_keys(table_df, batch_df, ["key"])
    assert "bit_or" in get_executed_plan(
        filtered_df
    ) and "Join [key#" not in get_executed_plan(filtered_df)
    assert_same_rows(filtered_df.collect(), batch_df.collect())


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, as_if_large, forward):
    rng, start = random.Random(3), date(2024, 1, 1)
    events = {
        (rng.randrange(4), start + timedelta(rng.randrange(40))) for _ in range(25)
    }
    rows = [
        (row_id, rng.randrange(6), start + timedelta(rng.randrange(-3, 44)))
        for row_id in range(600)
    ]

    def find_nearest_event_day(key, day):
        days = [
            when
            for event_key, when in events
            if event_key == key and (when >= day if forward else when <= day)
        ]
        return (min if forward else max)(days, default=None)

    dfs = (
        create_small_df(spark, rows, "id int, key int, day date"),
        create_small_df(spark, events, "key int, event_day date"),
    )
    joined_df = join_as_of_day(*dfs, "key", "day", "event_day", "id", forward).select(
        "id", "key", "day", "event_day"
    )
    assert_same_rows(
        joined_df.collect(), [(*row, find_nearest_event_day(*row[1:])) for row in rows]
    )


def _make_edge_case_points(size):
    """Return IDs and grid points with tied distances and a few outliers. About a third of the points are identical."""
    rng = np.random.default_rng(size)
    points = rng.integers(0, 6, (size, 5)) * np.array([1.0, 1.0, 10.0, 0.0, 0.5])
    points[rng.random(size) < 1 / 3] = [2, 2, 20, 0, 1]
    points[:3] *= 1e9
    return rng.permutation(size) - 50, points


def _make_vector_frame(spark, ids, points):
    return create_small_df(
        spark, zip(ids.tolist(), points.tolist()), "id bigint, vector array<double>"
    )


@pytest.mark.parametrize("size", [0, 1, 4, 6, 7, 1500])
def test_neighbours_are_exact(spark, as_if_large, size):
    ids, points = _make_edge_case_points(size)
    actual_df = nearest_neighbours(
        _make_vector_frame(spark, ids, points), 5, cell_rows=60
    )
    assert_same_rows(actual_df.collect(), brute_force_neighbours(ids, points, 5))


def test_neighbours_stay_exact_when_cells_are_split(spark, monkeypatch):
    monkeypatch.setattr("guestkeep.operators.neighbours.MAX_CELLS", 4)
    ids, points = _make_edge_case_points(1500)
    actual_df = nearest_neighbours(
        _make_vector_frame(spark, ids, points), 5, cell_rows=60
    )
    assert_same_rows(actual_df.collect(), brute_force_neighbours(ids, points, 5))


def test_only_query_points_get_neighbours(spark):
    ids, points = _make_edge_case_points(900)
    points_df = _make_vector_frame(spark, ids, points).withColumn(
        "is_asked", F.col("id") % 50 == 0
    )
    expected = [
        row for row in brute_force_neighbours(ids, points, 3) if row[0] % 50 == 0
    ]
    assert_same_rows(nearest_neighbours(points_df, 3, cell_rows=60).collect(), expected)


@pytest.mark.parametrize("dimensions", [2, 8])
def test_approximate_search_meets_target_recall(spark, dimensions):
    ids = np.arange(3000)
    points = np.random.default_rng(1).normal(size=(3000, dimensions))
    approx = sorted(
        nearest_neighbours(
            _make_vector_frame(spark, ids, points), 5, exact_share=0.75, cell_rows=400
        ).collect()
    )
    exact = brute_force_neighbours(ids, points, 5)
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    match_rate = np.mean(
        [approx_row[2] == exact_row[2] for approx_row, exact_row in zip(approx, exact)]
    )
    assert 0.75 <= match_rate < 1


@settings(max_examples=30, deadline=None, database=None)
@given(
    size=st.integers(1, 700),
    dimensions=st.integers(1, 17),
    levels=st.integers(1, 50),
    k=st.integers(1, 7),
)
def test_kd_tree_search_is_exact(size, dimensions, levels, k):
    rng = np.random.default_rng(size)
    ids = rng.permutation(size)
    points = rng.integers(0, levels, (size, dimensions)).astype(float)
    neighbours, distances = kd_tree.knn_search(
        ids, points, ids, points, np.full(size, np.inf), k
    )
    actual = [
        (ids[row], n + 1, neighbours[row, n], distances[row, n])
        for row, n in np.argwhere(distances < np.inf)
    ]
    assert actual == brute_force_neighbours(ids, points, k)


def test_class_quotas_match_known_split():
    assert class_quotas((3451, 1535), SplitRatios()) == {
        "train": (2070, 921),
        "val": (690, 307),
        "test": (691, 307),
    }


@settings(database=None)
@given(
    st.tuples(st.integers(0, 10**13), st.integers(0, 50)),
    st.sampled_from([(0.6, 0.2), (0.7, 0.3), (0.1, 0.0)]),
)
def test_class_quotas_allocate_every_row(sizes, ratios):
    quotas = class_quotas(sizes, SplitRatios(*ratios)).values()
    assert tuple(map(sum, zip(*quotas))) == sizes
    assert min(map(min, quotas)) >= 0


@pytest.mark.parametrize("ratios", [(0, 0.2), (1, 0), (0.6, 0.5), (0.6, -0.1)])
def test_invalid_split_ratios_are_rejected(ratios):
    with pytest.raises(ValueError):
        SplitRatios(*ratios)


def test_stratified_split_is_exact_random_and_reproducible(spark, as_if_large):
    df = spark.range(4986).withColumn("label", (F.col("id") < 1535).cast("int"))

    def split(input_df, seed):
        return (
            split_by_class(input_df, "label", "id", SplitRatios(), seed)
            .toPandas()
            .set_index("id")
            .sort_index()
        )

    baseline = split(df, 42)
    assert baseline.groupby(["split", "label"]).size().tolist() == [
        691,
        307,
        2070,
        921,
        690,
        307,
    ]
    assert abs(np.corrcoef(baseline.index, baseline.split == "train")[0, 1]) < 0.06
    assert baseline.equals(
        split(df.repartition(13).sortWithinPartitions(F.desc("id")), 42)
    )
    assert (baseline.split != split(df, 43).split).mean() > 0.4


def test_seven_tied_rows_split_four_one_two(spark):
    split_df = split_in_order(
        spark.range(7).withColumn("same", F.lit(1)),
        [F.desc("same"), "id"],
        SplitRatios(),
    )
    assert [row.split for row in sorted(split_df.collect())] == ["train"] * 4 + [
        "val"
    ] + ["test"] * 2


def test_bayesian_search_converges_to_minimum():
    def loss(points):
        return ((points - [0.2, 0.7]) ** 2).sum(axis=1)

    rng = np.random.default_rng(0)
    trials = latin_hypercube(4, 2, rng)
    for _ in range(5):
        trials = np.vstack([trials, propose_trials(trials, loss(trials), 2, rng)])
    assert len(np.unique(trials, axis=0)) == 14
    assert loss(trials).min() < 0.002
