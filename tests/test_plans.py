"""No job may run a plan that only works while the data is small."""

import inspect
import re

import pytest

from guestkeep.jobs import JOBS
from guestkeep.operators.joins import SALT, salted_join
from guestkeep.plans.features.activity import rolling_window_features
from guestkeep.plans.features.labels import read_guests, read_labels
from guestkeep.plans.features.master import build_master_without_tier
from guestkeep.plans.quality.findings import failure_cases
from guestkeep.plans.quality.scorecard import quality_scorecard
from guestkeep.plans.reports.bookings import segment_booking_mix
from guestkeep.settings import REPORT_TIME
from guestkeep.sources.tables import BOOKINGS
from tests.samples import booking, customer, write_tables
from tests.support import assert_matches_sql, get_executed_plan

DATA_JOBS = [
    job
    for jobs in JOBS.values()
    for job in jobs
    if "data_dir" in inspect.signature(job).parameters
]

FORBIDDEN_PLAN_PATTERNS = {
    "a join of all pairs": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "a sort of everything in one task": r"Sort .*\n.*Exchange SinglePartition",
    "an aggregate that holds all its values": r"\b(partial_)?(collect_list|collect_set|percentile|median|mode)\(",
    # Hot keys, visited cells and Bloom filters are the things whose size doesn't depend on the data's.
    "a broadcast without a size bound": r"BroadcastExchange.*\n(?!.*_key_hash#|(.*\n)?.*(keys=\[cell#|bit_or))",
}


@pytest.mark.parametrize("job", DATA_JOBS)
def test_every_plan_would_scale(
    spark, small, as_if_large, executed_plans, side_by_side, job
):
    def plans_of(job):
        spark.sparkContext.setLocalProperty("tested_job", job.__name__)
        job(spark, small).collect()
        assert not executed_plans[None]
        return executed_plans[job.__name__]

    plans = side_by_side(plans_of)
    assert {
        what
        for what, sign in FORBIDDEN_PLAN_PATTERNS.items()
        for plan in plans
        if re.search(sign, plan)
    } == set()


def test_the_signs_of_a_bad_plan_are_recognised(spark, as_if_large):
    bad = spark.sql(
        """SELECT /*+ BROADCAST(b) */ percentile(place, 0.5)
        FROM (SELECT row_number() OVER (ORDER BY -id) AS place FROM range(9)) a, range(9) b"""
    )
    missed = {
        what
        for what, sign in FORBIDDEN_PLAN_PATTERNS.items()
        if not re.search(sign, get_executed_plan(bad))
    }
    assert missed == {"row-at-a-time Python"}


def test_filters_and_columns_reach_the_scan(spark, small, capsys):
    read_labels(spark, small, REPORT_TIME).explain("formatted")
    rolling_window_features(spark, small).explain("formatted")
    plans = capsys.readouterr().out
    assert "EqualTo(status,Checked-Out)" in plans
    assert (
        "ReadSchema: struct<customer_id:bigint,check_in_date:date,status:string>"
        in plans
    )
    assert "GreaterThanOrEqual(check_in_date,2024-01-02)" in plans


def test_labels_and_features_share_one_scan_and_one_shuffle_of_bookings(spark, small):
    plan = get_executed_plan(
        build_master_without_tier(
            read_guests(spark, small), BOOKINGS.read(spark, small), REPORT_TIME
        )
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*check_in_date", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("busy_bookings", [0, 5000])
def test_the_booking_mix_counts_guests_where_it_joined_them(
    spark, tmp_path, executed_plans, busy_bookings
):
    owners = [*range(200), *range(200), *[7] * busy_bookings]
    bookings = [
        booking(f"b{n}", owner, nights=n % 5, room_type=f"Room {n % 3}")
        for n, owner in enumerate(owners)
    ]
    data_dir = write_tables(
        tmp_path, customers=[customer(n) for n in range(190)], bookings=bookings
    )
    assert_matches_sql(
        segment_booking_mix(spark, data_dir), "segment_booking_mix", data_dir
    )
    (plan,) = [plan for plan in executed_plans[None] if "Join [customer_id#" in plan]
    above, join, _ = plan.partition("ShuffledHashJoin [customer_id#")
    assert (
        join and "HashAggregate(keys=[customer_id#" in above.rpartition("Exchange ")[2]
    )


def test_a_busy_key_is_dealt_into_more_shares_as_the_table_grows(spark):
    rows_per_split, splits = 20_000, 32
    facts = spark.range(0, rows_per_split * splits, 1, splits).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 999) AS key"
    )
    joined = salted_join(facts, spark.range(999).toDF("key"), ["key"], spread_by="id")
    shares = [row["count"] for row in joined.groupBy("key", SALT).count().collect()]
    assert sum(shares) == rows_per_split * splits
    assert max(shares) < rows_per_split / 8


def test_listing_failures_shuffles_nothing(spark, small):
    assert "Exchange" not in get_executed_plan(failure_cases(spark, small))


def test_the_scorecard_shuffles_whole_bookings_only_behind_a_filter(
    spark, small, as_if_large, executed_plans
):
    quality_scorecard(spark, small).collect()
    plans = "\n".join(plan for plans in executed_plans.values() for plan in plans)
    steps = [
        above.rpartition("Exchange ")[2]
        for above in re.split(r"FileScan.*special_requests#", plans)[:-1]
    ]
    narrowing = r"HashAggregate\(keys=\[digest#\d+L\]|BroadcastHashJoin.*LeftSemi"
    assert steps and all(re.search(narrowing, between) for between in steps)
