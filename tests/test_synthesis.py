"""Tests that synthetic tables have the expected distributions, are reproducible, and work with downstream jobs."""

import math
import uuid
from datetime import date, datetime

import pandas as pd
import pytest

from guestkeep.plans.lifecycle.load import historical_load
from guestkeep.plans.lifecycle.refresh import weekly_refresh
from guestkeep.plans.lifecycle.segments import set_segment_rules
from guestkeep.plans.synthesis.columns import ROOM_PRICES
from guestkeep.plans.synthesis.tables import (
    synth_bookings,
    synth_customers,
    synth_support_logs,
    synth_weekly_batch,
)
from tests.samples import RULES, write_tables
from tests.support import assert_count_near_mean, records


def assert_uniform(values, expected_cardinality):
    counts = values.value_counts()
    assert len(counts) == expected_cardinality
    for count in counts:
        assert_count_near_mean(count, len(values) / expected_cardinality)


def assert_unique_uuids(values):
    assert values.is_unique and all(str(uuid.UUID(value)) == value for value in values)


def load_customers_with_segment_rules(data_dir):
    return pd.DataFrame(records(data_dir, "customers")).merge(
        pd.DataFrame(records(data_dir, "segment_rules"))
    )


def test_customers(spark, large):
    customers = synth_customers(spark, large).toPandas()
    assert sorted(customers.customer_id) == list(
        range(1, len(records(large, "customers")) + 1)
    )
    assert (customers.join_date.min(), customers.join_date.max()) == (
        date(2020, 12, 31),
        date(2024, 12, 31),
    )
    assert (customers.age.min(), customers.age.max()) == (21, 75)
    assert_uniform(customers.age, 55)
    assert_uniform(customers.job_category + customers.age.astype(str), 3 * 55)


def test_bookings(spark, medium):
    customers = load_customers_with_segment_rules(medium).set_index("customer_id")
    bookings = synth_bookings(spark, medium).toPandas().join(customers, "customer_id")
    counts = bookings.customer_id.value_counts()
    expected_counts = 4 * customers.bookings_per_year
    assert set(counts.index) == set(customers.index)
    assert (
        counts[customers.index]
        .between(expected_counts // 2, expected_counts * 1.5, inclusive="left")
        .all()
    )
    assert_unique_uuids(bookings.booking_id)
    assert (bookings.check_in_date.min(), bookings.check_in_date.max()) == (
        date(2021, 1, 1),
        date(2024, 12, 31),
    )

    nights = (
        pd.to_datetime(bookings.check_out_date) - pd.to_datetime(bookings.check_in_date)
    ).dt.days
    vacation_nights = nights[bookings.avg_nights_per_stay == 7]
    assert nights.min() == 1 and (
        vacation_nights.mean(),
        vacation_nights.std(),
    ) == pytest.approx((6.5, 2.02), abs=0.1)
    assert (
        (bookings.amount_spent / nights / bookings.room_type.map(ROOM_PRICES))
        .between(0.7999, 1.2001)
        .all()
    )
    assert (bookings.amount_spent == bookings.amount_spent.round(2)).all()
    cardinalities = {
        "room_type": 3,
        "booking_channel": 4,
        "num_adults": 4,
        "num_children": 4,
        "special_requests": 5,
    }
    for column, cardinality in cardinalities.items():
        assert_uniform(bookings[column], cardinality)
    for status, fraction in {
        "Checked-Out": 0.85,
        "Cancelled": 0.075,
        "No-Show": 0.075,
    }.items():
        assert_count_near_mean(
            (bookings.status == status).sum(), fraction * len(bookings)
        )


def test_support_logs(spark, large):
    logs = synth_support_logs(spark, large).toPandas()
    assert_count_near_mean(
        logs.customer_id.nunique(), 0.3 * len(records(large, "customers"))
    )
    assert_uniform(logs.customer_id.value_counts(), 5)
    assert_uniform(logs.log_text, 10)
    assert_unique_uuids(logs.interaction_id)
    assert logs.logged_at.between(
        datetime(2023, 1, 1, 12), datetime(2024, 12, 31, 12), inclusive="left"
    ).all()


@pytest.mark.parametrize("size", ["large", "awkward"])
def test_weekly_batch_samples_existing_and_new_customers(spark, request, size):
    data_dir = request.getfixturevalue(size)
    customers = load_customers_with_segment_rules(data_dir)
    max_id = max(row["customer_id"] for row in records(data_dir, "customers"))
    batch = synth_weekly_batch(spark, data_dir).toPandas()
    existing = batch[~batch.is_new_customer]
    new = batch[batch.is_new_customer]
    assert sorted(batch.draw_no) == list(range(1, math.ceil(len(customers) / 25) + 1))
    assert len(existing.merge(customers, on=["customer_id", "job_category"])) == len(
        existing
    )
    assert new.customer_id.between(
        max_id + 1, max_id + math.ceil(len(customers) / 100)
    ).all()
    assert batch.check_in_date.between(date(2024, 12, 24), date(2024, 12, 31)).all()


def test_new_customers_book_twice_as_often(spark, small):
    batch = synth_weekly_batch(
        spark, small, new_customers=50, bookings=50_000
    ).toPandas()
    total_weight = len(load_customers_with_segment_rules(small)) + 2 * 50
    for (_, is_new), count in (
        batch.groupby(["customer_id", "is_new_customer"]).size().items()
    ):
        assert_count_near_mean(count, 50_000 * (1 + is_new) / total_weight)
    assert batch.customer_id.nunique() == total_weight - 50


@pytest.mark.parametrize(
    "job", [synth_customers, synth_bookings, synth_support_logs, synth_weekly_batch]
)
def test_output_is_deterministic_per_seed(spark, awkward, empty, request, job):
    baseline_rows = sorted(job(spark, awkward).collect())
    request.getfixturevalue("as_if_large")
    assert (
        sorted(job(spark, awkward).collect())
        == baseline_rows
        != sorted(job(spark, awkward, seed=7).collect())
    )
    assert job(spark, empty).isEmpty()


def test_synthetic_data_passes_historical_load_and_weekly_refresh(spark, tmp_path):
    data_dir = str(tmp_path)
    assert sorted(set_segment_rules(spark, data_dir).collect()) == sorted(RULES)
    synth_customers(spark, data_dir, data_dir, row_count=500)
    synth_bookings(spark, data_dir, data_dir)
    synth_support_logs(spark, data_dir, data_dir)
    assert {
        row.rows_rejected
        for row in historical_load(spark, data_dir, data_dir).collect()
    } == {0}
    synth_weekly_batch(
        spark,
        data_dir,
        data_dir,
        new_customers=50,
        bookings=200,
        until=date(2025, 1, 7),
    )
    report = weekly_refresh(
        spark, data_dir, data_dir, datetime(2025, 1, 7, 12)
    ).collect()
    assert [(row.rows_appended, row.rows_rejected) for row in report] == [
        (50, 0),
        (200, 0),
        (0, 0),
    ]


@pytest.mark.parametrize("job", [synth_customers, synth_weekly_batch])
def test_synthetic_data_does_not_overwrite_source_data(spark, tmp_path, job):
    data_dir = write_tables(tmp_path)
    with pytest.raises(FileExistsError):
        job(spark, data_dir, data_dir)
