"""Tests that incremental runs miss no data and that their cost scales with new data rather than store size."""

import os
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from guestkeep.plans.features.incremental import rfm_incremental_update
from guestkeep.plans.lifecycle.erasure import erase_expired_data
from guestkeep.plans.lifecycle.inspection import superseded_folders
from guestkeep.plans.lifecycle.load import historical_load
from guestkeep.plans.lifecycle.refresh import weekly_catch_up, weekly_refresh
from guestkeep.plans.lifecycle.retention import retention_cleanup
from guestkeep.plans.lifecycle.upsert import upsert_bookings
from guestkeep.sources.tables import BOOKING_FEED, BOOKINGS, GUEST_TABLES
from tests.samples import booking, customer, message, write_rows, write_tables
from tests.support import assert_same_rows, run_reference_sql, rows_scanned

HISTORY_SIZE = 120_000
WEEKS = ["2025-01-07", "2025-01-14", "2025-01-21"]


@pytest.fixture
def busy_hotel(tmp_path):
    bookings = [
        booking(
            f"b{n}", n % 200, date(2020, 1, 1) + timedelta(n % 1801), amount=n / 100
        )
        for n in range(HISTORY_SIZE)
    ]
    return write_tables(
        tmp_path / "a hotel",
        customers=list(map(customer, range(200))),
        bookings=bookings,
    )


def write_feed_messages(data_dir, *messages):
    write_rows(BOOKING_FEED.path(data_dir), BOOKING_FEED, messages)


def test_refresh_scans_stored_bookings_twice(spark, busy_hotel):
    historical_load(spark, busy_hotel, busy_hotel)
    write_feed_messages(
        busy_hotel, message(1, booking("new")), message(2, booking("b900"))
    )
    with rows_scanned(spark) as scanned_row_count:
        _, booking_stats, _ = weekly_refresh(spark, busy_hotel, busy_hotel).collect()
    assert (
        booking_stats.rows_before,
        booking_stats.rows_appended,
        booking_stats.rows_rejected,
    ) == (HISTORY_SIZE, 1, 1)
    assert booking_stats.rows_after == BOOKINGS.read(spark, busy_hotel).count()
    assert HISTORY_SIZE < scanned_row_count() < 2.5 * HISTORY_SIZE


def test_small_upsert_rewrites_a_small_fraction_of_rows(spark, busy_hotel, as_if_large):
    historical_load(spark, busy_hotel, busy_hotel)
    for run in (1, 2):
        existing_files = set(Path(busy_hotel, "bookings").rglob("*.parquet"))
        write_feed_messages(
            busy_hotel,
            *[
                message(n + run, booking(f"b{n}", amount=-run))
                for n in (100, 700, 1300)
            ],
        )
        merged_df = upsert_bookings(spark, busy_hotel, busy_hotel)
        assert dict(merged_df.groupBy("merge_action").count().collect()) == {
            "updated": 3,
            "unchanged": HISTORY_SIZE - 3,
        }
        new_files = (
            set(Path(busy_hotel, "bookings").rglob("*.parquet")) - existing_files
        )
        assert (
            sum(pq.read_metadata(file).num_rows for file in new_files)
            < 0.05 * HISTORY_SIZE
        )
    assert (
        retention_cleanup(spark, busy_hotel, busy_hotel).collect()[1].rows_before
        == HISTORY_SIZE
    )


def test_first_upsert_finds_files_and_existing_rows_in_one_scan(
    spark, busy_hotel, as_if_large
):
    write_feed_messages(
        busy_hotel, message(1, booking("new")), message(2, booking("b900"))
    )
    with rows_scanned(spark) as scanned_row_count:
        merged_df = upsert_bookings(spark, busy_hotel)
    action_counts = dict(merged_df.groupBy("merge_action").count().collect())
    assert action_counts == {"inserted": 1, "updated": 1, "unchanged": HISTORY_SIZE - 1}
    assert scanned_row_count() < 3.5 * HISTORY_SIZE


def test_upsert_preserves_stored_rows_with_duplicate_or_null_keys(spark, tmp_path):
    # These invalid stored rows are synthetic test data.
    data_dir = write_tables(
        tmp_path, bookings=[booking("twice"), booking("twice", amount=1), booking(None)]
    )
    for run, actions in ((1, ["unchanged", "updated"]), (2, ["updated", "updated"])):
        write_feed_messages(
            data_dir,
            message(run, booking("twice", amount=run)),
            message(9, booking(None, amount=9)),
        )
        merged_df = upsert_bookings(spark, data_dir, data_dir).select(
            "booking_id", "amount_spent", "merge_action"
        )
        expected = [
            (None, 100.0, "unchanged"),
            *[("twice", float(run), action) for action in actions],
        ]
        assert_same_rows(merged_df.collect(), expected)


def test_incremental_rfm_applies_batches_cumulatively_with_invalid_stored_rows(
    spark, tmp_path
):
    # The duplicate and null keys are synthetic test data. An update applies to every duplicate of a stored booking.
    bookings = [
        booking("twice", 1, amount=900),
        booking("twice", 1, amount=900),
        booking(None, 1),
        booking("stray", None),
    ]
    data_dir = write_tables(
        tmp_path, customers=list(map(customer, (1, 2, 3))), bookings=bookings
    )
    write_feed_messages(
        data_dir,
        message(5, booking("twice", 2, amount=800), WEEKS[0]),
        message(6, booking("new", 3, amount=700), WEEKS[0]),
        message(4, booking("twice", 1, amount=5000), WEEKS[1]),
        message(7, booking("stray", 3, amount=30), WEEKS[1]),
        message(8, booking(None, 3), WEEKS[1]),
        message(9, booking("twice", 2, amount=50), WEEKS[2]),
        message(10, booking("new", 3, amount=20), WEEKS[2]),
    )
    features_df = rfm_incremental_update(spark, data_dir)
    actual_df = features_df.select(
        "customer_id",
        "frequency_total_bookings",
        "monetary_total_spent",
        "monetary_max_booking",
    )
    assert sorted(actual_df.collect()) == [
        (1, 1, 100, 100),
        (2, 2, 100, 50),
        (3, 2, 50, 30),
    ]


def test_rerun_with_the_same_run_time_appends_new_messages(spark, tmp_path):
    data_dir = write_tables(tmp_path, customers=[customer(1)], bookings=[booking("b")])
    first_message = message(1, booking("one"))
    write_feed_messages(data_dir, first_message)
    assert weekly_refresh(spark, data_dir, data_dir).collect()[1] == (
        "bookings",
        1,
        0,
        1,
        0,
        2,
    )
    write_feed_messages(
        data_dir,
        first_message,
        message(2, booking("two"), "2025-01-14"),
        message(3, booking("one"), "2025-01-14"),
    )
    for _ in range(2):
        assert weekly_refresh(spark, data_dir, data_dir).collect()[1] == (
            "bookings",
            1,
            0,
            2,
            1,
            3,
        )
    assert BOOKINGS.read(spark, data_dir).count() == 3


def test_catch_up_ingests_late_arriving_data_for_a_processed_week(spark, tmp_path):
    data_dir = write_tables(tmp_path, customers=[customer(1)], bookings=[booking("b")])
    on_time_messages = message(2, booking("one"), "2025-01-07"), message(
        3, booking("two"), "2025-01-14"
    )
    write_feed_messages(data_dir, *on_time_messages)
    weekly_catch_up(spark, data_dir, data_dir)
    write_feed_messages(
        data_dir, *on_time_messages, message(1, booking("late"), "2025-01-07")
    )
    report = (
        weekly_catch_up(spark, data_dir, data_dir)
        .where("table_name = 'bookings'")
        .collect()
    )
    assert [row[2:] for row in report] == [(1, 0, 2, 0, 3), (3, 0, 1, 0, 4)]
    assert BOOKINGS.read(spark, data_dir).count() == 4


@pytest.mark.parametrize("size", ["awkward", "empty"])
def test_erasure_leaves_only_live_rows_in_data_files(spark, request, tmp_path, size):
    data_dir = request.getfixturevalue(size)
    input_listing = sorted(os.listdir(data_dir))
    expected = run_reference_sql("retention_cleanup", data_dir).set_index("table_name")
    report = erase_expired_data(spark, data_dir, str(tmp_path)).collect()
    for table in GUEST_TABLES:
        rows_before, rows_after = expected.loc[
            table.name, ["rows_before", "rows_after"]
        ]
        assert (
            table.name,
            rows_before,
            rows_after,
            rows_after,
            rows_before - rows_after,
        ) in [stats[:5] for stats in report]
        files = tmp_path.glob(f"{table.name}/**/*.parquet")
        rows = [
            row.values()
            for file in files
            for row in pq.read_table(file, columns=list(table.columns)).to_pylist()
        ]
        assert_same_rows(table.read(spark, str(tmp_path)).collect(), rows)
        assert (
            table.read(spark, str(tmp_path))
            .exceptAll(table.read(spark, data_dir))
            .isEmpty()
        )
    assert sorted(os.listdir(data_dir)) == input_listing


def test_erasure_retains_and_reports_files_from_other_jobs_or_within_grace_period(
    spark, worked_example, tmp_path
):
    preloaded_dir = str(tmp_path / "earlier")
    grace_period_dir = str(tmp_path / "patient")
    historical_load(spark, worked_example, preloaded_dir)
    existing_files = list(tmp_path.rglob("*.parquet"))
    for store_dir, grace_hours in ((preloaded_dir, 0), (grace_period_dir, 24)):
        report = erase_expired_data(
            spark, worked_example, store_dir, grace_hours=grace_hours
        ).collect()
        assert all(
            row.rows_in_files > row.rows_live and not row.rows_erased for row in report
        )
        assert not superseded_folders(spark, store_dir).isEmpty()
    assert all(file.exists() for file in existing_files)
