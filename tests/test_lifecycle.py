"""Tests for the store's lifecycle jobs: parity with a sequential reference model, failure recovery and idempotency."""

import json
import uuid
from datetime import datetime, time, timedelta
from pathlib import Path

import pytest

from guestkeep.plans.features.incremental import rfm_incremental_update
from guestkeep.plans.features.rfm import rfm_features
from guestkeep.plans.lifecycle import refresh
from guestkeep.plans.lifecycle.append import (
    append_bookings,
    append_customers,
    append_support_logs,
    quarantine,
)
from guestkeep.plans.lifecycle.inspection import quarantined_rows, superseded_folders
from guestkeep.plans.lifecycle.load import (
    historical_load,
    load_quarantine,
    table_counts,
)
from guestkeep.plans.lifecycle.refresh import weekly_catch_up, weekly_refresh
from guestkeep.plans.lifecycle.retention import customer_purge_list, retention_cleanup
from guestkeep.plans.lifecycle.upsert import merge_quarantine, upsert_bookings
from guestkeep.plans.quality.findings import orphan_rows
from guestkeep.session import run_concurrently
from guestkeep.settings import REFRESH_TIME
from guestkeep.sources.store import Store
from guestkeep.sources.tables import (
    BOOKING_FEED,
    BOOKINGS,
    CUSTOMER_FEED,
    CUSTOMERS,
    FEED_BY_TABLE,
    GUEST_TABLES,
    SUPPORT_LOGS,
)
from tests.samples import booking, customer, message, note, write_rows, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    records,
    rows_scanned,
    stopping_at,
)


class ReferenceStore:
    """Dict-based reference implementation of the store. Unique sentinel objects represent store-generated keys."""

    def __init__(self, data_dir):
        self.rows = {
            table: {row[table.key]: row for row in records(data_dir, table.name)}
            for table in GUEST_TABLES
        }
        self.feeds = {
            table: records(data_dir, feed.name) for table, feed in FEED_BY_TABLE.items()
        }

    def outcome(self, table, row):
        if any(
            row[column] is None
            for column in set(table.columns)
            - {table.key, "special_requests", "logged_at"}
        ):
            return "missing_value"
        if any(
            len(row[column] or "") > max_length
            for column, max_length in table.max_lengths.items()
        ):
            return "too_long"
        if table is not CUSTOMERS and row["customer_id"] not in self.rows[CUSTOMERS]:
            return "unknown_customer"
        return "duplicate_id" if row[table.key] in self.rows[table] else "appended"

    def append(self, table, batch_date=None):
        outcomes = {}
        for row in sorted(self.feeds[table], key=lambda row: row["message_id"]):
            if row["message_id"] not in outcomes and batch_date in (
                None,
                row["batch_date"],
            ):
                outcomes[row["message_id"]] = self.outcome(table, row)
                if outcomes[row["message_id"]] == "appended":
                    self.rows[table][
                        object() if row[table.key] is None else row[table.key]
                    ] = row
        return outcomes

    def keep(self, table, predicate):
        self.rows[table] = {
            key: row for key, row in self.rows[table].items() if predicate(row)
        }

    def sizes(self):
        return [len(rows) for rows in self.rows.values()]

    def refresh(self, run_time, batch_date=None):
        initial_counts = self.sizes()
        cutoff = run_time - timedelta(days=1825)
        self.keep(
            BOOKINGS,
            lambda row: datetime.combine(row["check_in_date"], time.min) >= cutoff,
        )
        self.keep(SUPPORT_LOGS, lambda row: row["logged_at"] >= cutoff)
        referenced_ids = {
            row["customer_id"]
            for table in (BOOKINGS, SUPPORT_LOGS)
            for row in self.rows[table].values()
        }
        self.keep(CUSTOMERS, lambda row: row["customer_id"] in referenced_ids)
        retained_counts = self.sizes()
        message_counts = [
            len(self.append(CUSTOMERS, batch_date)),
            len(self.append(BOOKINGS, batch_date)),
            0,
        ]
        return [
            (
                table.name,
                before,
                before - retained,
                after - retained,
                processed - after + retained,
                after,
            )
            for table, before, retained, processed, after in zip(
                GUEST_TABLES,
                initial_counts,
                retained_counts,
                message_counts,
                self.sizes(),
            )
        ]


def collect_store_tables(spark, store_dir):
    store = Store(spark, store_dir)
    quarantine_factories = quarantine, load_quarantine, merge_quarantine
    tables = [
        *GUEST_TABLES,
        *(factory(table) for factory in quarantine_factories for table in GUEST_TABLES),
    ]
    return {
        table.name: sorted(store.read(table).collect(), key=repr)
        for table in tables
        if store.has(table)
    }


@pytest.fixture(params=["medium", "awkward", "extreme", "empty"])
def data_dir(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, table", [(append_bookings, BOOKINGS), (append_support_logs, SUPPORT_LOGS)]
)
def test_append_stores_valid_rows_and_quarantines_rejected_rows(
    spark, data_dir, tmp_path, job, table
):
    reference = ReferenceStore(data_dir)
    expected = [tuple(row.values()) for row in reference.rows[table].values()]
    if table is BOOKINGS:
        reference.append(CUSTOMERS)
    outcomes = reference.append(table)
    messages = {row["message_id"]: row for row in reference.feeds[table]}

    results = job(spark, data_dir, str(tmp_path)).collect()
    assert sorted(result[:2] for result in results) == sorted(outcomes.items())
    for result in results:
        row = messages[result.message_id]
        assert result[table.key] == row[table.key]
        if result.outcome != "appended":
            assert set(result[3:]) == {None}
            continue
        assert result.stored_id == (
            str(uuid.UUID(result.stored_id))
            if row[table.key] is None
            else row[table.key]
        )
        expected_row = row | {
            table.key: result.stored_id,
            "logged_at": row.get("logged_at") or REFRESH_TIME,
        }
        assert table is BOOKINGS or result.stored_at == expected_row["logged_at"]
        expected.append(tuple(expected_row[column] for column in table.columns))

    stored_tables = collect_store_tables(spark, tmp_path)
    assert_same_rows(stored_tables[table.name], expected)
    assert len({row[0] for row in expected}) == len(expected)
    rejected = [
        (*messages[message_id].values(), outcome)
        for message_id, outcome in outcomes.items()
        if outcome != "appended"
    ]
    assert_same_rows(stored_tables[quarantine(table).name], rejected)


def test_weekly_refresh(spark, data_dir):
    assert_same_rows(
        weekly_refresh(spark, data_dir).collect(),
        ReferenceStore(data_dir).refresh(REFRESH_TIME),
    )


def test_weekly_catch_up(spark, data_dir):
    reference = ReferenceStore(data_dir)
    batch_dates = sorted(
        {
            row["batch_date"]
            for table in (CUSTOMERS, BOOKINGS)
            for row in reference.feeds[table]
        }
    )
    expected = [
        (day, *stats)
        for day in batch_dates
        for stats in reference.refresh(datetime.combine(day, time(12)), day)
    ]
    assert_same_rows(weekly_catch_up(spark, data_dir).collect(), expected)


def test_catch_up_scans_unchanged_partitions_no_more_than_a_single_refresh(
    spark, tmp_path
):
    bookings = [booking(f"b{n}", n % 20) for n in range(10_000)]
    feed = [
        message(1, booking("b1"), "2025-01-07"),
        message(2, booking("b2"), "2025-01-14"),
    ]
    store_dir = write_tables(
        tmp_path,
        customers=list(map(customer, range(20))),
        bookings=bookings,
        booking_feed=feed,
    )
    retention_cleanup(spark, store_dir, store_dir)
    with rows_scanned(spark) as scanned_row_count:
        report = (
            weekly_catch_up(spark, store_dir, store_dir)
            .where("table_name = 'bookings'")
            .collect()
        )
    assert [row[2:] for row in report] == [(len(bookings), 0, 0, 1, len(bookings))] * 2
    assert scanned_row_count() < 2.5 * len(bookings)


def test_catch_up_tracks_primary_and_foreign_keys_across_weeks_with_invalid_stored_rows(
    spark, tmp_path
):
    # The duplicate and null values are synthetic test data.
    invalid_bookings = [
        booking("twice"),
        booking("twice"),
        booking(None),
        booking("stray", None),
    ]
    input_dir = write_tables(
        tmp_path,
        customers=[customer(1), customer(2), customer(None)],
        bookings=[
            *invalid_bookings,
            booking("undated", check_in_date=None),
            booking("expiring", 2, "2020-04-02"),
        ],
        booking_feed=[
            message(1, booking("expiring"), "2025-03-25"),
            message(2, booking("new"), "2025-03-25"),
            message(3, booking("expiring"), "2025-04-08"),
            message(4, booking("new"), "2025-04-08"),
            message(5, booking("twice"), "2025-04-08"),
            message(6, booking("of a purged guest", 2), "2025-04-08"),
            *[message(7, booking(None), "2025-04-08")] * 2,
        ],
    )
    report = weekly_catch_up(spark, input_dir).collect()
    assert [row[2:] for row in report if row.table_name == "bookings"] == [
        (6, 1, 1, 1, 6),
        (6, 1, 2, 3, 7),
    ]
    assert [row[2:] for row in report if row.table_name == "customers"] == [
        (3, 1, 0, 0, 2),
        (2, 1, 0, 0, 1),
    ]


@pytest.mark.parametrize(
    "job, publication",
    [
        (historical_load, 2),
        (historical_load, 3),
        (append_customers, 2),
        (append_bookings, 2),
        (append_support_logs, 2),
        (weekly_refresh, 2),
        (weekly_catch_up, 4),
    ],
)
def test_job_is_resumable_and_idempotent(spark, awkward, tmp_path, job, publication):
    def run_job(store_dir):
        return job(spark, awkward, store_dir).collect()

    baseline_dir = str(tmp_path / "unbroken")
    interrupted_dir = str(tmp_path / "broken")
    with stopping_at(Store, "publish", publication):
        run_job(interrupted_dir)
    expected, resumed = run_concurrently(
        spark, lambda: run_job(baseline_dir), lambda: run_job(interrupted_dir)
    )
    assert_same_rows(resumed, expected)
    assert_same_rows(run_job(interrupted_dir), expected)
    assert collect_store_tables(spark, interrupted_dir) == collect_store_tables(
        spark, baseline_dir
    )


def test_historical_load_enforces_every_constraint(spark, tmp_path, as_if_large):
    data_dir = write_tables(
        tmp_path / "data",
        customers=[
            customer(1, age=500),
            customer(2, "x" * 51),
            customer(3),
            customer(3),
            customer(None),
        ],
        bookings=[
            booking("kept", amount=-5, special_requests="🎂" * 100),
            booking("long", special_requests="🎂" * 101),
            booking("of a refused parent", 2),
            booking("gap", status=None),
            booking("twice"),
            booking("twice", amount=1),
        ],
        support_logs=[note("kept", text=""), note("stranger", 99)],
    )
    store_dir = str(tmp_path / "store")
    report = historical_load(spark, data_dir, store_dir).collect()
    assert_same_rows(
        report,
        [("customers", 5, 4, 1), ("bookings", 6, 5, 1), ("support_logs", 2, 1, 1)],
    )
    rejected = (
        quarantined_rows(spark, store_dir)
        .where("quarantine = 'bookings_load_quarantine'")
        .collect()
    )
    assert {
        json.loads(record.row)["booking_id"]: record.reason for record in rejected
    } == {
        "long": "too_long",
        "of a refused parent": "unknown_customer",
        "gap": "missing_value",
        "twice": "duplicate_id",
    }
    assert orphan_rows(spark, store_dir).isEmpty()


def test_create_only_leaves_typed_empty_tables_to_load_later(
    spark, worked_example, tmp_path
):
    assert [
        row.rows_stored
        for row in historical_load(spark, worked_example, str(tmp_path), True).collect()
    ] == [0] * 3
    assert Store(spark, tmp_path).read(BOOKINGS).dtypes == list(
        BOOKINGS.columns.items()
    )
    assert [
        row.rows_stored
        for row in historical_load(spark, worked_example, str(tmp_path)).collect()
    ] == [6, 8, 3]


def test_historical_load_requires_an_empty_store(spark, worked_example, tmp_path):
    retention_cleanup(spark, worked_example, str(tmp_path))
    with pytest.raises(ValueError, match="empty store"):
        historical_load(spark, worked_example, str(tmp_path))


def test_retention_is_atomic_and_idempotent(spark, worked_example, tmp_path):
    store_dir = str(tmp_path)
    decisions = {
        row.customer_id: row.decision
        for row in customer_purge_list(spark, worked_example).collect()
    }
    assert decisions == {5: "held_back", 6: "purged"}
    with stopping_at(Store, "publish", 2):
        retention_cleanup(spark, worked_example, store_dir)
    assert [row.row_count for row in table_counts(spark, store_dir).collect()] == [
        6,
        8,
        3,
    ]

    report = retention_cleanup(spark, worked_example, store_dir).collect()
    assert_same_rows(
        report,
        [
            ("customers", 6, 1, 1, 5),
            ("bookings", 8, 2, 0, 6),
            ("support_logs", 3, 1, 0, 2),
        ],
    )
    assert [
        row.interaction_id
        for row in collect_store_tables(spark, store_dir)["support_logs"]
    ] == ["l2", "l3"]
    assert {
        row.rows_deleted
        for row in retention_cleanup(spark, worked_example, store_dir).collect()
    } == {0}


@pytest.mark.parametrize(
    "cutoff, kept",
    [
        ("2020-03-31 00:00", 3),
        ("2020-03-31 00:00:01", 2),
        ("2020-04-01 00:00", 2),
        ("2021-01-01", 1),
    ],
)
def test_retention_does_not_rewrite_partitions_after_the_cutoff(
    spark, tmp_path, cutoff, kept
):
    days = ["2019-12-31", "2020-03-30", "2020-03-31", "2020-04-01", "2024-12-01"]
    store_dir = write_tables(
        tmp_path,
        customers=[customer(1)],
        bookings=[booking(day, check_in=day) for day in days],
    )
    historical_load(spark, store_dir, store_dir)
    latest_part = Store(spark, store_dir).parts(BOOKINGS)[-1]
    retention_cleanup(
        spark,
        store_dir,
        store_dir,
        datetime.fromisoformat(cutoff) + timedelta(days=1825),
    )
    assert (
        sorted(row.booking_id for row in BOOKINGS.read(spark, store_dir).collect())
        == days[-kept:]
    )
    assert latest_part in Store(spark, store_dir).parts(BOOKINGS)


def test_superseded_folders_lists_exactly_the_unreferenced_directories(
    spark, worked_example, tmp_path
):
    historical_load(spark, worked_example, str(tmp_path))
    assert superseded_folders(spark, str(tmp_path)).isEmpty()
    retention_cleanup(spark, worked_example, str(tmp_path))
    store = Store(spark, tmp_path)
    tables = [*GUEST_TABLES, *map(load_quarantine, GUEST_TABLES)]
    live_dirs = [
        tmp_path / part.path for table in tables for part in store.parts(table)
    ]
    superseded_dirs = [
        Path(directory)
        for (directory,) in superseded_folders(spark, str(tmp_path)).collect()
    ]
    listed_files = [
        file
        for directory in live_dirs + superseded_dirs
        for file in directory.rglob("*.parquet")
    ]
    assert superseded_dirs and sorted(listed_files) == sorted(
        tmp_path.rglob("*.parquet")
    )


def test_failed_cleanup_rolls_back_and_append_continues(
    spark, small, tmp_path, monkeypatch, caplog
):
    def fail_after_partial_write(store, cutoff):
        store.replace(BOOKINGS, BOOKINGS.empty(spark))
        raise OSError("disk full")

    monkeypatch.setattr(refresh, "expire", fail_after_partial_write)
    customer_stats, booking_stats, _ = weekly_refresh(
        spark, small, str(tmp_path)
    ).collect()
    assert (customer_stats.rows_deleted, booking_stats.rows_deleted) == (0, 0)
    assert customer_stats.rows_appended > 0 and booking_stats.rows_appended > 0
    assert "disk full" in caplog.text


@pytest.mark.parametrize("avoid_all_known_ids, assigned", [(False, 2), (True, 52)])
def test_id_assignment_optionally_skips_purged_and_unknown_customer_ids(
    spark, tmp_path, avoid_all_known_ids, assigned
):
    store_dir = write_tables(
        tmp_path,
        customers=[customer(1), customer(50)],
        bookings=[booking("b")],
        booking_feed=[message(1, booking("of a stranger", 51))],
    )
    weekly_refresh(spark, store_dir, store_dir)
    write_rows(
        CUSTOMER_FEED.path(store_dir), CUSTOMER_FEED, [message(1, customer(None))]
    )
    assert (
        append_customers(spark, store_dir, store_dir, avoid_all_known_ids)
        .first()
        .customer_id
        == assigned
    )


def test_existing_store_assigns_the_same_ids_as_a_new_store(spark, tmp_path):
    tables = {
        "customers": [customer(1), customer(50)],
        "bookings": [booking("b"), booking("orphan", 900_000)],
    }
    input_dir = write_tables(
        tmp_path / "data", customer_feed=[message(1, customer(None))], **tables
    )
    retention_cleanup(spark, input_dir, f"{tmp_path}/store")
    assert (
        append_customers(spark, input_dir, f"{tmp_path}/store").first().customer_id
        == 51
    )


def test_processed_messages_do_not_reinsert_expired_rows(spark, tmp_path):
    store_dir = write_tables(
        tmp_path,
        customer_feed=[message(1, customer(7))],
        booking_feed=[message(1, booking("b", 7))],
    )
    assert [
        row.rows_after for row in weekly_refresh(spark, store_dir, store_dir).collect()
    ] == [1, 1, 0]
    assert [
        row.rows_after
        for row in weekly_refresh(
            spark, store_dir, store_dir, datetime(2031, 1, 1)
        ).collect()
    ] == [0] * 3


def test_upsert_keeps_the_update_with_the_highest_message_id_across_runs(
    spark, tmp_path
):
    bookings = [
        booking("old", check_in="2021-01-01"),
        booking("b", special_requests="Crib"),
    ]
    store_dir = write_tables(tmp_path, customers=[customer(1)], bookings=bookings)
    historical_load(spark, store_dir, store_dir)
    oldest_part = Store(spark, store_dir).parts(BOOKINGS)[0]

    def run_upsert(*messages):
        write_rows(
            BOOKING_FEED.path(store_dir),
            BOOKING_FEED,
            [*messages, message(1, booking(None))],
        )
        merged_rows = upsert_bookings(spark, store_dir, store_dir).collect()
        return {
            row.booking_id: (row.amount_spent, row.special_requests, row.merge_action)
            for row in merged_rows
        }

    assert run_upsert(message(9, booking("b", check_in="2023-05-05", amount=9)))[
        "b"
    ] == (9, None, "updated")
    assert run_upsert(
        message(5, booking("b", amount=5)), message(6, booking("new"))
    ) == {
        "old": (100, None, "unchanged"),
        "b": (9, None, "unchanged"),
        "new": (100, None, "inserted"),
    }
    assert oldest_part in Store(spark, store_dir).parts(BOOKINGS)
    assert Store(spark, store_dir).read(merge_quarantine(BOOKINGS)).count() == 1
    assert rfm_features(spark, store_dir).first().monetary_total_spent == 209


def test_interrupted_upsert_leaves_the_table_unchanged(spark, awkward, tmp_path):
    with stopping_at(Store, "publish", 2):
        upsert_bookings(spark, awkward, str(tmp_path))
    assert_same_rows(
        BOOKINGS.read(spark, str(tmp_path)).collect(),
        BOOKINGS.read(spark, awkward).collect(),
    )
    assert_matches_sql(
        upsert_bookings(spark, awkward, str(tmp_path)), "upsert_bookings", awkward
    )
    assert (
        upsert_bookings(spark, awkward, str(tmp_path))
        .where("merge_action <> 'unchanged'")
        .isEmpty()
    )
