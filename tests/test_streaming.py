"""A stream's result must not depend on arrival order, on how it is cut into batches, or on restarts."""

import os
import random
import re
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from guestkeep.plans.lifecycle.load import historical_load
from guestkeep.plans.lifecycle.upsert import upsert_bookings
from guestkeep.plans.quality.findings import orphan_rows
from guestkeep.sources import files, keyed, scratch
from guestkeep.sources.store import Store
from guestkeep.sources.tables import (
    BOOKING_FEED,
    BOOKINGS,
    CAMPAIGN_OFFERS,
    CUSTOMERS,
    FEED_BY_TABLE,
    GUEST_TABLES,
    SUPPORT_LOGS,
)
from guestkeep.streaming.cases import stream_support_cases
from guestkeep.streaming.ingest import stream_booking_ingest, stream_quality_monitor
from guestkeep.streaming.marketing import (
    stream_offer_conversions,
    stream_win_back_alerts,
)
from guestkeep.streaming.runner import Pace
from guestkeep.streaming.sync import stream_store_sync
from guestkeep.streaming.totals import (
    GUEST_STATE,
    stream_rfm_state,
    stream_weekly_booking_totals,
)
from tests.samples import (
    INPUT_TABLES,
    booking,
    customer,
    message,
    note,
    write_rows,
    write_tables,
)
from tests.support import Stopped, assert_matches_sql, records, stopping_at

STREAMING_JOB_SOURCES = {
    stream_booking_ingest: [BOOKING_FEED],
    stream_quality_monitor: [BOOKING_FEED],
    stream_weekly_booking_totals: [BOOKING_FEED],
    stream_win_back_alerts: [BOOKING_FEED],
    stream_rfm_state: [BOOKINGS],
    stream_support_cases: [SUPPORT_LOGS],
    stream_offer_conversions: [CAMPAIGN_OFFERS, BOOKINGS],
    stream_store_sync: list(FEED_BY_TABLE.values()),
}


def write_micro_batch(data_dir, table, number, rows):
    os.makedirs(table.path(data_dir), exist_ok=True)
    write_rows(f"{table.path(data_dir)}/{number}.parquet", table, rows)


@pytest.mark.parametrize("job", STREAMING_JOB_SOURCES)
def test_shuffled_deliveries_with_stops_on_both_sides_of_a_commit(
    spark, awkward, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(keyed, "MAX_PENDING_UPSERTS", 3)
    data_dir = str(tmp_path)
    rng = random.Random(5)
    pieces = defaultdict(list)
    for table in INPUT_TABLES:
        if table in STREAMING_JOB_SOURCES[job]:
            for row in records(awkward, table.name):
                pieces[table, rng.choice([0, 1, 2, 4, 5])].append(row)
        else:
            write_rows(table.path(data_dir), table, records(awkward, table.name))

    def run_with(*numbers):
        for table in STREAMING_JOB_SOURCES[job]:
            for number in numbers:
                write_micro_batch(data_dir, table, number, pieces[table, number])
        return job(spark, data_dir, f"{data_dir}/store", Pace(max_files_per_batch=1))

    def publish_and_stop(store, publish=Store.publish):
        publish(store)
        raise Stopped

    run_with(0)
    with stopping_at(Store, "publish"):
        run_with(1)
    with mock.patch.object(Store, "publish", publish_and_stop), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_with(2)
    assert_matches_sql(run_with(3, 4, 5), job.__name__, awkward)
    assert_matches_sql(run_with(), job.__name__, awkward)


def test_a_late_note_joins_two_cases(spark, tmp_path):
    def cases_after(number, *times):
        write_micro_batch(
            tmp_path, SUPPORT_LOGS, number, [note(at, at=at) for at in times]
        )
        cases = stream_support_cases(spark, str(tmp_path), f"{tmp_path}/store")
        return sorted(case.log_count for case in cases.collect())

    assert cases_after(
        0, "2024-03-09 12:00", "2024-03-13 12:00", "2024-03-15 12:00:00.000001"
    ) == [1, 1, 1]
    assert cases_after(1, "2024-03-11 12:00") == [1, 3]


def test_a_polling_stream_takes_in_files_as_they_come(spark, tmp_path):
    store_dir = f"{tmp_path}/store"

    def wait_for_stays(count):
        deadline = time.monotonic() + 120
        while [
            row.completed_count
            for row in GUEST_STATE.read(Store(spark, store_dir)).collect()
        ] != [count]:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)

    def arrive(name):
        write_rows(tmp_path / "incoming", BOOKINGS, [booking(name)])
        os.renames(tmp_path / "incoming", f"{BOOKINGS.path(tmp_path)}/{name}.parquet")

    arrive("first")
    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            stream_rfm_state, spark, str(tmp_path), store_dir, Pace(poll_seconds=1)
        )
        try:
            wait_for_stays(1)
            arrive("second")
            wait_for_stays(2)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_a_new_checkpoint_gives_all_rows_or_a_clear_error(spark, tmp_path):
    def run(job):
        return job(spark, str(tmp_path), f"{tmp_path}/{job.__name__}")

    write_micro_batch(tmp_path, BOOKING_FEED, 0, [message(1, booking("a"))])
    for job in (stream_booking_ingest, stream_quality_monitor):
        run(job)
        os.rename(
            tmp_path / job.__name__ / "_checkpoints",
            tmp_path / job.__name__ / "_mislaid",
        )
    write_micro_batch(tmp_path, BOOKING_FEED, 1, [message(2, booking("b"))])
    assert sorted(row.message_id for row in run(stream_booking_ingest).collect()) == [
        1,
        2,
    ]
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="doesn't match its store"):
            run(stream_quality_monitor)


def test_a_later_batch_shuffles_only_its_own_part_of_the_state(
    spark, tmp_path, as_if_large, executed_plans
):
    for number in (0, 1):
        executed_plans.clear()
        write_micro_batch(
            tmp_path,
            BOOKING_FEED,
            number,
            [message(number * 1000 + n, booking(f"b{n}")) for n in range(1000)],
        )
        stream_weekly_booking_totals(spark, str(tmp_path), f"{tmp_path}/store")
    plans = "\n".join(plan for plans in executed_plans.values() for plan in plans)
    # What stands between each scan of the state and the shuffle above it.
    *above_scans, _ = re.split(
        rf"FileScan parquet \[booking_id#.*cents#.*file:{re.escape(str(tmp_path)[:40])}",
        plans,
    )
    steps = [above.rpartition("Exchange hash")[2] for above in above_scans]
    assert steps and all(
        re.search("BroadcastHashJoin.*LeftSemi", between) for between in steps
    )


def test_scratch_tables_do_not_pile_up(spark, tmp_path):
    for number in range(20):
        write_micro_batch(tmp_path, SUPPORT_LOGS, number, [note(str(number), number)])
    folder = scratch.new_folder(spark, "table").rpartition("/")[0]
    seen = []
    before = files.list_names(spark, folder)

    def publish(store, publish=Store.publish):
        seen.append(files.list_names(spark, folder))
        publish(store)

    with mock.patch.object(Store, "publish", publish):
        cases = stream_support_cases(
            spark, str(tmp_path), f"{tmp_path}/store", Pace(max_files_per_batch=1)
        )
    assert cases.count() == 20 and seen == [before] * 20


def test_a_stream_follows_appends_to_a_store_and_refuses_rewrites(spark, tmp_path):
    history = [booking("a"), booking("b", 1, "2021-01-01")]
    folder = write_tables(tmp_path / "data", customers=[customer(1)], bookings=history)
    store_dir = str(tmp_path / "store")

    def stays():
        return (
            stream_rfm_state(spark, store_dir, f"{tmp_path}/state")
            .first()
            .completed_count
        )

    historical_load(spark, folder, store_dir)
    assert stays() == 2
    write_rows(BOOKING_FEED.path(folder), BOOKING_FEED, [message(1, booking("c"))])
    upsert_bookings(spark, folder, store_dir)
    assert stays() == 3
    write_rows(
        BOOKING_FEED.path(folder),
        BOOKING_FEED,
        [message(2, booking("a", status="Cancelled"))],
    )
    upsert_bookings(spark, folder, store_dir)
    with pytest.raises(ValueError, match="rewritten"):
        stays()


def test_a_booking_waits_for_its_guest_and_keys_are_assigned_once(spark, tmp_path):
    store_dir = f"{tmp_path}/store"
    for table in GUEST_TABLES:
        write_rows(table.path(tmp_path), table, [])

    def guests_after(number, sign_ups=(), bookings=(), notes=()):
        for feed, rows in zip(FEED_BY_TABLE.values(), (sign_ups, bookings, notes)):
            write_micro_batch(tmp_path, feed, number, rows)
        summary = stream_store_sync(spark, str(tmp_path), store_dir).collect()
        assert orphan_rows(spark, store_dir).isEmpty()
        return [(row.customer_id, row.booking_count, row.log_count) for row in summary]

    assert (
        guests_after(
            0,
            [message(1, customer(None))],
            [message(1, booking(None, 1))],
            [message(1, note(None))],
        )
        == []
    )
    os.rename(f"{store_dir}/_checkpoints", f"{store_dir}/_mislaid")
    assert guests_after(1, [message(2, customer(1)), message(3, customer(None))]) == [
        (1, 1, 1)
    ]
    assert (
        CUSTOMERS.read(spark, store_dir).select("customer_id").distinct().count() == 3
    )
