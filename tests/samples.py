"""Builders for small test datasets. All customers, support logs and corrupt values are synthetic."""

import random
import uuid
from datetime import date, datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from guestkeep.settings import BOOKING_CHANNELS, ROOM_TYPES, SEGMENTS
from guestkeep.sources.tables import (
    CAMPAIGN_HOLDOUTS,
    CAMPAIGN_OFFERS,
    FEED_BY_TABLE,
    GUEST_TABLES,
    OUTSIDE_SCORES,
    RESERVATIONS,
    SEGMENT_RULES,
)

CAMPAIGN_TABLES = (CAMPAIGN_OFFERS, CAMPAIGN_HOLDOUTS)
INPUT_TABLES = (
    SEGMENT_RULES,
    *GUEST_TABLES,
    *FEED_BY_TABLE.values(),
    OUTSIDE_SCORES,
    *CAMPAIGN_TABLES,
    RESERVATIONS,
)
BUSINESS, VACATION, OCCASIONAL = SEGMENTS
RULES = [(BUSINESS, 180, 3, 12), (VACATION, 90, 7, 4), (OCCASIONAL, 365, 5, 1)]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    RESERVATIONS.columns["status_changes"]: pa.list_(
        pa.struct({"status": pa.string(), "set_at": pa.timestamp("us")})
    ),
}

EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "None",
        "NULL",
        "\\N",
        "#not a comment",
        "  padded  ",
        "tab\there",
        "comma, here",
        "ends in \\",
    ],
    *[
        '"',
        '""',
        'said "no"',
        '\\"',
        '",\n"',
        "line\nbreak",
        "line\r\nbreak",
        "bare\rreturn",
        "\n",
        "\r",
    ],
    *[
        "\x00",
        '"\x00',
        '\x00"',
        "\N{BYTE ORDER MARK}mark",
        "café",
        "部屋 😥",
        "\N{LINE SEPARATOR}",
    ],
    "long thread " * 2000,
]


def write_rows(path, table, rows):
    """Write rows (dicts, or tuples in column order) to a single Parquet file with the table's schema."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    rows = [
        row if isinstance(row, dict) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir, segment_rules=RULES, **rows_by_table):
    """Write all input tables to ``data_dir`` and return its path. Tables with no rows supplied are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    rows_by_table["segment_rules"] = segment_rules
    for table in INPUT_TABLES:
        write_rows(table.path(data_dir), table, rows_by_table.pop(table.name, []))
    assert not rows_by_table
    return str(data_dir)


def customer(customer_id, job_category=BUSINESS, **changes):
    defaults = {
        "customer_id": customer_id,
        "join_date": date(2020, 1, 1),
        "age": 40,
        "job_category": job_category,
    }
    return defaults | changes


def booking(
    booking_id,
    customer_id=1,
    check_in="2024-12-01",
    nights=2,
    amount=100.0,
    status="Checked-Out",
    **changes,
):
    check_in_date = date.fromisoformat(str(check_in))
    return {
        "booking_id": booking_id,
        "customer_id": customer_id,
        "check_in_date": check_in_date,
        "check_out_date": check_in_date + timedelta(days=nights),
        "amount_spent": amount,
        "room_type": "Suite",
        "booking_channel": "Agent",
        "num_adults": 2,
        "num_children": 0,
        "special_requests": None,
        "status": status,
    } | changes


def note(
    interaction_id, customer_id=1, at="2024-06-01 09:00", text="Asked for towels."
):
    logged_at = at and datetime.fromisoformat(str(at))
    return {
        "interaction_id": interaction_id,
        "customer_id": customer_id,
        "logged_at": logged_at,
        "log_text": text,
    }


def message(message_id, row, batch_date="2025-01-07", days_late=1):
    batch_ts = datetime.fromisoformat(batch_date)
    return {
        "message_id": message_id,
        "batch_date": batch_ts.date(),
        "sent_at": batch_ts - timedelta(days=days_late),
        **row,
    }


def write_worked_example(data_dir):
    """Write a dataset of six customers covering both sides of the churn thresholds and the retention cutoff."""
    segments = [BUSINESS, BUSINESS, VACATION, OCCASIONAL, VACATION, OCCASIONAL]
    return write_tables(
        data_dir,
        customers=[
            customer(customer_id, segment)
            for customer_id, segment in enumerate(segments, start=1)
        ],
        bookings=[
            booking("b1", 1, "2024-07-04", 3, 360),
            booking("b2", 2, "2024-07-03", 2, 300),
            booking("b3", 3, "2024-09-01", 7, 2100),
            booking("b4", 3, "2024-12-21", 7, 840, "Cancelled"),
            booking("b5", 4, "2024-01-01", 5, 750),
            booking("b6", 4, "2020-01-02", 4, 480),
            booking("b7", 4, "2023-03-01", 1, 120, "No-Show"),
            booking("b8", 5, "2019-12-01", 7, 1050, "Cancelled"),
        ],
        support_logs=[
            note("l1", 1, "2020-01-02 11:59:59"),
            note("l2", 1, "2020-01-02 12:00:00"),
            note("l3", 5),
        ],
    )


class _EdgeCaseGenerator:
    """Generate random rows with frequent boundary values, ties, duplicates and nulls, where the tables allow them."""

    BOUNDARY_DAYS = [
        *[
            "1999-12-31",
            "2019-12-31",
            "2020-01-02",
            "2020-01-03",
            "2020-01-09",
            "2020-01-10",
            "2020-01-17",
        ],
        *[
            "2020-01-30",
            "2020-01-31",
            "2020-02-29",
            "2020-12-31",
            "2022-12-31",
            "2023-12-31",
            "2024-01-01",
        ],
        *[
            "2024-01-02",
            "2024-03-10",
            "2024-07-03",
            "2024-07-04",
            "2024-10-02",
            "2024-10-03",
            "2024-11-03",
        ],
        *[
            "2024-12-01",
            "2024-12-02",
            "2024-12-31",
            "2025-01-01",
            "2025-01-02",
            "2025-01-30",
            "2031-05-05",
        ],
    ]

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.ids = [-4, 0, 2**53 + 1, 2**53 + 2, *range(1, 240, 2)]

    def rarely(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.06 else default

    def uuid(self):
        return str(uuid.UUID(int=self.random.getrandbits(128)))

    def guest(self):
        """Return a customer ID from a skewed distribution: one hot key gets a third of rows; some IDs are orphans."""
        return (
            1
            if self.random.random() < 1 / 3
            else self.rarely(self.pick(self.ids[:-8]), -1, 2, 4, 301, 302, 239)
        )

    def day(self):
        recent_date = date(2024, 12, 31) - timedelta(
            days=int(self.random.expovariate(1 / 260))
        )
        return (
            date.fromisoformat(self.pick(self.BOUNDARY_DAYS))
            if self.random.random() < 0.3
            else recent_date
        )

    def time(self):
        time_of_day = self.pick(
            [
                "00:00",
                "02:30",
                "11:59:59.999999",
                "12:00",
                "12:00:00.000001",
                "23:59:59.999999",
            ]
        )
        return datetime.fromisoformat(f"{self.day()} {time_of_day}")

    def customer(self, customer_id):
        segment = self.rarely(
            self.pick([*SEGMENTS, *SEGMENTS, "commuter"]),
            "",
            "ALL",
            f"{VACATION} ",
            "é" * 51,
        )
        return customer(
            customer_id, segment, age=self.rarely(self.pick([18, 40, 100]), 17, 101, -3)
        )

    def booking(self, booking_id):
        return booking(
            booking_id,
            self.guest(),
            self.day(),
            self.rarely(self.pick([1, 2, 7, 30]), -2, 0, 31),
            self.rarely(
                self.pick([0.1, 0.2, 99.99, 250.0, 5000.0]),
                -0.01,
                0.0,
                5000.01,
                12345678.9,
            ),
            self.rarely(
                self.pick(["Checked-Out"] * 6 + ["Cancelled", "No-Show"]),
                "Checked-Out ",
                "",
                "s" * 21,
            ),
            room_type=self.rarely(
                self.pick(ROOM_TYPES), "", "suite", "r" * 50, "r" * 51
            ),
            booking_channel=self.rarely(self.pick(BOOKING_CHANNELS), "OTA", "c" * 51),
            num_adults=self.rarely(self.pick([1, 10]), 0, 11),
            num_children=self.rarely(self.pick([0, 10]), -1, 11),
            special_requests=self.rarely(
                self.pick([None, "None", "", "Crib"]), "🎂" * 100, "🎂" * 101
            ),
        )

    def note(self, interaction_id):
        return note(
            interaction_id,
            self.rarely(self.guest(), *self.ids[-4:]),
            self.time(),
            self.pick(EDGE_CASE_TEXTS),
        )

    def reservation(self, reservation_id):
        times = [
            None,
            datetime(2024, 6, 1),
            datetime(2024, 12, 31, 12),
            datetime(2024, 12, 31, 12, 0, 0, 1),
        ]
        statuses = ["Confirmed", "Confirmed", "confirmed", "Cancelled", None]
        changes = [
            self.rarely((self.pick(statuses), self.pick(times)), None)
            for _ in range(self.pick(range(4)))
        ]
        check_in = self.pick(
            [self.day(), date.fromisoformat(self.pick(self.BOUNDARY_DAYS[-5:]))]
        )
        row = (
            reservation_id,
            self.guest(),
            self.time(),
            check_in,
            check_in,
            self.pick([0.1, 0.2, 99.99]),
            changes,
        )
        return self.with_gaps(
            dict(zip(RESERVATIONS.columns, row)), keep=["reservation_id"]
        )

    def holdout(self, holdout_id):
        row = holdout_id, self.guest(), self.time()
        return self.with_gaps(
            dict(zip(CAMPAIGN_HOLDOUTS.columns, row)), keep=["holdout_id"]
        )

    def with_gaps(self, row, keep=()):
        return row | {
            column: None
            for column in row
            if column not in keep and self.random.random() < 0.03
        }

    def with_repeats(self, rows):
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [rows[0]] * (len(rows) // 2)
        )
        return self.random.sample(rows, len(rows))

    def feed(self, rows):
        batch_dates = ["2025-01-07", "2025-01-14", "2025-01-21", "2025-01-28"]
        message_ids = self.random.sample(range(-50, 10**12), len(rows))
        messages = [
            message(
                message_id,
                self.with_gaps(row),
                self.pick(batch_dates),
                self.pick([0.5, 7, 7.5]),
            )
            for message_id, row in zip(message_ids, rows)
        ]
        return self.with_repeats(messages)


def write_edge_case_tables(data_dir, seed):
    gen = _EdgeCaseGenerator(seed)
    bookings = [gen.booking(gen.uuid()) for _ in range(900)]
    bookings += [row | {"booking_id": gen.uuid()} for row in bookings[:30]]
    bookings += [
        booking(gen.uuid(), guest_id, gen.pick(gen.BOUNDARY_DAYS[:9]))
        for guest_id in gen.ids[-7:-1]
    ]
    logs = [gen.note(gen.uuid()) for _ in range(300)]
    booking_ids = (
        [None] * 8
        + [row["booking_id"] for row in bookings[:90]]
        + [gen.uuid() for _ in range(50)]
        + [""]
    )
    log_ids = (
        [None] * 5
        + [row["interaction_id"] for row in logs[:10]]
        + [gen.uuid() for _ in range(30)]
    )
    sign_up_ids = [None] * 8 + gen.ids[-10:] + [2, 301, 302, *range(400, 410)]
    scorers = {
        "fine": gen.random.random,
        "coarse": lambda: gen.pick([0.0, 0.25, 0.5, 0.75, 1.0]),
        "": lambda: 0.5,
        "a/b=c": lambda: 0.5 + gen.random.random() * 1e-12,
        "invalid": lambda: gen.pick([-1.0, 62.0, float("nan")]),
    }
    scoring_runs = [datetime(2024, 12, 23), datetime(2024, 12, 30)]
    scores = [
        (
            gen.rarely(gen.guest(), None),
            model,
            gen.pick(scoring_runs),
            gen.rarely(scorer(), None, 1.5),
        )
        for model, scorer in scorers.items()
        for _ in range(250)
    ]
    offers = [
        (
            offer_id,
            gen.guest(),
            gen.time(),
            gen.pick(["upgrade", "Upgrade", "unknown"]),
            gen.pick([0.0, 0.1, 19.99]),
        )
        for offer_id in range(200)
    ]
    return write_tables(
        data_dir,
        segment_rules=[*RULES, ("commuter", 10, 1, 30)],
        customers=[gen.customer(guest_id) for guest_id in gen.ids[:4] + gen.ids[5:]]
        + [customer(1, "commuter")],
        bookings=bookings,
        support_logs=logs,
        customer_feed=gen.feed(
            [gen.customer(gen.pick(sign_up_ids)) for _ in range(70)]
        ),
        booking_feed=gen.feed(
            [gen.booking(gen.pick(booking_ids)) for _ in range(300)] + bookings[100:110]
        ),
        support_log_feed=gen.feed([gen.note(gen.pick(log_ids)) for _ in range(80)]),
        outside_scores=gen.with_repeats(
            [*scores, (1, "one guest", datetime(2024, 12, 23), 0.9)]
        ),
        campaign_offers=gen.with_repeats(
            [
                gen.with_gaps(
                    dict(zip(CAMPAIGN_OFFERS.columns, offer)), keep=["offer_id"]
                )
                for offer in offers
            ]
        ),
        campaign_holdouts=gen.with_repeats(list(map(gen.holdout, range(120)))),
        reservations=list(map(gen.reservation, range(600))),
    )


def write_extreme_tables(data_dir):
    """Write tables with values at the limits of each type, mimicking sentinels such as year 9999 or the maximum ID."""
    days = ["0001-01-01", "1969-12-31", "2024-12-30", "9999-12-31"]
    orphan_ids = [-(2**63), 2**63 - 1]
    guest_ids = [-(2**62), 1, 2**62]
    visits = list(enumerate(product([*guest_ids, *orphan_ids], days)))
    return write_tables(
        data_dir,
        customers=[
            customer(guest_id, age=2**31 - 1, join_date=date.max)
            for guest_id in guest_ids
        ],
        bookings=[
            booking(f"b{n}", guest_id, day, 0, 999_999_999_999.99)
            for n, (guest_id, day) in visits
        ]
        + [
            booking(f"for ever {guest_id}", guest_id, date.min, check_out_date=date.max)
            for guest_id in guest_ids
        ],
        support_logs=[
            note(f"l{n}", guest_id, f"{day} 23:59:59.999999")
            for n, (guest_id, day) in visits
        ],
        customer_feed=[
            message(2**63 - 1, customer(None)),
            message(-(2**63), customer(None)),
        ],
        booking_feed=[
            message(n, booking(f"b{2 * n}", guest_id, day, 0))
            for n, (guest_id, day) in visits
        ],
        support_log_feed=[
            message(n, note(None, guest_id, day)) for n, (guest_id, day) in visits
        ],
        outside_scores=[
            (guest_id, "m", datetime.fromisoformat(day), n % 2 * 5e-324)
            for n, (guest_id, day) in visits
        ],
        campaign_offers=[
            (n, guest_id, datetime.fromisoformat(day), None, 0.01)
            for n, (guest_id, day) in visits
        ],
        campaign_holdouts=[
            (n, 1, datetime.fromisoformat(day)) for n, day in enumerate(days)
        ],
        reservations=[
            (n, guest_id, datetime.min, date.fromisoformat(day), None, 0.1, [])
            for n, (guest_id, day) in visits
        ],
    )
