"""Test reports on small boundary-case datasets against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from guestkeep.plans.evaluation.calibration import cumulative_gains, score_calibration
from guestkeep.plans.features.activity import trailing_booking_history
from guestkeep.plans.features.lead_times import booking_lead_time_features
from guestkeep.plans.features.tiers import value_tier_migration
from guestkeep.plans.marketing.campaigns import (
    campaign_conversion,
    offer_uplift,
    retention_roi,
)
from guestkeep.plans.quality.findings import double_entered_stays, duplicate_keys
from guestkeep.plans.quality.scorecard import quality_scorecard
from guestkeep.plans.reports.churn import seasonal_guests
from guestkeep.plans.reports.history import (
    churn_backtest,
    churn_episodes,
    cohort_retention,
    recency_rule_false_alarms,
)
from guestkeep.plans.reports.returns import return_curve, second_stay_rates
from tests.samples import VACATION, booking, customer, message, note, write_tables
from tests.support import assert_same_rows

day = date.fromisoformat
at = datetime.fromisoformat


@pytest.fixture
def staying_on(tmp_path):
    """Return a dataset factory: one vacation customer (90-day churn threshold) per string of check-in dates."""

    def write_dataset(*histories, **tables):
        stays = [
            (guest_id, check_in)
            for guest_id, days in enumerate(histories, start=1)
            for check_in in days.split()
        ]
        bookings = [
            booking(f"b{n}", guest_id, check_in)
            for n, (guest_id, check_in) in enumerate(stays)
        ]
        bookings += [
            booking("cancelled", 1, "2024-12-15", status="Cancelled"),
            booking("of a stranger", 99),
        ]
        customers = [customer(i + 1, VACATION) for i in range(len(histories))]
        return write_tables(tmp_path, customers=customers, bookings=bookings, **tables)

    return write_dataset


def test_churn_backtest(spark, staying_on):
    # As of 31 October, recency is 90 days for a stay on 2 August and 91 days for one on 1 August.
    data_dir = staying_on(
        "2024-08-02", "2024-08-01 2024-12-31", "2024-11-30 2025-01-01", "2024-01-01"
    )
    assert_same_rows(
        churn_backtest(spark, data_dir, months=3).collect(),
        [
            (day("2024-10-31"), VACATION, 3, 2, 1, 0),
            (day("2024-11-30"), VACATION, 4, 3, 1, 0),
            (day("2024-12-31"), VACATION, 4, 2, 0, 1),
        ],
    )


def test_churn_episodes(spark, staying_on):
    data_dir = staying_on(
        "2024-01-01 2024-03-31 2024-03-31 2024-06-30 2025-01-01", "2024-10-02"
    )
    assert_same_rows(
        churn_episodes(spark, data_dir).collect(),
        [
            (1, day("2024-03-31"), VACATION, day("2024-06-30"), day("2024-06-30"), 91),
            (1, day("2024-06-30"), VACATION, day("2024-09-29"), None, 184),
        ],
    )


def test_cohort_retention(spark, staying_on):
    data_dir = staying_on(
        "2024-01-01 2024-04-01 2024-06-30",
        "2024-03-31 2024-12-31",
        "2024-04-01 2025-01-01",
    )
    q1_key = (VACATION, day("2024-01-01"))
    q2_key = (VACATION, day("2024-04-01"))
    assert_same_rows(
        cohort_retention(spark, data_dir).collect(),
        [
            (*q1_key, 0, 2, 2, 100.0),
            (*q1_key, 1, 1, 2, 50.0),
            (*q1_key, 3, 1, 2, 50.0),
            (*q2_key, 0, 1, 1, 100.0),
        ],
    )


def test_seasonal_guests(spark, staying_on):
    data_dir = staying_on(
        "2023-08-06 2023-08-07 2023-08-08 2024-05-31 2024-06-01",
        "2023-08-07 2023-08-08 2024-06-01",
        "2022-12-01 2023-02-28 2024-02-29",
        "2024-11-30 2024-03-01",
    )
    assert_same_rows(
        seasonal_guests(spark, data_dir).collect(),
        [
            (1, 1, 5, "summer", 0.8, True, True),
            (2, 1, 3, "summer", 1.0, False, False),
            (3, 1, 3, "winter", 1.0, True, False),
            (4, 0, 2, "spring", 0.5, False, False),
        ],
    )


def test_recency_rule_false_alarms(spark, staying_on):
    # At the end of 2023, recency is 366, 365, 91 and 90 days respectively. The last customer has no stays.
    data_dir = staying_on(
        "2022-12-30 2024-01-01",
        "2022-12-31 2025-01-01",
        "2023-10-01 2024-12-31",
        "2023-10-02",
        "",
    )
    assert_same_rows(
        recency_rule_false_alarms(spark, data_dir).collect(),
        [
            ("flat_365", VACATION, 4, 1, 1, 2, 100.0),
            ("segment", VACATION, 4, 3, 2, 1, 200 / 3),
        ],
    )


def test_value_tier_migration(spark, tmp_path):
    # The quartile boundaries move from 200, 300 and 400 to 225, 350 and 475.
    bookings = [
        booking(f"b{guest_id}", guest_id, "2023-12-31", amount=100 * guest_id)
        for guest_id in range(1, 6)
    ]
    bookings += [
        booking("more", 1, "2024-01-01", amount=900),
        booking("first", 6, "2024-12-31", amount=50),
    ]
    bookings += [booking("too late", 2, "2025-01-01", amount=5000)]
    data_dir = write_tables(
        tmp_path, customers=list(map(customer, range(1, 8))), bookings=bookings
    )
    assert_same_rows(
        value_tier_migration(spark, data_dir).collect(),
        [
            ("Low", "VIP", 1, 900.0),
            ("Low", "Low", 1, 0.0),
            ("Medium", "Medium", 1, 0.0),
            ("High", "High", 1, 0.0),
            ("VIP", "VIP", 1, 0.0),
            ("New", "Low", 1, 50.0),
        ],
    )


def test_trailing_booking_history(spark, tmp_path):
    rows = [
        booking("a", 1, "2023-01-01", amount=0.1),
        booking("b", 1, "2023-01-01", amount=0.2),
    ]
    rows += [
        booking("c", 1, "2024-01-01", status="No-Show"),
        booking("d", 1, "2024-01-02"),
    ]
    df = trailing_booking_history(spark, write_tables(tmp_path, bookings=rows)).drop(
        "customer_id", "check_in_date"
    )
    assert_same_rows(
        df.collect(),
        [
            ("a", None, 0, 0.0, 0),
            ("b", None, 0, 0.0, 0),
            ("c", 365, 2, 0.3, 0),
            ("d", 366, 0, 0.0, 1),
        ],
    )


@pytest.fixture
def campaign(staying_on):
    """Customers 1-3 get offers on 1 June; 1-4 check in 30, 31, -1 and 0 days after that date; 5-6 have no stays."""
    sent_at = at("2024-06-01 23:59")
    offers = [(1, 1, sent_at, "upgrade", 10.0)] * 2 + [
        (2, 1, sent_at, "upgrade", 0.5),
        (3, 2, sent_at, "upgrade", None),
    ]
    offers += [
        (4, 3, sent_at, None, 2.0),
        (5, 4, None, "upgrade", 7.0),
        (6, 99, sent_at, "upgrade", 7.0),
    ]
    holdouts = [(guest_id, guest_id, sent_at) for guest_id in (3, 4, 5, 6)] + [
        (7, 1, None)
    ]
    histories = (
        "2024-07-01 2024-07-01",
        "2024-07-02",
        "2024-05-31",
        "2024-06-01",
        "",
        "",
    )
    return staying_on(*histories, campaign_offers=offers, campaign_holdouts=holdouts)


def test_campaign_conversion(spark, campaign):
    expected = [
        (VACATION, "upgrade", 3, 2, 1, 50.0),
        (VACATION, "unknown", 1, 1, 0, 0.0),
    ]
    assert_same_rows(campaign_conversion(spark, campaign).collect(), expected)


def test_retention_roi(spark, campaign):
    assert_same_rows(
        retention_roi(spark, campaign).collect(), [(VACATION, 4, 12.5, 1, 200.0, 187.5)]
    )


def test_offer_uplift(spark, campaign):
    expected = (
        VACATION,
        2,
        3,
        1,
        1,
        1,
        1 / 2,
        1 / 3,
        1 / 6,
        1 / 3,
        math.sqrt(1 / 8 + 2 / 27),
    )
    assert_same_rows(offer_uplift(spark, campaign).collect(), [expected])


def test_booking_lead_time_features(spark, tmp_path):
    as_of = at("2024-12-31 12:00")
    after_as_of = at("2024-12-31 12:00:00.000001")
    rows = [
        (as_of, "2024-12-31", 1.0, None),
        (as_of, "2025-01-01", 2.0, [("Confirmed", as_of), ("Cancelled", as_of)]),
        (
            as_of,
            "2025-01-02",
            0.1,
            [("Cancelled", as_of), ("Confirmed", as_of), (None, as_of), None],
        ),
        (as_of, "2025-01-09", 0.2, [("Cancelled", after_as_of), ("Cancelled", None)]),
        (as_of, "2024-12-30", 4.0, []),
        (after_as_of, "2025-01-01", 8.0, []),
    ]
    reservations = [
        (n, 1, booked_at, day(check_in), None, *rest)
        for n, (booked_at, check_in, *rest) in enumerate(rows)
    ]
    data_dir = write_tables(
        tmp_path, customers=[customer(1), customer(2)], reservations=reservations
    )
    assert_same_rows(
        booking_lead_time_features(spark, data_dir).collect(),
        [(1, 4, 3.0, 1.5, 2, 0.3, day("2025-01-02")), (2, 0, None, None, 0, 0.0, None)],
    )


def test_duplicate_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customers=[customer(1), customer(2)],
        customer_feed=[
            message(1, customer(1)),
            message(2, customer(None)),
            message(3, customer(None)),
        ],
        bookings=[booking("a")],
        booking_feed=[
            message(1, booking("a", special_requests="")),
            message(2, booking("A")),
        ],
        support_log_feed=[message(1, note("n"))] * 2,
    )
    assert_same_rows(
        duplicate_keys(spark, data_dir).collect(),
        [
            ("customers", "1", 1, 1, 1, 1),
            ("bookings", "a", 1, 1, 1, 2),
            ("support_logs", "n", 0, 2, 1, 1),
        ],
    )


def test_quality_scorecard_and_duplicate_bookings(spark, tmp_path):
    bookings = [booking(booking_id, nights=30, amount=5000.0) for booking_id in "cab"]
    bookings += [
        booking("d", nights=30, amount=5000.0, special_requests=""),
        booking("e", nights=31, amount=5000.01),
    ]
    bookings += [
        booking("f", nights=0, amount=0.0, status="No-Show"),
        booking("g", nights=1, amount=-0.01),
    ]
    bookings += [booking("h", status="cancelled")]
    logs = [note("1"), note("2"), note("3", 99)]
    data_dir = write_tables(
        tmp_path,
        customers=[customer(1), customer(2)],
        bookings=bookings,
        support_logs=logs,
    )
    counts = {
        "valid_dates": 7,
        "valid_nights": 6,
        "valid_amounts": 6,
        "cancelled_or_no_show": 1,
        "double_entries": 2,
    }
    assert_same_rows(
        quality_scorecard(spark, data_dir).collect(),
        [(metric, count, 8, 12.5 * count) for metric, count in counts.items()]
        + [("customers_with_logs", 1, 2, 50.0)],
    )
    assert_same_rows(
        [row[:3] for row in double_entered_stays(spark, data_dir).collect()],
        [("b", "a", 3), ("c", "a", 3)],
    )


def test_return_curve(spark, staying_on):
    # Intervals of 10 and 91 days end in a return. Those of 0, 10 and 355 days are still open (right-censored).
    data_dir = staying_on(
        "2024-01-01 2024-01-11", "2024-10-01 2024-12-31", "2024-12-21"
    )
    expected = [(VACATION, 10, 4, 1, 0.75, False), (VACATION, 91, 2, 1, 0.375, True)]
    assert_same_rows(return_curve(spark, data_dir).collect(), expected)


def test_second_stay_rates(spark, staying_on):
    data_dir = staying_on(
        "2023-01-01 2024-01-01",
        "2023-01-01 2023-01-01 2024-01-02",
        "2024-01-01",
        "2024-01-02",
    )
    expected = [(VACATION, 2023, 2, 1, 365.0, 50.0), (VACATION, 2024, 1, 0, None, 0.0)]
    assert_same_rows(second_stay_rates(spark, data_dir).collect(), expected)


def test_calibration_and_gains(spark, staying_on):
    # Customers 1 and 3 have churned.
    scores = [
        (guest_id, "m", at("2024-12-30"), score)
        for guest_id, score in enumerate([1.0, 0.5, 0.5, 0.25], start=1)
    ]
    data_dir = staying_on(
        "2024-10-01", "2024-10-02", "2024-01-01", "2024-12-01", outside_scores=scores
    )
    overall_metrics = (0.25 + 0.25 + 0.0625) / 4, 0.25 / 4
    assert_same_rows(
        score_calibration(spark, data_dir, bands=2).collect(),
        [
            ("m", 0, 1, 0.25, 0.0, *overall_metrics),
            ("m", 1, 3, 2 / 3, 2 / 3, *overall_metrics),
        ],
    )
    expected = [("m", 1, 2, 1, 0.5, 0.5, 1.0), ("m", 2, 2, 1, 0.25, 1.0, 1.0)]
    assert_same_rows(cumulative_gains(spark, data_dir, slices=2).collect(), expected)
