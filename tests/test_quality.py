"""Test data quality rules on boundary values and on tables with invalid schemas."""

import pandas as pd
from pyspark.sql import functions as F

from guestkeep.plans.quality.findings import failure_cases
from guestkeep.plans.quality.rules import booking_stages
from guestkeep.plans.quality.validation import (
    quality_audit,
    validate,
    validate_bookings,
    validate_support_logs,
)
from guestkeep.settings import DEFAULT_LIMITS, QualityLimits
from guestkeep.sources.tables import BOOKINGS
from tests.samples import booking, customer, message, note, write_tables

BOOKING_BATCHES = [
    (
        "valid",
        [
            booking("a", amount=0, nights=1),
            booking("b", amount=5000, nights=30),
            booking(None),
            booking(None),
        ],
    ),
    ("schema", [booking("a", amount=5000.01, nights=0)]),
    ("schema", [booking("a", amount=None)]),
    ("schema", [booking("a", check_out_date=None)]),
    ("schema", [booking("a", status="checked-out")]),
    ("date_order", [booking("a", nights=0), booking("a")]),
    ("duplicate_id", [booking("a", nights=31), booking("a")]),
    ("nights", [booking("a", nights=31)]),
]


def to_feed_messages(batches):
    return [
        message(0, row, f"2025-01-{day:02}")
        for day, (_, rows) in enumerate(batches, start=1)
        for row in rows
    ]


def collect_verdicts(report_df):
    return [row.verdict for row in sorted(report_df.collect())]


def test_verdict_is_first_failing_stage_under_configured_limits(spark, tmp_path):
    data_dir = write_tables(tmp_path, booking_feed=to_feed_messages(BOOKING_BATCHES))
    assert collect_verdicts(validate_bookings(spark, data_dir)) == [
        verdict for verdict, _ in BOOKING_BATCHES
    ]
    lenient = collect_verdicts(
        validate_bookings(
            spark, data_dir, QualityLimits(max_booking_amount=6000, max_nights=31)
        )
    )
    assert (lenient[1], lenient[-1]) == ("date_order", "valid")


def test_support_log_batch_verdicts(spark, tmp_path):
    batches = [
        ("valid", [note("a", None, None, " "), note("a", text="NULL")]),
        ("empty_text", [note("a", 0, text="")]),
        ("empty_text", [note("a", text=None)]),
        ("customer_id", [note("a", 0)]),
    ]
    data_dir = write_tables(tmp_path, support_log_feed=to_feed_messages(batches))
    assert collect_verdicts(validate_support_logs(spark, data_dir)) == [
        verdict for verdict, _ in batches
    ]
    path = tmp_path / "support_log_feed.parquet"
    pd.read_parquet(path, dtype_backend="pyarrow").drop(columns="logged_at").to_parquet(
        path
    )
    assert collect_verdicts(validate_support_logs(spark, data_dir)) == ["columns"] * 4


def test_required_columns_must_exist_with_expected_types(spark, worked_example):
    df = BOOKINGS.read(spark, worked_example)

    def run_validation(input_df):
        return validate(input_df, BOOKINGS, booking_stages(DEFAULT_LIMITS)).first()

    assert (
        run_validation(
            df.union(df)
            .drop("booking_id", "special_requests")
            .withColumn("extra", F.lit(1))
        )[-1]
        == "valid"
    )
    assert (
        run_validation(
            df.withColumn("check_in_date", F.col("check_in_date").cast("timestamp"))
        ).verdict
        == "valid"
    )
    assert run_validation(df.drop("status")) == (8, None, 0, 0, 0, "columns")
    assert run_validation(df.withColumn("check_in_date", F.lit("soon"))) == (
        8,
        None,
        None,
        0,
        None,
        "columns",
    )


def test_audit_continues_after_invalid_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, support_logs=[note("a", -1)])
    # These synthetic files are deliberately invalid.
    (tmp_path / "bookings.parquet").write_text("not Parquet")
    pd.DataFrame([customer(1)]).drop(columns="age").to_parquet(
        tmp_path / "customers.parquet"
    )
    failed = {
        row.table_name: row.check_name
        for row in quality_audit(spark, data_dir).where("is_verdict").collect()
    }
    assert failed == {
        "bookings": "readable",
        "customers": "columns",
        "support_logs": "customer_id",
    }


def test_failure_cases_lists_every_violation_in_a_row(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bookings=[booking("a", 0, amount=12345678.9, room_type=None), booking("b")],
    )
    assert {row[2:] for row in failure_cases(spark, data_dir).collect()} == {
        ("customer_id", "greater_than", "0"),
        ("amount_spent", "in_range", "12345678.90"),
        ("room_type", "not_null", None),
    }
