"""Generate synthetic customers, bookings, support notes and weekly batches."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.dates import subtract_years
from guestkeep.functions.draws import KeyedRandom
from guestkeep.operators.joins import join_settings
from guestkeep.operators.ordering import add_row_numbers
from guestkeep.plans.synthesis.columns import (
    LOST_BOOKING_SHARE,
    customer_columns,
    note_columns,
    with_booking_columns,
)
from guestkeep.session import collect_at_most, run_concurrently, shuffle_partitions
from guestkeep.settings import HISTORY_YEARS, REPORT_DATE, REPORT_TIME, SEED
from guestkeep.sources import files
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.scratch import materialize
from guestkeep.sources.store import Store
from guestkeep.sources.tables import (
    BOOKING_FEED,
    BOOKINGS,
    CUSTOMER_FEED,
    CUSTOMERS,
    SEGMENT_RULES,
    SUPPORT_LOGS,
    Table,
)

MAX_SEGMENTS = 10_000
CUSTOMERS_WITH_NOTES_SHARE = 0.3
MAX_NOTES = 5
# Default weekly volume, as the number of existing customers per sign-up and per booking.
CUSTOMERS_PER_SIGN_UP = 100
CUSTOMERS_PER_BOOKING = 25
# Message ids are offset by the batch date's ordinal times this value, so later batches have higher ids.
_MESSAGE_IDS_PER_DAY = 10**12


def _save(df: DataFrame, table: Table, output_dir: str | None) -> DataFrame:
    """Write Parquet under the table's name so other jobs can use the output directory as their ``data_dir``."""
    return Outputs(df.sparkSession, output_dir).save_parquet(
        f"{table.name}.parquet", table.conform(df)
    )


def _join_segment_rules(
    df: DataFrame, segment_rules: DataFrame, spread_by: str = "customer_id"
) -> DataFrame:
    """Join the segment rules on ``job_category``, dropping rows with no matching rule."""
    return join_settings(df, segment_rules, "job_category", spread_by).where(
        "bookings_per_year IS NOT NULL"
    )


def _fan_out(df: DataFrame, child_count: Column) -> DataFrame:
    """Explode each row into copies with a 1-based ``child_no``. Repartition first, as the output is much larger."""
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), "customer_id")
    return repartitioned.withColumn(
        "child_no", F.explode(F.sequence(F.lit(1), child_count.cast("int")))
    )


def make_customers(
    segment_rules: DataFrame, first_id: int, count: int, until: date, seed: int
) -> DataFrame:
    """Generate ``count`` customers with consecutive ids and uniformly sampled segments."""
    segments = sorted(
        rule.job_category
        for rule in collect_at_most(segment_rules, MAX_SEGMENTS, "segments")
    )
    if not segments:
        raise ValueError("Stand-in customers need at least one segment")
    ids = segment_rules.sparkSession.range(first_id, first_id + count).toDF(
        "customer_id"
    )
    return ids.withColumns(
        customer_columns(KeyedRandom(seed, "customer_id"), segments, until)
    )


def synth_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_count: int | None = None,
    until: date = REPORT_DATE,
    seed: int = SEED,
) -> DataFrame:
    """Generate a synthetic customer table, defaulting to the real table's row count."""
    count = CUSTOMERS.read(spark, data_dir).count() if row_count is None else row_count
    return _save(
        make_customers(SEGMENT_RULES.read(spark, data_dir), 1, count, until, seed),
        CUSTOMERS,
        output_dir,
    )


def synth_bookings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: date = REPORT_DATE,
    years: int = HISTORY_YEARS,
    lost_share: float = LOST_BOOKING_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Generate a synthetic booking history where each customer books at 0.5 to 1.5 times their segment's rate."""
    guests = _join_segment_rules(
        CUSTOMERS.read(spark, data_dir), SEGMENT_RULES.read(spark, data_dir)
    )
    rate_multiplier = KeyedRandom(seed, "customer_id").uniform("appetite", 0.5, 1.5)
    exploded = _fan_out(
        guests,
        F.greatest(
            F.floor(years * F.col("bookings_per_year") * rate_multiplier), F.lit(1)
        ),
    )
    start_date = subtract_years(until, years) + timedelta(days=1)
    rng = KeyedRandom(seed, F.lit(until), "customer_id", "child_no")
    return _save(
        with_booking_columns(exploded, rng, start_date, until, lost_share),
        BOOKINGS,
        output_dir,
    )


def synth_support_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: datetime = REPORT_TIME,
    seed: int = SEED,
) -> DataFrame:
    """Generate one to five synthetic support notes, dated in the last two years, for a random 30% of customers."""
    customer_rng = KeyedRandom(seed, "customer_id")
    sampled = CUSTOMERS.read(spark, data_dir).where(
        customer_rng.uniform("has notes") < CUSTOMERS_WITH_NOTES_SHARE
    )
    exploded = _fan_out(sampled, customer_rng.integer("note count", 1, MAX_NOTES))
    notes = exploded.withColumns(
        note_columns(KeyedRandom(seed, "customer_id", "child_no"), until)
    )
    return _save(notes, SUPPORT_LOGS, output_dir)


def _as_messages(df: DataFrame, seq_no: Column, batch_date: date) -> DataFrame:
    envelope = {
        "message_id": seq_no + batch_date.toordinal() * _MESSAGE_IDS_PER_DAY,
        "batch_date": F.lit(batch_date),
    }
    return df.withColumns(
        {**envelope, "sent_at": F.lit(batch_date).cast("timestamp_ntz")}
    )


def synth_weekly_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_customers: int | None = None,
    bookings: int | None = None,
    new_customer_weight: int = 2,
    until: date = REPORT_DATE,
    seed: int = SEED,
) -> DataFrame:
    """Generate a synthetic weekly batch of new customers and bookings, and return the bookings.

    Each booking's customer is sampled with replacement, with a new customer ``new_customer_weight`` times as likely
    as an existing one. Both tables are published together in the output directory as feeds for the weekly refresh.
    """
    if output_dir and any(
        files.exists(spark, feed.path(output_dir))
        for feed in (CUSTOMER_FEED, BOOKING_FEED)
    ):
        raise FileExistsError(
            f"{output_dir} holds delivered feeds, which a stand-in batch would hide"
        )
    customers = CUSTOMERS.read(spark, data_dir)
    rules = SEGMENT_RULES.read(spark, data_dir)
    guests = _join_segment_rules(customers, rules).select("customer_id", "job_category")
    (existing, existing_count), [(max_id,)] = run_concurrently(
        spark,
        lambda: add_row_numbers(guests, ["customer_id"], "place"),
        customers.agg(F.zeroifnull(F.max("customer_id"))).collect,
    )
    new_count = (
        math.ceil(existing_count / CUSTOMERS_PER_SIGN_UP)
        if new_customers is None
        else new_customers
    )
    booking_count = (
        math.ceil(existing_count / CUSTOMERS_PER_BOOKING)
        if bookings is None
        else bookings
    )
    total_weight = existing_count + new_count * new_customer_weight
    if new_customer_weight < 1 or (booking_count and not total_weight):
        raise ValueError(
            "Bookings need customers to draw from, each with a weight of at least 1"
        )

    sign_up_no = F.col("customer_id") - max_id
    sign_ups = make_customers(rules, max_id + 1, new_count, until, seed)
    candidates = existing.unionByName(
        sign_ups.select(*guests.columns, (sign_up_no + existing_count).alias("place"))
    )
    rng = KeyedRandom(seed, F.lit("week"), F.lit(until), "draw_no")
    sample_index = rng.index("guest", max(total_weight, 1))
    new_customer_index = existing_count + F.floor(
        (sample_index - existing_count) / new_customer_weight
    )
    sampled = (
        spark.range(1, booking_count + 1)
        .toDF("draw_no")
        .withColumn("is_new_customer", sample_index >= existing_count)
        .withColumn(
            "place",
            F.when(F.col("is_new_customer"), new_customer_index).otherwise(sample_index)
            + 1,
        )
        .join(candidates, "place")
    )
    sampled = _join_segment_rules(sampled, rules, spread_by="draw_no")
    new_bookings = with_booking_columns(
        sampled, rng, until - timedelta(days=7), until, LOST_BOOKING_SHARE
    )
    new_bookings = materialize(
        new_bookings.select(
            "draw_no", "is_new_customer", "job_category", *BOOKINGS.columns
        )
    )

    store = Store(spark, output_dir)
    run_concurrently(
        spark,
        lambda: store.replace(CUSTOMER_FEED, _as_messages(sign_ups, sign_up_no, until)),
        lambda: store.replace(
            BOOKING_FEED, _as_messages(new_bookings, F.col("draw_no"), until)
        ),
    )
    store.publish()
    return new_bookings
