"""Column expressions for generating synthetic customers, bookings and support notes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestkeep.functions.dates import timestamp_ntz_literal, subtract_years
from guestkeep.functions.draws import KeyedRandom
from guestkeep.settings import (
    BOOKING_CHANNELS,
    CANCELLED,
    COMPLETED,
    HISTORY_YEARS,
    NO_SHOW,
)

# Nightly list prices and the special requests available on a booking.
ROOM_PRICES = {"Queen Bed": 120, "King Bed": 150, "Suite": 300}
SPECIAL_REQUESTS = ("None", "Pet Friendly", "Accessible Room", "Crib", "High Floor")

# Fraction of bookings that are lost, split evenly between cancellations and no-shows.
LOST_BOOKING_SHARE = 0.15
NIGHTS_STDDEV = 2
NOTE_HISTORY_DAYS = 730

# Sample text for synthetic support notes.
NOTE_TEXTS = (
    "Asked whether the garage takes a camper van.",
    "The heating in the room would not turn down.",
    "Wants the invoice sent to a different address.",
    "Thanked the kitchen for the gluten-free breakfast.",
    "Left a phone charger behind and asks for it by post.",
    "Kept awake by building work across the road.",
    "Would like to add one night to the current stay.",
    "Queried a bar charge on the final bill.",
    "Praised the reception team for a quick check-in.",
    "Needs a taxi to the station before six.",
)


def customer_columns(
    rng: KeyedRandom, segments: Sequence[str], until: date
) -> dict[str, Column]:
    return {
        "join_date": rng.day("join date", subtract_years(until, HISTORY_YEARS), until),
        "age": rng.integer("age", 21, 75),
        "job_category": rng.choice("segment", segments),
    }


def with_booking_columns(
    df: DataFrame, rng: KeyedRandom, start: date, end: date, lost_share: float
) -> DataFrame:
    """Add synthetic booking columns to ``df``, which must include the segment's ``avg_nights_per_stay``."""
    nights = F.floor(
        F.col("avg_nights_per_stay") + NIGHTS_STDDEV * rng.normal("nights")
    )
    rand = rng.uniform("status")
    random_cols = {
        "booking_id": rng.uuid("booking"),
        "check_in_date": rng.day("check-in", start, end),
        "nights": F.greatest(nights, F.lit(1)).cast("int"),
        "room_type": rng.choice("room", list(ROOM_PRICES)),
        "booking_channel": rng.choice("channel", BOOKING_CHANNELS),
        "num_adults": rng.integer("adults", 1, 4),
        "num_children": rng.integer("children", 0, 3),
        "special_requests": rng.choice("request", SPECIAL_REQUESTS),
        "status": F.when(rand < lost_share / 2, CANCELLED)
        .when(rand < lost_share, NO_SHOW)
        .otherwise(COMPLETED),
    }
    price = F.coalesce(
        *[
            F.when(F.col("room_type") == room, price)
            for room, price in ROOM_PRICES.items()
        ]
    )
    derived_cols = {
        "check_out_date": F.date_add("check_in_date", "nights"),
        "amount_spent": F.rint(
            price * F.col("nights") * rng.uniform("rate", 0.8, 1.2) * 100
        )
        / 100,
    }
    return df.withColumns(random_cols).withColumns(derived_cols)


def note_columns(rng: KeyedRandom, until: datetime) -> dict[str, Column]:
    seconds_ago = rng.integer("time", 1, NOTE_HISTORY_DAYS * 24 * 60 * 60)
    return {
        "interaction_id": rng.uuid("note"),
        "logged_at": timestamp_ntz_literal(until)
        - seconds_ago * F.expr("INTERVAL 1 SECOND"),
        "log_text": rng.choice("text", NOTE_TEXTS),
    }
