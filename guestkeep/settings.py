"""Business defaults. Jobs accept these as arguments, so each can be overridden per run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# End of the current reporting period, and the time of the latest weekly refresh after it.
REPORT_TIME = datetime(2024, 12, 31, 12)
REFRESH_TIME = datetime(2025, 1, 28, 12)
REPORT_DATE = REPORT_TIME.date()

SEED = 42
RETENTION_DAYS = 1825
HISTORY_YEARS = 4

# Allowed values for the categorical columns.
COMPLETED, CANCELLED, NO_SHOW = STATUSES = ("Checked-Out", "Cancelled", "No-Show")
ROOM_TYPES = ("Queen Bed", "King Bed", "Suite")
BOOKING_CHANNELS = ("Direct Website", "Agent", "OTA (Portal)", "Walk-in")
SEGMENTS = ("business_traveler", "vacation_traveler", "occasional_visitor")


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds and allowed values for data quality checks. Ranges are inclusive."""

    max_booking_amount: float = 5000.0
    min_nights: int = 1
    max_nights: int = 30
    max_adults: int = 10
    max_children: int = 10
    min_age: int = 18
    max_age: int = 100
    room_types: tuple[str, ...] = ROOM_TYPES
    booking_channels: tuple[str, ...] = BOOKING_CHANNELS
    segments: tuple[str, ...] = SEGMENTS


DEFAULT_LIMITS = QualityLimits()
