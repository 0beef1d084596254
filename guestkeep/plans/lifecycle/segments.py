"""Churn thresholds and planning profiles for guest segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guestkeep.session import create_small_df
from guestkeep.settings import SEGMENTS
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.tables import SEGMENT_RULES

# Defaults in SEGMENTS order: maximum days without a stay before churn, typical nights per stay, and stays per year.
CHURN_DAYS = (180, 90, 365)
NIGHTS_PER_STAY = (3, 7, 5)
BOOKINGS_PER_YEAR = (12, 4, 1)


def set_segment_rules(
    spark: SparkSession,
    target_dir: str,
    segments: tuple[str, ...] = SEGMENTS,
    churn_days: tuple[int, ...] = CHURN_DAYS,
    nights_per_stay: tuple[int, ...] = NIGHTS_PER_STAY,
    bookings_per_year: tuple[int, ...] = BOOKINGS_PER_YEAR,
) -> DataFrame:
    """Write the segment rules table to ``target_dir``. Each setting takes one value per segment."""
    settings = (churn_days, nights_per_stay, bookings_per_year)
    if any(len(values) != len(set(segments)) or min(values) < 1 for values in settings):
        raise ValueError(
            "Each setting needs one positive value per segment, and no segment may be named twice"
        )
    rules_df = create_small_df(
        spark, zip(segments, *settings, strict=True), SEGMENT_RULES.ddl
    )
    return Outputs(spark, target_dir).save_parquet(
        f"{SEGMENT_RULES.name}.parquet", rules_df
    )
