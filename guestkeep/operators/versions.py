"""Deduplication of versioned records to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by ``order_by``. Map-side aggregation avoids skew from hot keys."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest record for each key by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *value_cols)).alias("_version")
    )
    return deduplicated_df.select(*keys, "_version.*").select(df.columns)
