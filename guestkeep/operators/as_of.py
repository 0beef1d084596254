"""As-of joins by calendar day that avoid a per-key cross join of rows and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestkeep.operators.joins import lookup_join


def nearest_event(
    days: DataFrame,
    events: DataFrame,
    key: str,
    day_column: str,
    event_day_column: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row of ``days`` to its key's latest event on or before that day, with nulls if there is none.

    With ``forward``, use the earliest event on or after the day. Both DataFrames must have at most one row per key
    and day. They are unioned into one timeline per key, so the date range bounds each window partition's size.
    """
    event_columns = [name for name in events.columns if name != key]
    event_structs = events.select(
        key,
        F.col(event_day_column).alias(day_column),
        F.struct(*event_columns).alias("_event"),
    )
    timeline = days.unionByName(event_structs, allowMissingColumns=True).withColumn(
        "_asks", F.col("_event").isNull()
    )
    window = (
        Window.partitionBy(key)
        .orderBy(F.desc(day_column) if forward else F.asc(day_column), "_asks")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumn(
        "_nearest", F.last("_event", ignorenulls=True).over(window)
    )
    return filled.where("_asks").select(*days.columns, "_nearest.*")


def join_as_of_day(
    df: DataFrame,
    events: DataFrame,
    key: str,
    day_column: str,
    event_day_column: str,
    spread_by: str,
    forward: bool = False,
) -> DataFrame:
    """Apply :func:`nearest_event` to any number of rows per key and day. ``spread_by`` distinguishes them for salting."""
    nearest_events = nearest_event(
        df.select(key, day_column).distinct(),
        events,
        key,
        day_column,
        event_day_column,
        forward,
    )
    return lookup_join(df, nearest_events, [key, day_column], "left", spread_by)
