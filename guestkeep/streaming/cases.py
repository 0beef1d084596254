"""Sessionize each guest's support logs into cases, split by an inactivity gap.

Spark's session windows need a watermark, which would drop late logs, and they send all of a guest's logs to one
task. Instead, logs are pre-aggregated into spans, and each batch's spans are merged with those guests' existing cases.
A late log can therefore merge two cases, and the number of time buckets bounds the rows per guest.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestkeep.functions.dates import timestamp_ntz_literal
from guestkeep.sources.keyed import KeyedTable
from guestkeep.sources.scratch import materialize
from guestkeep.sources.store import Store
from guestkeep.sources.tables import SUPPORT_LOGS
from guestkeep.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

SESSION_GAP_HOURS = 48

CASES = KeyedTable(
    "support_cases",
    {
        "customer_id": "bigint",
        "first_log_at": "timestamp_ntz",
        "last_log_at": "timestamp_ntz",
        "log_count": "bigint",
    },
    ["customer_id"],
)


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    aggregated = spans.groupBy("customer_id", group_key).agg(
        F.min("first_log_at").alias("first_log_at"),
        F.max("last_log_at").alias("last_log_at"),
        F.sum("log_count").alias("log_count"),
    )
    return aggregated.select(CASES.columns)


def build_spans(logs: DataFrame, session_gap: timedelta) -> DataFrame:
    """Build one span per guest and time bucket. Buckets are ``session_gap`` wide, so a bucket's logs share a case."""
    log_spans = logs.select("customer_id", "logged_at", "logged_at", F.lit(1)).toDF(
        *CASES.columns
    )
    time_bucket = F.call_function(
        "div",
        F.col("first_log_at") - timestamp_ntz_literal(datetime.min),
        F.lit(session_gap),
    )
    return _aggregate_spans(log_spans, time_bucket)


def merge_spans(spans: DataFrame, session_gap: timedelta) -> DataFrame:
    """Merge each guest's spans that overlap or are at most ``session_gap`` apart."""
    window = Window.partitionBy("customer_id").orderBy("first_log_at")
    max_prior_end = F.max("last_log_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens_case", F.col("first_log_at") - max_prior_end > F.lit(session_gap)
    )
    return _aggregate_spans(
        flagged.withColumn("case_no", F.count_if("opens_case").over(window)),
        F.col("case_no"),
    )


def stream_support_cases(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    silence_hours: int = SESSION_GAP_HOURS,
) -> DataFrame:
    """Sessionize the support log stream into cases, to identify guests who contact support repeatedly."""
    session_gap = timedelta(hours=silence_hours)

    def update_cases(store: Store, batch: DataFrame) -> None:
        spans = materialize(build_spans(batch, session_gap))
        CASES.upsert(
            store,
            merge_spans(CASES.read(store, keys_of=spans).union(spans), session_gap),
        )

    store = Store(spark, store_dir)
    logs = read_stream(store, data_dir, SUPPORT_LOGS, pace).select(
        "customer_id", "logged_at"
    )
    run_stream("support_cases", logs, store, update_cases, pace)
    return CASES.read(store)
