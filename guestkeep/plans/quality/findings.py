"""Row-level data quality findings: rule violations, duplicates and orphan rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.operators.joins import is_broadcastable, lookup_join
from guestkeep.operators.key_filters import prefilter_by_keys, named_by
from guestkeep.plans.quality.rules import (
    ColumnRule,
    booking_rules,
    customer_rules,
    schema_stage,
)
from guestkeep.plans.quality.scorecard import find_duplicate_candidates
from guestkeep.settings import DEFAULT_LIMITS, QualityLimits
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import (
    BOOKINGS,
    CUSTOMERS,
    FEED_BY_TABLE,
    SUPPORT_LOGS,
    Table,
)


def _row_identity(table: Table) -> list[Column]:
    return [
        F.lit(table.name).alias("table_name"),
        F.col(table.key).cast("string").alias("row_key"),
    ]


def find_rule_violations(
    df: DataFrame, table: Table, rules: list[ColumnRule]
) -> DataFrame:
    """Return one row per value that violates a column rule. Requires no shuffle."""

    def build_violation(rule: ColumnRule) -> Column:
        value = F.col(rule.column)
        text = (
            F.format_string("%.2f", value)
            if table.columns[rule.column] == "double"
            else value.cast("string")
        )
        return F.struct(
            F.lit(rule.column).alias("column_name"),
            F.when(value.isNull(), "not_null")
            .otherwise(rule.check_name)
            .alias("check_name"),
            F.when(value.isNotNull(), text).alias("failure_value"),
        )

    violations = F.array(
        *[F.when(rule.broken, build_violation(rule)) for rule in rules]
    )
    invalid_rows = df.where(schema_stage(rules).fails)
    return invalid_rows.select(*_row_identity(table), F.inline(violations)).where(
        F.col("column_name").isNotNull()
    )


def find_duplicate_keys(stored: DataFrame, feed: DataFrame, table: Table) -> DataFrame:
    """Return keys that occur more than once across a table and its feed, with message and distinct version counts.

    Stored keys are unique, so only those present in the feed can collide; the rest are filtered out before grouping.
    """
    incoming = feed.where(F.col(table.key).isNotNull()).select(
        "message_id", *table.columns
    )
    versions = (
        incoming.unionByName(
            named_by(stored, incoming, [table.key]), allowMissingColumns=True
        )
        .groupBy(*table.columns)
        .agg(
            F.count_if(F.col("message_id").isNull()).alias("stored_rows"),
            F.count("message_id").alias("feed_rows"),
            F.count_distinct("message_id").alias("message_count"),
        )
    )
    count_cols = ("stored_rows", "feed_rows", "message_count")
    keys = versions.groupBy(table.key).agg(
        *[F.sum(c).alias(c) for c in count_cols], F.count("*").alias("version_count")
    )
    return keys.where("stored_rows + feed_rows > 1").select(
        *_row_identity(table), *count_cols, "version_count"
    )


def find_orphan_rows(df: DataFrame, table: Table, customers: DataFrame) -> DataFrame:
    """Return the bookings or logs with no matching row in ``customers``."""
    join_keys = ["customer_id"]
    known_ids = customers.select("customer_id")
    if is_broadcastable(known_ids):
        orphans = df.join(known_ids, join_keys, "left_anti")
    else:
        # There are usually few orphan ids, so find them first to avoid shuffling the other rows.
        orphan_ids = materialize(
            df.select(join_keys).distinct().join(known_ids, join_keys, "left_anti")
        )
        non_null_orphans = lookup_join(
            prefilter_by_keys(df, orphan_ids, join_keys),
            orphan_ids,
            join_keys,
            "left_semi",
            spread_by=table.key,
        )
        orphans = non_null_orphans.unionByName(df.where("customer_id IS NULL"))
    event_date = F.col(table.time_column).cast("date").alias("event_date")
    return orphans.select(*_row_identity(table), "customer_id", event_date)


def failure_cases(
    spark: SparkSession, data_dir: str, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """List every stored value that violates a column rule, with its row key, column and check."""
    booking_violations = find_rule_violations(
        BOOKINGS.read(spark, data_dir), BOOKINGS, booking_rules(limits)
    )
    return booking_violations.unionByName(
        find_rule_violations(
            CUSTOMERS.read(spark, data_dir), CUSTOMERS, customer_rules(limits)
        )
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would collide on insert. Multiple versions indicate a conflict rather than a redelivery."""
    collisions = [
        find_duplicate_keys(
            table.read(spark, data_dir), feed.read(spark, data_dir), table
        )
        for table, feed in FEED_BY_TABLE.items()
    ]
    return reduce(DataFrame.unionByName, collisions)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored bookings and support logs with no matching stored customer."""
    customers = CUSTOMERS.read(spark, data_dir)
    bookings, logs = (
        find_orphan_rows(table.read(spark, data_dir), table, customers)
        for table in (BOOKINGS, SUPPORT_LOGS)
    )
    return bookings.unionByName(logs)


def double_entered_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate bookings that differ only by id, which inflate a guest's frequency and spend.

    In each duplicate group, the booking with the lowest id is treated as the original and is not listed.
    """
    candidates = materialize(find_duplicate_candidates(BOOKINGS.read(spark, data_dir)))
    groups = candidates.groupBy("content").agg(
        F.min("booking_id").alias("kept_booking_id"), F.count("*").alias("entry_count")
    )
    duplicates = lookup_join(
        candidates,
        materialize(groups.where("entry_count > 1")),
        ["content"],
        "inner",
        "booking_id",
    )
    detail_cols = [
        f"content.{name}"
        for name in ("customer_id", "check_in_date", "amount_spent", "status")
    ]
    return duplicates.where("booking_id <> kept_booking_id").select(
        "booking_id", "kept_booking_id", "entry_count", *detail_cols
    )
