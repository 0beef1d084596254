"""Validation of incoming batches and stored tables. Every check runs on all rows, in one scan per table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.plans.quality.rules import (
    Stage,
    booking_stages,
    customer_rules,
    customer_stages,
    stages_by_table,
    support_log_stages,
    find_missing_or_mistyped_columns,
)
from guestkeep.session import run_concurrently, create_small_df
from guestkeep.settings import DEFAULT_LIMITS, QualityLimits
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import (
    BOOKINGS,
    CUSTOMERS,
    FEED_BY_TABLE,
    SUPPORT_LOGS,
    Table,
)

log = logging.getLogger(__name__)

AUDIT_COLUMNS = "table_name string, check_name string, stage int, rows_checked bigint, failing_rows bigint, is_verdict boolean"


def validate(
    df: DataFrame,
    table: Table,
    stages: Sequence[Stage],
    group_cols: Sequence[str] = (),
    detail_stages: Sequence[Stage] = (),
) -> DataFrame:
    """Return ``rows_checked``, each stage's ``<name>_failures`` and the first failing stage (``verdict``) per group.

    Failures in ``detail_stages`` are counted but don't affect the verdict. If a required column is missing or
    mistyped, the verdict is 'columns' and stages that depend on it get a null count. The duplicate check is skipped
    if the key column is absent.
    """
    invalid_cols = find_missing_or_mistyped_columns(df, table)
    if invalid_cols:
        log.warning(
            "Columns missing or mistyped in %s: %s", table.name, ", ".join(invalid_cols)
        )

    def count_failures(stage: Stage) -> Column:
        if set(stage.columns) & set(invalid_cols):
            return F.lit(None).cast("long")
        if stage.fails is not None:
            return F.count_if(stage.fails)
        (key,) = stage.columns
        return (
            F.count(key) - F.count_distinct(key)
            if key in df.columns
            else F.lit(0).cast("long")
        )

    counts = df.groupBy(*group_cols).agg(
        F.count("*").alias("rows_checked"),
        *[
            count_failures(stage).alias(f"{stage.name}_failures")
            for stage in (*detail_stages, *stages)
        ],
    )
    failed_stages = [
        F.when(F.col(f"{stage.name}_failures") > 0, stage.name) for stage in stages
    ]
    return counts.withColumn(
        "verdict",
        (
            F.lit("columns")
            if invalid_cols
            else F.coalesce(*failed_stages, F.lit("valid"))
        ),
    )


def audit_table(df: DataFrame, table: Table, stages: Sequence[Stage]) -> DataFrame:
    """Run :func:`validate` and return one row per stage. Missing or mistyped columns add a stage 0 that all rows fail."""
    checks = {
        stage.name: (number, f"{stage.name}_failures")
        for number, stage in enumerate(stages, start=1)
    }
    if find_missing_or_mistyped_columns(df, table):
        checks = {"columns": (0, "rows_checked"), **checks}
    check_results = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("check_name"),
            F.lit(number).alias("stage"),
            "rows_checked",
            F.col(failures_col).alias("failing_rows"),
            (F.col("verdict") == name).alias("is_verdict"),
        )
        for name, (number, failures_col) in checks.items()
    ]
    return validate(df, table, stages).select(F.inline(F.array(*check_results)))


def _validate_feed(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    stages: Sequence[Stage],
    detail_stages: Sequence[Stage] = (),
) -> DataFrame:
    return validate(
        FEED_BY_TABLE[table].read_as_delivered(spark, data_dir),
        table,
        stages,
        ["batch_date"],
        detail_stages,
    )


def validate_bookings(
    spark: SparkSession, data_dir: str, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Validate each incoming batch of bookings against the quality rules.

    The verdict is the first of these stages with a failing row: 'schema' (nulls, ranges and allowed values),
    'date_order', 'duplicate_id' and 'nights'; otherwise it is 'valid'. Counts use the raw rows, including duplicates.
    """
    return _validate_feed(spark, data_dir, BOOKINGS, booking_stages(limits))


def validate_customers(
    spark: SparkSession, data_dir: str, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Validate each incoming batch of customers against the quality rules.

    The verdict is 'schema' for a missing join date or an invalid age or segment, else 'duplicate_id' for an id
    duplicated within the batch, else 'valid'.
    """
    column_stages = [
        Stage(rule.column, (rule.column,), rule.broken)
        for rule in customer_rules(limits)
    ]
    return _validate_feed(
        spark, data_dir, CUSTOMERS, customer_stages(limits), column_stages
    )


def validate_support_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming batch of support logs against the quality rules.

    The verdict is 'empty_text' for null or empty log text, else 'customer_id' for an id of zero or less, else
    'valid'.
    """
    return _validate_feed(spark, data_dir, SUPPORT_LOGS, support_log_stages())


def quality_audit(
    spark: SparkSession, data_dir: str, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Audit the three stored tables against all quality rules, and flag each table's first failing check.

    An unreadable table is reported as a single failed check, 'readable'; the other tables are still audited.
    """

    def run_audit(table: Table, stages: list[Stage]) -> DataFrame:
        try:
            return materialize(
                audit_table(table.read_as_delivered(spark, data_dir), table, stages)
            )
        except (PySparkException, Py4JJavaError):
            log.exception("Could not read %s", table.name)
            return create_small_df(
                spark, [(table.name, "readable", 0, None, None, True)], AUDIT_COLUMNS
            )

    audits = [
        partial(run_audit, table, stages)
        for table, stages in stages_by_table(limits).items()
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, *audits))
