"""Store constraints: not-null, maximum length, customer foreign key and unique key.

Parquet enforces none of these. Data quality violations, such as an impossible age, do not cause a row to be rejected.
"""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestkeep.operators.joins import lookup_join
from guestkeep.session import run_concurrently
from guestkeep.sources.scratch import materialize
from guestkeep.sources.tables import Table

MISSING_VALUE = "missing_value"
TOO_LONG = "too_long"
UNKNOWN_CUSTOMER = "unknown_customer"
DUPLICATE_ID = "duplicate_id"


def value_rejection_reason(table: Table, defaulted: Collection[str] = ()) -> Column:
    """Return the rejection reason for a not-null or length violation, or null if there is none.

    Columns in ``defaulted`` may be null because they are filled in later.
    """
    missing = [
        F.col(name).isNull()
        for name in table.columns
        if name not in (*table.optional, *defaulted)
    ]
    too_long = [F.length(name) > limit for name, limit in table.max_lengths.items()]
    any_missing, any_too_long = (
        reduce(operator.or_, conditions, F.lit(False))
        for conditions in (missing, too_long)
    )
    return F.when(any_missing, MISSING_VALUE).when(any_too_long, TOO_LONG)


def with_reasons(
    rows: DataFrame, table: Table, customers: DataFrame | None = None
) -> DataFrame:
    """Validate a full table and add a rejection ``reason`` column, which is null for valid rows.

    All rows sharing a key are rejected, since there is no way to tell which is correct. Duplicate keys and unknown
    customers are detected from the key columns alone, so full rows are not shuffled as long as violations are few.
    """
    duplicate_keys = (
        rows.groupBy(table.key).count().where("count > 1").select(table.key)
    )
    violations = {DUPLICATE_ID: duplicate_keys}
    if customers is not None:
        unknown_customers = (
            rows.select("customer_id")
            .distinct()
            .join(customers, "customer_id", "left_anti")
        )
        violations = {UNKNOWN_CUSTOMER: unknown_customers, **violations}
    invalid_keys = run_concurrently(
        rows.sparkSession, *[partial(materialize, keys) for keys in violations.values()]
    )
    row_hash = F.xxhash64(*table.columns)
    for reason, keys in zip(violations, invalid_keys):
        rows = lookup_join(
            rows,
            keys.withColumn(reason, F.lit(reason)),
            keys.columns,
            "left",
            spread_by=row_hash,
        )
    return rows.select(
        *table.columns,
        F.coalesce(value_rejection_reason(table), *violations).alias("reason"),
    )
