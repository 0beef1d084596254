"""Physical deletion of expired data, verified by auditing the remaining files.

The library deletes only files written by the current run. Files from earlier runs are reported for manual removal.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.plans.lifecycle.retention import cutoff_for, expire
from guestkeep.session import run_concurrently
from guestkeep.settings import REPORT_TIME, RETENTION_DAYS
from guestkeep.sources import files
from guestkeep.sources.scratch import materialize
from guestkeep.sources.store import Store
from guestkeep.sources.tables import GUEST_TABLES, Table

log = logging.getLogger(__name__)


def rows_in_files(store: Store, table: Table) -> DataFrame:
    """Read all of the table's data files under the store root, including those that no version references."""
    if not files.exists(store.spark, folder := f"{store.root}/{table.name}"):
        return table.empty(store.spark)
    return store.spark.read.schema(table.ddl).parquet(folder, recursiveFileLookup=True)


def _build_erasure_audit(store: Store, table: Table, source_df: DataFrame) -> DataFrame:
    record_date = F.col(table.time_column or "join_date").cast("date").alias("day")
    tagged_dfs = [
        source_df.select(table.key, F.lit(1).alias("before")),
        store.read(table).select(F.lit(1).alias("live")),
        rows_in_files(store, table).select(
            table.key, F.lit(1).alias("in_files"), record_date
        ),
    ]
    count_cols = ("before", "live", "in_files")
    by_key = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    ).groupBy(table.key)
    return by_key.agg(
        *[F.count(name).alias(name) for name in count_cols], F.min("day").alias("day")
    ).agg(
        F.lit(table.name).alias("table_name"),
        *[F.zeroifnull(F.sum(name)).alias(f"rows_{name}") for name in count_cols],
        F.zeroifnull(F.sum(F.when(F.col("in_files") == 0, F.col("before")))).alias(
            "rows_erased"
        ),
        F.min("day").alias("oldest_date"),
    )


def erase_expired_data(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = REPORT_TIME,
    retention_days: int = RETENTION_DAYS,
    grace_hours: float = 0.0,
) -> DataFrame:
    """Copy the tables into a store, apply retention, delete superseded files, and count the rows left in storage.

    If ``rows_in_files`` exceeds ``rows_live``, superseded files remain. Files from earlier runs are never deleted, and
    a positive ``grace_hours`` retains all superseded files for active readers. ``superseded_folders`` lists them.
    """
    store = Store(spark, store_dir)
    inputs = {table: table.read(spark, data_dir) for table in GUEST_TABLES}
    run_concurrently(
        spark,
        *[
            partial(store.append, table, df)
            for table, df in inputs.items()
            if not store.has(table)
        ],
    )
    expire(store, cutoff_for(run_time, retention_days))
    store.publish()
    if grace_hours <= 0:
        store.erase_own_superseded()
    if remaining := store.superseded_folders():
        log.warning(
            "%d superseded folders remain in %s, such as %s",
            len(remaining),
            store.root,
            remaining[0],
        )
    return materialize(
        reduce(
            DataFrame.union,
            [_build_erasure_audit(store, table, df) for table, df in inputs.items()],
        )
    )
