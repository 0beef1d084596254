"""Export tables as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guestkeep.sources.outputs import Outputs
from guestkeep.sources.tables import SUPPORT_LOGS


def support_log_csv_exchange(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the support logs as CSV, overwriting any previous export, and return the data read back from it."""
    return Outputs(spark, output_dir).save_csv(
        "support_logs_csv", SUPPORT_LOGS.read(spark, data_dir)
    )
