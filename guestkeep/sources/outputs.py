"""The output directory where a job saves its named datasets, reports and models."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from guestkeep.session import run_concurrently
from guestkeep.sources import files
from guestkeep.sources.csv_files import csv_writer, read_csv
from guestkeep.sources.scratch import new_folder

log = logging.getLogger(__name__)

_LOGGED_ROWS = 12


class Outputs:
    """A job's output directory. Defaults to a new directory under the cluster's shared directory.

    Each output is written to a staging path and renamed once complete. Saving under the same name replaces only that
    output. The previous version is archived under ``_replaced``; nothing is deleted.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_folder(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV with a header and return a DataFrame that reads the saved files."""
        return read_csv(self.spark, self.save(name, csv_writer(df).save), df.schema)

    def save_parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the saved files."""
        path = self.save(name, df.write.partitionBy(*partition_by).parquet)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def save_reports(self, **reports: DataFrame) -> None:
        """Write each report as CSV under ``reports/<name>``, and log its first rows."""

        def save_report(name: str, df: DataFrame) -> None:
            path = self.save(f"reports/{name}", csv_writer(df).save)
            if log.isEnabledFor(logging.INFO):
                preview = (
                    read_csv(self.spark, path, df.schema).limit(_LOGGED_ROWS).toPandas()
                )
                log.info("%s\n%s", name, preview.to_string(index=False))

        run_concurrently(
            self.spark,
            *[partial(save_report, name, df) for name, df in reports.items()],
        )

    def save(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a staging path, move the output (e.g. a model) into place and return its path."""
        path = self.path(name)
        marker_path = self.path(f"_written/{name}")
        if files.exists(self.spark, path) and not files.exists(self.spark, marker_path):
            raise FileExistsError(
                f"{path} exists and is not an earlier output; choose another output folder"
            )
        write_id = f"{datetime.now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        write_fn(staging_path := self.path(f"_drafts/{write_id}"))
        files.write_json(self.spark, marker_path, {"output": name})
        if files.exists(self.spark, path):
            files.rename(self.spark, path, self.path(f"_replaced/{name}/{write_id}"))
        files.rename(self.spark, staging_path, path)
        log.info("Saved %s", path)
        return path
