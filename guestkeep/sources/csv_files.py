"""Lossless RFC 4180 CSV with a header: free text, empty strings, nulls and microseconds all round-trip."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from guestkeep.sources import files

# Multiline CSV files are not splittable across tasks, so cap their size.
MAX_ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that encodes nulls as empty fields and empty strings as ``""``."""
    return df.write.format("csv").options(
        maxRecordsPerFile=MAX_ROWS_PER_FILE, **_DIALECT
    )


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV with an explicit schema. Fails on a missing path, a header mismatch or a malformed record."""
    files.require_path(spark, path, "CSV dataset")
    # Spark parses strings equal to nullValue as null even when quoted, so use a sentinel that no file contains.
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options, **_DIALECT).csv(path)
