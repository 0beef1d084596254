"""Intermediate results stored in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from guestkeep.session import runs_in_one_process
from guestkeep.sources import files

_temp_resources: ContextVar[list | None] = ContextVar("short_lived", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-process session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_in_one_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="guestkeep-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/guestkeep-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    Besides truncating the lineage, Parquet enables column pruning and gives the planner accurate size statistics,
    so that it broadcasts only small tables. The table is deleted when the application exits, or earlier
    under :func:`short_lived_tables`.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "table")
    rows.write.parquet(path)
    fs, hadoop_path = files.locate(spark, path)
    fs.deleteOnExit(hadoop_path)
    if (temp_tables := _temp_resources.get()) is not None:
        temp_tables.append((fs, hadoop_path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables that :func:`materialize` wrote inside the block.

    Yields a ``materialize`` bound to the enclosing context, for results that must outlive the block.
    """
    temp_tables = []
    outer_materialize = partial(copy_context().run, materialize)
    token = _temp_resources.set(temp_tables)
    try:
        yield outer_materialize
    finally:
        _temp_resources.reset(token)
        for fs, hadoop_path in temp_tables:
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)
