"""SparkSession setup for the CLI, and utilities that work with any session."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one row per guest and may not fit in the executor heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reduce per-query overhead, since iterative jobs run many similar queries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_JVM_COMMANDS = "com.sun.management:type=DiagnosticCommand"


def build_session(
    name: str = "guestkeep", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure the master and resources through ``spark-submit`` or ``options``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(options or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps one action's straggler tasks from idling the cluster. All actions finish before any error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def run_with_bounded_concurrency(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 2
) -> list[Any]:
    """Run long actions, such as model fits, through :func:`run_concurrently` in batches to bound memory usage."""
    results = []
    for start in range(0, len(actions), at_once):
        results += run_concurrently(spark, *actions[start : start + at_once])
        release_memory(spark)
    return results


def release_memory(spark: SparkSession) -> None:
    """Free driver memory left over from completed queries. Call this between the steps of a long job.

    Spark cleans up broadcasts and shuffles only after garbage collection. The JVM also retains native memory used for
    code compilation, which counts against the container limit. Trimming it is skipped on JVMs that don't support it.
    """
    jvm = spark._jvm
    gc.collect()
    jvm.System.gc()
    invoke_args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    invoke_args[0], invoke_args[1] = (
        jvm.javax.management.ObjectName(_JVM_COMMANDS),
        "systemTrimNativeHeap",
    )
    # Py4J resolves this method only on the public interface, not on the implementing class.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as a run's counts or model coefficients."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small. Raise instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"There are more than {limit} {description}")
    return collected


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def runs_in_one_process(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
