"""Read a table's files as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from guestkeep.sources import files
from guestkeep.sources.scratch import short_lived_tables
from guestkeep.sources.store import Store
from guestkeep.sources.tables import Table


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit options. Without ``poll_seconds``, the stream processes the available data and stops."""

    max_files_per_batch: int | None = None
    poll_seconds: int | None = None


AVAILABLE_NOW = Pace()


def read_stream(store: Store, data_dir: str, table: Table, options: Pace) -> DataFrame:
    """Read ``table`` from ``data_dir`` with its declared schema, as the source of a stream that writes to ``store``."""
    spark = store.spark
    source = Store(store.spark, data_dir)
    path = (
        _stored_file_pattern(store, source, table, options)
        if source.has(table)
        else _input_file_pattern(spark, data_dir, table)
    )
    reader_options = (
        {"maxFilesPerTrigger": options.max_files_per_batch}
        if options.max_files_per_batch
        else {}
    )
    return spark.readStream.schema(table.ddl).options(**reader_options).parquet(path)


def _input_file_pattern(spark: SparkSession, data_dir: str, table: Table) -> str:
    path = table.path(data_dir)
    files.require_path(spark, path, f"{table.name} table")
    fs, hadoop_path = files.locate(spark, path)
    # The file source requires a directory or a glob, so a single file is passed as a glob that matches only that file.
    return (
        f"{path[:-1]}[{path[-1]}]" if fs.getFileStatus(hadoop_path).isFile() else path
    )


def _stored_file_pattern(
    store: Store, source: Store, table: Table, options: Pace
) -> str:
    """Build a glob for the table's published paths in ``source``. Each run reads what was appended since the last."""
    if options.poll_seconds:
        raise ValueError(
            f"A stream can't poll the store at {source.root}; run it after each change instead"
        )
    paths = [
        files.qualify_path(store.spark, path)
        for path in source.paths(source.parts(table))
    ]
    tracked_paths = store.notes.setdefault("followed", {})
    if not set(tracked_paths.get(table.name, [])) <= set(paths):
        raise ValueError(
            f"Stored {table.name} that this stream has counted were rewritten; start it in a new store"
        )
    tracked_paths[table.name] = paths
    escaped_paths = [
        re.sub(r"[][{}*?,\\]", r"\\\g<0>", path)
        for path in paths or [f"{source.root}/{table.name}/nothing"]
    ]
    base_dir = commonprefix(escaped_paths).rpartition("/")[0]
    return (
        base_dir
        + "/{"
        + ",".join(path.removeprefix(f"{base_dir}/") for path in escaped_paths)
        + "}"
    )


def run_stream(
    name: str,
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[Store, DataFrame], None],
    options: Pace,
    stateful: bool = False,
    ignores_repeats: bool = False,
) -> None:
    """Run ``stream``, calling ``apply_batch`` to stage each micro-batch's changes in ``store``.

    The checkpoint id and batch id are published together with the changes. Spark replays the last batch if it
    stopped before committing it to the checkpoint, and these ids determine whether the replay must be skipped.

    A new checkpoint redelivers every file. This is an error unless ``ignores_repeats`` declares that ``apply_batch``
    is idempotent for redelivered rows.
    """
    checkpoint_dir = f"{store.root}/_checkpoints/{name}"
    last_batch_ids, checkpoint_ids = (
        store.notes.setdefault(key, {}) for key in ("last_batch", "checkpoint_ids")
    )
    if name in last_batch_ids and not files.exists(
        store.spark, f"{checkpoint_dir}/metadata"
    ):
        checkpoint_ids[name] = None

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        checkpoint_id = files.read_json(store.spark, f"{checkpoint_dir}/metadata")["id"]
        is_same_checkpoint = checkpoint_ids.get(name, checkpoint_id) == checkpoint_id
        last_batch_id = last_batch_ids.get(name, -1) if is_same_checkpoint else -1
        if not (is_same_checkpoint or ignores_repeats) or batch_id not in (
            last_batch_id,
            last_batch_id + 1,
        ):
            raise ValueError(
                f"The checkpoint {checkpoint_dir} doesn't match its store; restore it or start a new store"
            )
        if batch_id > last_batch_id:
            with short_lived_tables():
                apply_batch(store, batch)
            last_batch_ids[name], checkpoint_ids[name] = batch_id, checkpoint_id
            store.publish()
        elif stateful:
            # Spark's state store only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": f"{options.poll_seconds} seconds"}
        if options.poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update" if stateful else "append")
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
