"""Helpers for paths and small JSON files on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_without_scheme(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme and host."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``directory`` that match a glob pattern, or an empty list if it doesn't exist."""
    fs, hadoop_path = locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(entry.getPath().getName() for entry in entries)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Fails if the destination already exists."""
    fs, target = locate(spark, new_path)
    if fs.exists(target):
        raise FileExistsError(f"{new_path} was created by another run")
    fs.mkdirs(target.getParent())
    if not fs.rename(locate(spark, path)[1], target):
        raise OSError(f"Could not rename {path} to {new_path}")


def read_json(spark: SparkSession, path: str) -> Any:
    require_path(spark, path, "saved document")
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    content = json.dumps(document, indent=1).encode()
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file atomically by renaming a temporary file. Fails if another writer created it first."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    rename(spark, temp_path, path)
