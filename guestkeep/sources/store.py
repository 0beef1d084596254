"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so a job writes new rows to new directories and then publishes one small manifest
listing the directories of every table. Until then readers see the previous manifest, so a job that fails midway has no
effect. Dated tables are partitioned by quarter with only a few weeks per file, so expiry rewrites one partition and a
correction rewrites one file. Published files are immutable. Only one writer at a time is supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from pathlib import PurePosixPath
from typing import TYPE_CHECKING, Any, NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.dates import week_start
from guestkeep.sources import files
from guestkeep.sources.scratch import new_folder

if TYPE_CHECKING:
    from guestkeep.sources.tables import Table

QuarterPredicate = Callable[[int], bool]

# Sentinel partition values that can't collide with a real quarter.
_UNDATED, _REFUSED = 0, -1


class Part(NamedTuple):
    """A table's data directory, excluding the files in ``without``. With no ``quarter``, it may contain any date."""

    path: str
    quarter: int | None = None
    adopted: bool = False
    without: tuple[str, ...] = ()

    def may_hold(self, quarter_filter: QuarterPredicate | None) -> bool:
        return (
            quarter_filter is None
            or self.quarter is None
            or quarter_filter(self.quarter)
        )


def quarter_of(day: date) -> int:
    """Return a date's quarter partition value, e.g. 20243 for Q3 2024."""
    return day.year * 10 + (day.month + 2) // 3


def quarter_column(time_column: str) -> Column:
    date_col = F.col(time_column).cast("date")
    return F.year(date_col) * 10 + F.quarter(date_col)


class Store:
    """The latest published snapshot of the tables under ``root``, plus this instance's unpublished changes.

    ``notes`` is metadata published with the tables; jobs record applied work there so they can skip it on restart.
    If ``root`` is omitted, a new store is created under the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_folder(spark, "store")
        self._own_folders: set[str] = set()
        self.reload()

    def reload(self) -> None:
        """Load the latest published version, discarding unpublished changes."""
        manifests = files.list_names(self.spark, f"{self.root}/_versions", "*.json")
        manifest = (
            files.read_json(self.spark, f"{self.root}/_versions/{manifests[-1]}")
            if manifests
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._parts = {
            name: [
                Part(**part | {"without": tuple(part.get("without", ()))})
                for part in parts
            ]
            for name, parts in manifest.get("tables", {}).items()
        }

    def publish(self) -> None:
        """Commit all pending changes atomically."""
        tables = {
            name: [part._asdict() for part in parts]
            for name, parts in self._parts.items()
        }
        manifest = {"version": self.version + 1, "tables": tables, "notes": self.notes}
        files.publish_json(
            self.spark, f"{self.root}/_versions/{self.version + 1:010d}.json", manifest
        )
        self.version += 1

    def has(self, table: Table) -> bool:
        return table.name in self._parts

    def parts(
        self, table: Table, quarter_filter: QuarterPredicate | None = None
    ) -> list[Part]:
        return [
            part
            for part in self._parts.get(table.name, [])
            if part.may_hold(quarter_filter)
        ]

    def create(self, table: Table) -> None:
        self._parts.setdefault(table.name, [])

    def adopt(self, table: Table, data_dir: str) -> None:
        """Initialise the table as a shallow clone of its current data in ``data_dir``, without copying any files."""
        source_store = Store(self.spark, data_dir)
        if source_store.has(table):
            parts = [
                part._replace(path=source_store.location(part))
                for part in source_store.parts(table)
            ]
        else:
            files.require_path(self.spark, table.path(data_dir), f"{table.name} table")
            parts = [Part(table.path(data_dir))]
        self._parts[table.name] = [
            p._replace(path=files.qualify_path(self.spark, p.path), adopted=True)
            for p in parts
        ]

    def read(
        self, table: Table, quarter_filter: QuarterPredicate | None = None
    ) -> DataFrame:
        """Read the table. ``quarter_filter`` prunes parts that can't match, but does not filter individual rows."""
        return self.scan(table, self.parts(table, quarter_filter))

    def scan(
        self, table: Table, parts: list[Part], with_file: bool = False
    ) -> DataFrame:
        """Read the given parts of a table. ``with_file`` adds a ``file`` column with each row's source path."""
        # Adopted (external) parts may have a different partition layout, which Spark can't combine in one scan.
        path_groups = [
            self.paths([part for part in parts if part.adopted == adopted])
            for adopted in (True, False)
        ]
        scans = [
            self.spark.read.schema(table.ddl).parquet(*paths)
            for paths in path_groups
            if paths
        ]
        file_cols = (
            [(F.col("_metadata.file_path") if scans else F.lit("")).alias("file")]
            if with_file
            else []
        )
        return reduce(
            DataFrame.unionByName,
            [df.select("*", *file_cols) for df in scans or [table.empty(self.spark)]],
        )

    def location(self, part: Part) -> str:
        return part.path if part.adopted else f"{self.root}/{part.path}"

    def paths(self, parts: list[Part]) -> list[str]:
        """Return the paths to scan: each part's directory, or its remaining files if some are excluded."""
        part_paths = [self.location(part) for part in parts if not part.without]
        return part_paths + [
            f"{self.location(p)}/{name}"
            for p in parts
            if p.without
            for name in self._file_names(p)
        ]

    def holder_of(self, parts: list[Part]) -> Callable[[str], Part]:
        """Return a function that maps a scanned ``file`` URI to the part containing it."""
        by_path = {
            PurePosixPath(
                files.path_without_scheme(self.spark, self.location(part))
            ): part
            for part in parts
        }
        return lambda uri: next(
            by_path[p]
            for p in (_uri_to_path(uri), *_uri_to_path(uri).parents)
            if p in by_path
        )

    def append(
        self, table: Table, df: DataFrame, is_laid_out: bool = False
    ) -> list[Part]:
        """Append rows and return the new parts. ``is_laid_out`` skips rebalancing for rows read from the store."""
        new_parts = self._write(table, df, is_laid_out)
        self._parts.setdefault(table.name, []).extend(new_parts)
        return new_parts

    def append_or_refuse(
        self, table: Table, quarantine: Table, df: DataFrame, is_rejected: Column
    ) -> None:
        """Route each row to the table or its quarantine table, which has additional columns, in a single pass."""
        quarter_col = (
            quarter_column(table.time_column) if table.time_column else F.lit(_UNDATED)
        )
        labelled_df = quarantine.conform(df).withColumn(
            "quarter", F.when(is_rejected, _REFUSED).otherwise(quarter_col)
        )
        self.create(table)
        for part in self._write_labelled(table, labelled_df, is_laid_out=False):
            target_table = quarantine if part.quarter == _REFUSED else table
            target_part = part if target_table.time_column else Part(part.path)
            self._parts.setdefault(target_table.name, []).append(target_part)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        quarter_filter: QuarterPredicate | None = None,
    ) -> None:
        """Replace the rows that :meth:`read` returns for the same ``quarter_filter`` with ``df``."""
        retained_parts = [
            part for part in self.parts(table) if not part.may_hold(quarter_filter)
        ]
        self._parts[table.name] = retained_parts + self._write(table, df)

    def drop(self, table: Table, parts: Collection[Part]) -> None:
        """Remove parts from a table. This is a metadata-only operation."""
        if self.has(table):
            self._parts[table.name] = [
                part for part in self.parts(table) if part not in parts
            ]

    def take_files(
        self, table: Table, scanned_files: Collection[str]
    ) -> tuple[DataFrame, bool]:
        """Remove files from a table. Return their rows, and whether each file contained only one quarter.

        An adopted input's layout is unknown, so it is removed in full.
        """
        find_part, names_by_part, removed_parts = (
            self.holder_of(self.parts(table)),
            {},
            [],
        )
        for uri in scanned_files:
            names_by_part.setdefault(find_part(uri), []).append(_uri_to_path(uri).name)
        self.drop(table, names_by_part)
        for part, file_names in names_by_part.items():
            if part.adopted and part.quarter is None:
                removed_parts.append(part)
                continue
            removed_parts += [
                part._replace(path=f"{part.path}/{name}", without=())
                for name in file_names
            ]
            if self._file_names(
                remaining_part := part._replace(
                    without=(*part.without, *sorted(file_names))
                )
            ):
                self._parts[table.name].append(remaining_part)
        return self.scan(table, removed_parts), all(
            part.quarter is not None for part in removed_parts
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories and files written up to this version that it no longer references."""
        referenced = {part.path for parts in self._parts.values() for part in parts}
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        candidates = []
        for table_name in self._parts:
            for name in files.list_names(
                self.spark, f"{self.root}/{table_name}", "[0-9]" * 10 + "-*"
            ):
                folder = f"{table_name}/{name}"
                if folder in referenced_parents:
                    partitions = files.list_names(
                        self.spark, f"{self.root}/{folder}", "quarter=*"
                    )
                    candidates += [f"{folder}/{partition}" for partition in partitions]
                elif int(name[:10]) <= self.version:
                    candidates.append(folder)
        managed = [
            part for parts in self._parts.values() for part in parts if not part.adopted
        ]
        candidates += [
            f"{part.path}/{name}"
            for part in managed
            for name in self._file_names(part, taken_out=True)
        ]
        return [
            f"{self.root}/{folder}" for folder in candidates if folder not in referenced
        ]

    def erase_own_superseded(self) -> None:
        """Delete directories written by this instance that the published version doesn't reference.

        Data written by other runs is never deleted, however long ago it was superseded.
        """
        referenced = {
            part.path
            for parts in Store(self.spark, self.root)._parts.values()
            for part in parts
        }
        referenced |= {path.rpartition("/")[0] for path in referenced}
        for folder in self._own_folders - referenced:
            fs, hadoop_path = files.locate(self.spark, f"{self.root}/{folder}")
            fs.delete(hadoop_path, True)
        self._own_folders &= referenced

    def _file_names(self, part: Part, taken_out: bool = False) -> list[str]:
        names = set(files.list_names(self.spark, self.location(part), "part-*"))
        return sorted(
            names.intersection(part.without)
            if taken_out
            else names.difference(part.without)
        )

    def _new_folder(self, table: Table) -> str:
        return f"{table.name}/{self.version + 1:010d}-{uuid.uuid4().hex}"

    def _write(
        self, table: Table, df: DataFrame, is_laid_out: bool = False
    ) -> list[Part]:
        df = table.conform(df)
        if table.time_column:
            labelled_df = df.withColumn("quarter", quarter_column(table.time_column))
            return self._write_labelled(table, labelled_df, is_laid_out)
        folder = self._new_folder(table)
        df.write.parquet(f"{self.root}/{folder}")
        self._own_folders.add(folder)
        return [Part(folder)]

    def _write_labelled(
        self, table: Table, df: DataFrame, is_laid_out: bool
    ) -> list[Part]:
        if table.mixes_dates and not is_laid_out:
            # Rebalance by week so that tasks don't each write a small file per quarter. Spark splits skewed weeks.
            week = week_start(F.col(table.time_column).cast("date"))
            df = df.withColumn("week", week).hint("rebalance", "week").drop("week")
        folder = self._new_folder(table)
        df.write.partitionBy("quarter").parquet(f"{self.root}/{folder}")
        partition_names = files.list_names(
            self.spark, f"{self.root}/{folder}", "quarter=*"
        )
        self._own_folders.update(
            [folder, *(f"{folder}/{name}" for name in partition_names)]
        )
        return [
            Part(f"{folder}/{name}", int(name.removeprefix("quarter=")))
            for name in partition_names
        ]


def _uri_to_path(uri: str) -> PurePosixPath:
    return PurePosixPath(unquote(urlparse(uri).path))
