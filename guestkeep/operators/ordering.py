"""Scalable row numbering and running totals for arbitrarily large groups.

A window function processes each group in a single task, which fails when the group is a whole table, a class or a
model's scores. These operators range-partition the rows, compute within each partition, and combine the results
using one subtotal per partition. The sort order must be total within a group, and group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from guestkeep.functions.literals import number_array
from guestkeep.sources.scratch import materialize

# monotonically_increasing_id stores the row offset in these low bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based bigint row number sorted by ``order_by``, and return the DataFrame and its row count.

    Requires one range shuffle; only the per-partition counts are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    partition_offset = number_array(offsets, "bigint")[partition_id]
    numbered_df = indexed_df.withColumn(
        output_col, partition_offset + F.col("_place") % 2**_ROW_OFFSET_BITS + 1
    )
    return numbered_df.drop("_place"), offsets[-1]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned by group and sort order. Each operation returns a new instance with the same ranges."""

    ranged: DataFrame
    groups: Sequence[str]
    order: Sequence[str | Column]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column]
    ) -> OrderedGroups:
        # Range boundaries are sampled, so materialize the result before two branches of a plan depend on them.
        partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
        return cls(materialize(partitioned_df), group_cols, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop("_range")

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, ranged=materialize(self.ranged.where(condition)))

    def with_running_totals(self, **values: Column) -> OrderedGroups:
        """For each keyword, add the inclusive running total as ``<name>`` and the group total as ``<name>_total``."""
        group_window = Window.partitionBy(*self.groups)
        preceding_window = group_window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1
        )
        subtotals_df = self.ranged.groupBy(*self._range_keys).agg(
            *[F.sum(v).alias(n) for n, v in values.items()]
        )
        offsets_df = subtotals_df.select(
            *self._range_keys,
            *[
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in values
            ],
            *[F.sum(name).over(group_window).alias(f"{name}_total") for name in values],
        )
        running_window = self._inside.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_df = self.ranged.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
        totals_df = partial_df.join(offsets_df, self._range_keys).withColumns(
            {name: F.col(name) + F.col(f"_before_{name}") for name in values}
        )
        return replace(
            self, ranged=totals_df.drop(*[f"_before_{name}" for name in values])
        )

    def with_next(self, *columns: str) -> OrderedGroups:
        """Add ``next_<column>`` with the value from the group's next row, or null for its last row."""
        values = F.struct(*columns)
        first_rows_df = self.ranged.withColumn(
            "_place", F.row_number().over(self._inside)
        ).where("_place = 1")
        group_window = Window.partitionBy(*self.groups).orderBy("_range")
        next_range_df = first_rows_df.select(
            *self._range_keys, F.lead(values).over(group_window).alias("_beyond")
        )
        lead_df = self.ranged.withColumn(
            "_next", F.lead(values).over(self._inside)
        ).join(next_range_df, self._range_keys)
        next_cols = {
            f"next_{name}": F.coalesce("_next", "_beyond")[name] for name in columns
        }
        return replace(
            self, ranged=lead_df.withColumns(next_cols).drop("_next", "_beyond")
        )

    @property
    def _range_keys(self) -> list[str]:
        return [*self.groups, "_range"]

    @property
    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self._range_keys).orderBy(*self.order)
