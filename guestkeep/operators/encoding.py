"""Ordinal encoding for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestkeep.functions.literals import string_array
from guestkeep.session import collect_at_most
from guestkeep.sources import files

MAX_CATEGORIES = 10_000


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoder that stores each column's categories in code point order and encodes a value as its index."""

    values: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], is_training: Column | None = None
    ) -> CategoryCodes:
        """Learn the codes from the training rows. Raise ``ValueError`` if a category appears only in other rows."""
        flagged = df.withColumn(
            "_trains", F.lit(True) if is_training is None else is_training
        )
        distinct_values = (
            flagged.unpivot("_trains", list(columns), "name", "value")
            .groupBy("name", "value")
            .agg(F.max("_trains"))
        )
        categories = sorted(
            collect_at_most(distinct_values, MAX_CATEGORIES, "categories to encode")
        )
        if unseen := [
            f"{name} = {value!r}"
            for name, value, in_training in categories
            if not in_training
        ]:
            raise ValueError(f"Categories unseen in training: {', '.join(unseen)}")
        return cls(
            {
                column: [value for name, value, _ in categories if name == column]
                for column in columns
            }
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_encoded`` for each column. An unknown value fails the query."""

        def encode_column(column: str) -> Column:
            position = F.array_position(
                string_array(self.values[column]), F.col(column)
            )
            error_message = F.format_string(
                f"Category unseen in training: {column} = '%s'", column
            )
            return (
                F.when(position > 0, position - 1)
                .otherwise(F.raise_error(error_message))
                .cast("int")
            )

        return df.withColumns(
            {f"{column}_encoded": encode_column(column) for column in self.values}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, self.values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryCodes:
        return cls(files.read_json(spark, path))
