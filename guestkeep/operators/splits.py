"""Train, validation and test splits of exact size. ``randomSplit`` and ``sampleBy`` give only approximate sizes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guestkeep.functions.draws import KeyedRandom
from guestkeep.operators.ordering import add_row_numbers

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")

ClassSizes = tuple[int, int]


@dataclass(frozen=True)
class SplitRatios:
    """The fractions of rows assigned to train and validation; the remainder goes to test."""

    train_ratio: float = 0.6
    val_ratio: float = 0.2

    def __post_init__(self) -> None:
        train, val = self.exact()
        if not (0 < train < 1 and 0 <= val <= 1 - train):
            raise ValueError(
                "Train must take a share between 0 and 1, and validation at most the rest"
            )

    def exact(self) -> tuple[Fraction, Fraction]:
        """Return the ratios as exact fractions, so that 0.6 of 5 rows is 3 and not 2.9999."""
        return Fraction(str(self.train_ratio)), Fraction(str(self.val_ratio))


DEFAULT_RATIOS = SplitRatios()


def class_sizes(df: DataFrame, label_col: str) -> ClassSizes:
    """Return the row counts for labels 0 and 1."""
    return tuple(
        df.agg(
            F.count_if(F.col(label_col) == 0), F.count_if(F.col(label_col) == 1)
        ).collect()[0]
    )


def class_quotas(sizes: ClassSizes, ratios: SplitRatios) -> dict[str, ClassSizes]:
    """Return each split's row count per class.

    Train and then validation are allocated in proportion to the remaining class sizes.
    """
    train, val = ratios.exact()
    quotas = {}
    for split, fraction in ((TRAIN, train), (VAL, val / (1 - train)), (TEST, 1)):
        split_size = math.floor(sum(sizes) * fraction)
        negative_count = math.floor(
            Fraction(split_size * sizes[0], sum(sizes) or 1) + Fraction(1, 2)
        )
        quotas[split] = (negative_count, split_size - negative_count)
        sizes = (sizes[0] - negative_count, sizes[1] - split_size + negative_count)
    return quotas


def _split_for_rank(rank: Column, train_size: int, val_size: int) -> Column:
    return (
        F.when(rank <= train_size, TRAIN)
        .when(rank <= train_size + val_size, VAL)
        .otherwise(TEST)
    )


def split_in_order(
    df: DataFrame, order_by: Sequence[str | Column], ratios: SplitRatios
) -> DataFrame:
    """Add ``row_rank`` by ``order_by``, and a ``split`` that assigns the first rows to train and the last to test."""
    ranked_df, row_count = add_row_numbers(df, order_by, "row_rank")
    return ranked_df.withColumn(
        "split",
        _split_for_rank(
            F.col("row_rank"), *[math.floor(row_count * r) for r in ratios.exact()]
        ),
    )


def split_by_class(
    df: DataFrame, label_col: str, key: str, ratios: SplitRatios, seed: int
) -> DataFrame:
    """Add a stratified random ``split`` sized by :func:`class_quotas`. It depends only on keys, labels and seed."""
    shuffled_df, _ = add_row_numbers(
        df, [label_col, KeyedRandom(seed, key).bits("split"), key], "_rank"
    )
    sizes = class_sizes(shuffled_df, label_col)
    quotas = class_quotas(sizes, ratios)
    negative_split = _split_for_rank(F.col("_rank"), quotas[TRAIN][0], quotas[VAL][0])
    positive_split = _split_for_rank(
        F.col("_rank") - sizes[0], quotas[TRAIN][1], quotas[VAL][1]
    )
    return shuffled_df.withColumn(
        "split", F.when(F.col(label_col) == 0, negative_split).otherwise(positive_split)
    ).drop("_rank")
