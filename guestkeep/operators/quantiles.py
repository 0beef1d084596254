"""Exact quantiles without sorting the rows or collecting them into a single task, as ``percentile`` does.

Each pass is one map-side aggregation. It computes exact counts at a bracket's bounds and a quantile sketch of the
values inside, which narrows the bracket about a hundredfold for the next pass. Two passes are enough for about a
hundred thousand rows, and five for a hundred billion. Correctness comes from the exact counts; the sketch only
guides the search until a bracket is small enough for the sketch to list every value in it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from guestkeep.functions.literals import number_array

_STEPS = 1024
_ACCURACY = 2500
_GRID = [step / _STEPS for step in range(_STEPS + 1)]


class _Bracket(NamedTuple):
    """The open interval between ``low`` and ``high`` over a column's values."""

    column: str
    low: float = -math.inf
    high: float = math.inf

    def summary(self) -> Column:
        value = F.col(self.column).cast("double")
        value_in_bracket = F.when((value > self.low) & (value < self.high), value)
        return F.struct(
            F.count_if(value < self.low).alias("below_low"),
            F.count_if(value <= self.low).alias("through_low"),
            F.count_if(value < self.high).alias("below_high"),
            F.count_if(value <= self.high).alias("through_high"),
            F.percentile_approx(value_in_bracket, number_array(_GRID), _ACCURACY).alias(
                "grid"
            ),
        )

    def narrow(self, rank: int, summary: Row) -> float | _Bracket:
        """Return the value at zero-based ``rank`` if the summary determines it, else the next bracket to search."""
        if rank < summary.below_low:
            return _Bracket(self.column, high=self.low)
        if rank < summary.through_low:
            return self.low
        if rank >= summary.through_high:
            return _Bracket(self.column, low=self.high)
        if rank >= summary.below_high:
            return self.high
        count_in_bracket = summary.below_high - summary.through_low
        step = round((rank - summary.through_low + 0.5) / count_in_bracket * _STEPS)
        # With at least two grid steps per value, the combined grid and sketch error is less than half a rank.
        if 2 * count_in_bracket <= _STEPS:
            return summary.grid[step]
        return _Bracket(
            self.column,
            summary.grid[max(step - 2, 0)],
            summary.grid[min(step + 2, _STEPS)],
        )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each column's quantiles, linearly interpolated at zero-based sorted position ``p * (n - 1)``.

    Nulls are ignored, and a column with no values has ``None`` for every quantile. ``df`` is scanned several times,
    so it should be a materialized table rather than an expensive query plan.
    """
    summaries = _summarise_brackets(df, {_Bracket(column) for column in columns})
    counts = {
        bracket.column: summary.through_high for bracket, summary in summaries.items()
    }
    column_positions = {
        column: [p * (count - 1) for p in probabilities]
        for column, count in counts.items()
        if count
    }
    results: dict[tuple[str, int], float | _Bracket] = {
        (column, rank): _Bracket(column)
        for column, positions in column_positions.items()
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    }
    while summaries:
        for (column, rank), result in results.items():
            if isinstance(result, _Bracket):
                results[column, rank] = result.narrow(rank, summaries[result])
        summaries = _summarise_brackets(
            df, {result for result in results.values() if isinstance(result, _Bracket)}
        )

    def interpolate(column: str, position: float) -> float:
        low = results[column, math.floor(position)]
        high = results[column, math.ceil(position)]
        return low + (high - low) * (position % 1)

    return {
        column: (
            [interpolate(column, pos) for pos in column_positions[column]]
            if counts[column]
            else [None] * len(probabilities)
        )
        for column in columns
    }


def _summarise_brackets(df: DataFrame, brackets: set[_Bracket]) -> dict[_Bracket, Row]:
    if not brackets:
        return {}
    sorted_brackets = sorted(brackets)
    summaries_df = df.agg(
        *[
            bracket.summary().alias(f"bracket_{i}")
            for i, bracket in enumerate(sorted_brackets)
        ]
    )
    return dict(zip(sorted_brackets, summaries_df.collect()[0]))
