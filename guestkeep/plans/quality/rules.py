"""Data quality rules for the three guest tables, in order of precedence.

These rules only report on quality and never reject rows. Enforced constraints are in ``plans.lifecycle.constraints``.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from guestkeep.functions.stays import nights
from guestkeep.settings import STATUSES, QualityLimits
from guestkeep.sources.tables import BOOKINGS, CUSTOMERS, SUPPORT_LOGS, Table

_TEMPORAL_TYPES = (DateType, TimestampNTZType, TimestampType)
_ACCEPTED_TYPES = {
    "bigint": IntegralType,
    "int": IntegralType,
    "double": FractionalType,
    "string": StringType,
    "date": _TEMPORAL_TYPES,
    "timestamp_ntz": _TEMPORAL_TYPES,
}


class ColumnRule(NamedTuple):
    """A condition that a column's values must satisfy. Null values always fail."""

    column: str
    check_name: str
    holds: Column

    @property
    def broken(self) -> Column:
        return ~self.holds.eqNullSafe(True)


@dataclass(frozen=True)
class Stage:
    """A validation check and its required columns. If ``fails`` is None, it checks its column for duplicates."""

    name: str
    columns: tuple[str, ...]
    fails: Column | None = None


def _not_null(column: str) -> ColumnRule:
    return ColumnRule(column, "not_null", F.col(column).isNotNull())


def _in_range(column: str, low: float, high: float) -> ColumnRule:
    return ColumnRule(column, "in_range", F.col(column).between(low, high))


def _in_list(column: str, values: tuple[str, ...]) -> ColumnRule:
    return ColumnRule(column, "in_list", F.col(column).isin(*values))


def booking_rules(limits: QualityLimits) -> list[ColumnRule]:
    return [
        ColumnRule("customer_id", "greater_than", F.col("customer_id") > 0),
        _not_null("check_in_date"),
        _not_null("check_out_date"),
        _in_range("amount_spent", 0, limits.max_booking_amount),
        _in_list("room_type", limits.room_types),
        _in_list("booking_channel", limits.booking_channels),
        _in_range("num_adults", 1, limits.max_adults),
        _in_range("num_children", 0, limits.max_children),
        _in_list("status", STATUSES),
    ]


def customer_rules(limits: QualityLimits) -> list[ColumnRule]:
    return [
        _not_null("join_date"),
        _in_range("age", limits.min_age, limits.max_age),
        _in_list("job_category", limits.segments),
    ]


def schema_stage(rules: list[ColumnRule]) -> Stage:
    return Stage(
        "schema",
        tuple(rule.column for rule in rules),
        reduce(operator.or_, [rule.broken for rule in rules]),
    )


def booking_stages(limits: QualityLimits) -> list[Stage]:
    date_cols = ("check_in_date", "check_out_date")
    return [
        schema_stage(booking_rules(limits)),
        Stage(
            "date_order", date_cols, F.col("check_out_date") <= F.col("check_in_date")
        ),
        Stage("duplicate_id", ("booking_id",)),
        Stage(
            "nights", date_cols, ~nights().between(limits.min_nights, limits.max_nights)
        ),
    ]


def customer_stages(limits: QualityLimits) -> list[Stage]:
    return [
        schema_stage(customer_rules(limits)),
        Stage("duplicate_id", ("customer_id",)),
    ]


def support_log_stages() -> list[Stage]:
    return [
        Stage(
            "empty_text",
            ("log_text",),
            F.col("log_text").isNull() | (F.col("log_text") == ""),
        ),
        Stage("customer_id", ("customer_id",), F.col("customer_id") <= 0),
    ]


def stages_by_table(limits: QualityLimits) -> dict[Table, list[Stage]]:
    return {
        BOOKINGS: booking_stages(limits),
        CUSTOMERS: customer_stages(limits),
        SUPPORT_LOGS: support_log_stages(),
    }


def first_failed_stage(stages: list[Stage]) -> Column:
    """Return the name of the first row-level stage that a row fails, or null if it passes them all."""
    return F.coalesce(
        *[
            F.when(stage.fails, stage.name)
            for stage in stages
            if stage.fails is not None
        ]
    )


def find_missing_or_mistyped_columns(df: DataFrame, table: Table) -> list[str]:
    """Return required columns that are missing from ``df`` or have an incompatible type. The key isn't required."""
    actual_types = {field.name: field.dataType for field in df.schema}
    return [
        name
        for name, dtype in table.columns.items()
        if name not in (table.key, *table.optional)
        and not isinstance(actual_types.get(name), _ACCEPTED_TYPES[dtype])
    ]
