"""Date arithmetic. Timestamps are timezone-naive, and nothing here depends on the session time zone."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASONS = ("winter", "spring", "summer", "autumn")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def days_until(end_date: date, column: str) -> Column:
    """Return the calendar days from the date in ``column`` to ``end_date``; negative if ``column`` is later."""
    return F.datediff(F.lit(end_date), F.col(column))


def whole_days_until(as_of: datetime, column: str) -> Column:
    """Return the days from midnight of the date in ``column`` to ``as_of``, truncated toward zero."""
    days = days_until(as_of.date(), column)
    return (
        days if as_of.time() == time.min else F.when(days < 0, days + 1).otherwise(days)
    )


def month_number(day: Column) -> Column:
    """Return the months since the start of year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(number: Column) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return F.make_date(
        F.floor(number / 12).cast("int"),
        (F.pmod(number, F.lit(12)) + 1).cast("int"),
        F.lit(1),
    )


def quarter_number(day: Column) -> Column:
    """Return the quarters since the start of year 0."""
    return F.year(day) * 4 + F.quarter(day) - 1


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def season_number(day: Column) -> Column:
    """Return the index of the date's season in ``SEASONS``; winter runs from December to February."""
    return F.floor(F.month(day) % 12 / 3).cast("int")


def get_season(day: date) -> str:
    return SEASONS[day.month % 12 // 3]


def subtract_years(day: date, years: int) -> date:
    """Return the same date ``years`` years earlier; 29 February becomes the 28th in non-leap years."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)
