"""Booking status and length-of-stay expressions. Statuses are matched exactly, so misspelt values never match."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from guestkeep.settings import CANCELLED, COMPLETED, NO_SHOW


def is_completed() -> Column:
    return F.col("status") == COMPLETED


def is_cancelled() -> Column:
    return F.col("status") == CANCELLED


def is_no_show() -> Column:
    return F.col("status") == NO_SHOW


def is_cancelled_or_no_show() -> Column:
    return F.col("status").isin(CANCELLED, NO_SHOW)


def nights() -> Column:
    return F.datediff("check_out_date", "check_in_date")
