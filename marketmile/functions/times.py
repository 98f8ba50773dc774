"""Calendar arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketmile.functions.numbers import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day_of(timestamp), "month")


def week_of(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the calendar week."""
    return F.trunc(day_of(timestamp), "week")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional days of 86,400 seconds."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar days, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start))
