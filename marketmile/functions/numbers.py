"""Arithmetic that behaves the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark sorts NaN above infinity."""
    return F.abs(value) < float("inf")


def nan_to_null(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null so that aggregates skip it."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None).cast("double"))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clamped_log1p(value: ColumnOrName) -> Column:
    """Compute ln(1 + value) to reduce skew. Negative values are clamped to 0; null stays null."""
    value = as_column(value)
    return F.when(value > 0, F.log1p(value)).when(value <= 0, 0.0)


def total(value: ColumnOrName) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles to avoid decimal scale loss; return null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null if ``denominator`` is 0."""
    return safe_divide(numerator, denominator) * 100
