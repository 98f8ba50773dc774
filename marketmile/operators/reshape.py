"""Pivot, unpivot and union helpers for reshaping DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketmile.functions.numbers import named

_NUMBER_SUFFIX_PATTERN = re.compile(r"~\d+\Z")


@dataclass(frozen=True)
class CrossTab:
    """A pivoted table and the names of its row, column and value fields in long format."""

    wide: DataFrame
    row: str
    column: str
    value: str

    def cells(self, wide_df: DataFrame | None = None) -> DataFrame:
        """Unpivot the table, or a stored copy passed as ``wide_df``, to one row per cell."""
        wide_df = self.wide if wide_df is None else wide_df
        names = wide_df.columns[1:]
        labels = F.array(*(F.lit(get_column_label(name)) for name in names)).cast(
            "array<string>"
        )
        values = F.array(*map(named, names)).cast("array<double>")
        cells = F.inline(F.arrays_zip(labels, values)).alias(self.column, self.value)
        return wide_df.select(self.row, cells)


def cross_tab(
    df: DataFrame,
    row_col: str,
    pivot_col: str,
    value_col: str,
    labels: Sequence[str] | None = None,
) -> CrossTab:
    """Pivot on ``pivot_col``, summing ``value_col`` per ``row_col`` as doubles; empty cells are 0.

    If ``labels`` is omitted, an extra pass infers them, so ``df`` should be cheap to read.
    Inferred labels are sorted ascending, with a null label first and named ``null``, and Spark
    fails if there are more than ``spark.sql.pivotMaxValues``. Column names are case-insensitive,
    so a label that differs from an earlier one only in case gets a numeric suffix, as in ``sp~2``;
    see ``get_column_label``.
    """
    if labels is None:
        df = df.withColumn(pivot_col, F.nullif(pivot_col, F.lit("null")))
    sums = df.groupBy(row_col, pivot_col).agg(
        F.sum(value_col).cast("double").alias(value_col)
    )
    pivot_values = None if labels is None else list(labels)
    wide_df = sums.groupBy(row_col).pivot(pivot_col, pivot_values).sum(value_col)
    names = _make_unique_names(wide_df.columns)
    return CrossTab(wide_df.toDF(*names).fillna(0.0), row_col, pivot_col, value_col)


def get_column_label(name: str) -> str:
    """Return a cross-tab column's label by stripping any trailing ``~<number>`` from its name.

    Labels that already end in this pattern always get another suffix, so a stored table's labels
    can be recovered from its column names alone.
    """
    return _NUMBER_SUFFIX_PATTERN.sub("", name)


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute several rows of aggregates in a single pass, even if the input is empty.

    Each spec defines one output row, mapping column names to aggregates or literals.
    """
    structs = [
        F.struct(*(value.alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows"))


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_labels(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending ``label_col`` with the name of each row's source table."""
    return union_tables(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for presentation. Call after all exact arithmetic is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: named(name).cast("double") for name in decimal_cols})


def _make_unique_names(labels: Sequence[str]) -> list[str]:
    names, seen = [], set()
    for label in labels:
        name = "" if _NUMBER_SUFFIX_PATTERN.search(label) else label
        suffix = 1
        while not name or name.lower() in seen:
            suffix += 1
            name = f"{label}~{suffix}"
        seen.add(name.lower())
        names.append(name)
    return names
