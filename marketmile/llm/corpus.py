"""Shared helpers for reading corpus tables, splitting words and identifying duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import ColumnOrName, as_column, named
from marketmile.operators.joins import materialize_lookup_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW = "row"
ROW_KEY = "row_key"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast to string and replace null with an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Return the ``WORD_PATTERN`` matches. A single-character split is faster than the regex."""
    normalised = null_to_empty(text)
    for separator in "\t\n\v\f\r":
        normalised = F.replace(normalised, F.lit(separator), F.lit(" "))
    return F.array_remove(F.split(normalised, " "), "")


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into the ``row`` struct to avoid name collisions with operator columns."""
    return F.struct(*map(named, df.columns)).alias(ROW)


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``added_cols``, replacing fields of the same name."""
    row_cols = [
        name for name in df.schema[ROW].dataType.names if name.lower() not in added_cols
    ]
    return df.select(*(F.col(ROW)[name].alias(name) for name in row_cols), *added_cols)


def row_key(df: DataFrame) -> Column:
    """Hash all columns into a 128-bit key that identifies rows even with null or duplicate ids."""
    digests = [
        F.ifnull(F.md5(named(name).cast("string")), F.lit("")) for name in df.columns
    ]
    return F.md5(F.concat_ws(",", *digests)).alias(ROW_KEY)


def deduplicate_by_row_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one ``row`` per ``row_key``. ``keys_df`` must hold the key of every input row.

    Only rows that have duplicates go through the deduplication shuffle.
    """
    key_counts_df = keys_df.groupBy(ROW_KEY).count()
    duplicate_keys_df = materialize_lookup_table(
        key_counts_df.where(F.col("count") > 1).select(ROW_KEY)
    )
    keyed_df = df.select(row_key(df), pack_row(df))
    if duplicate_keys_df.isEmpty():
        return keyed_df
    deduplicated_df = keyed_df.join(duplicate_keys_df, ROW_KEY, "semi").dropDuplicates(
        [ROW_KEY]
    )
    return keyed_df.join(duplicate_keys_df, ROW_KEY, "anti").union(deduplicated_df)
