"""Whitespace normalisation for seller string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmile.functions.text import collapse_whitespace
from marketmile.sources.exports import read_exports


def tidy_sellers(sellers: DataFrame, trim: bool = False) -> DataFrame:
    """Collapse whitespace in every string column, leaving other columns unchanged.

    Without ``trim``, a padded state such as ``'SP '`` is grouped separately in reports.
    """
    string_cols = [name for name, data_type in sellers.dtypes if data_type == "string"]
    return sellers.withColumns(
        {name: collapse_whitespace(name, trim) for name in string_cols}
    )


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers for staging, with each run of whitespace collapsed to a single space."""
    return tidy_sellers(read_exports(spark, data_dir).sellers)


def trim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse and trim seller whitespace so that padded and unpadded values group together."""
    return tidy_sellers(read_exports(spark, data_dir).sellers, trim=True)
