"""Access to the marketplace's raw tables through a single object."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketmile.sources.schemas import SCHEMAS


class Exports:
    """Raw tables accessible by name, as ``exports.sellers`` or ``exports["sellers"]``.

    Tables are loaded lazily on first access, so a job needs only the files that it reads.
    """

    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    category_translation: DataFrame
    geolocation: DataFrame
    market_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    order_updates: DataFrame
    csv_lines: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"no exported table is called {name!r}")
        return self[name]


def read_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Lazily read tables from the ``<table>.parquet`` files or folders in ``data_dir``."""
    return Exports(
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )
    )
