"""Staging layer: the seven cleaned tables built from the raw exports and read by the reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketmile.plans.cleaning.geolocation import mean_points
from marketmile.plans.cleaning.orders import kept_orders
from marketmile.plans.cleaning.products import get_valid_products
from marketmile.plans.cleaning.sellers import tidy_sellers
from marketmile.sources.exports import Exports, read_exports
from marketmile.sources.schemas import SCHEMAS
from marketmile.sources.stores import TableStore

# Staged table names. Downstream consumers depend on them.
CUSTOMERS = "customer_df"
ITEMS = "order_item_df"
PAYMENTS = "order_payment_df"
SELLERS = "seller_df"
ORDERS = "orders_df"
PRODUCTS = "product_df"
CENTROIDS = "geolocation_df"
REVIEWS = "reviews_df"

SOURCE_TABLES = {
    CUSTOMERS: "customers",
    ITEMS: "order_items",
    PAYMENTS: "order_payments",
    SELLERS: "sellers",
    ORDERS: "market_orders",
    PRODUCTS: "products",
    CENTROIDS: "geolocation",
}
# No report needs the reviews, so they are staged only on request.
SOURCE_TABLES_WITH_REVIEWS = {**SOURCE_TABLES, REVIEWS: "order_reviews"}

# Returns a staged table by name; see ``cleaned`` and ``read_staged``.
StagedTables = Callable[[str], DataFrame]


def cleaned(raw: Exports, trim: bool = False) -> StagedTables:
    """Build the staged tables lazily from the raw exports. ``trim`` also trims seller strings."""
    cleaners = {
        SELLERS: lambda sellers: tidy_sellers(sellers, trim),
        ORDERS: kept_orders,
        PRODUCTS: lambda products: get_valid_products(
            products, raw.category_translation
        ),
        CENTROIDS: mean_points,
    }

    def get_table(name: str) -> DataFrame:
        source_df = raw[SOURCE_TABLES_WITH_REVIEWS[name]]
        return cleaners[name](source_df) if name in cleaners else source_df

    return get_table


def read_staged(store: TableStore) -> StagedTables:
    """Read staged tables from a store, dropping undeclared columns that could collide in joins."""

    def read_table(name: str) -> DataFrame:
        df = store.read(name)
        schema_columns = SCHEMAS[SOURCE_TABLES_WITH_REVIEWS[name]].names
        return df.drop(
            *(column for column in df.columns if column.lower() not in schema_columns)
        )

    return read_table


def read_cleaned(spark: SparkSession, data_dir: str) -> StagedTables:
    """Build the staged tables directly from Parquet exports, without writing them."""
    return cleaned(read_exports(spark, data_dir))
