"""Completeness, uniqueness and referential integrity checks to run before using an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.operators.profiling import profile_columns, profile_key, profile_link
from marketmile.operators.reshape import union_tables, union_with_labels
from marketmile.sources.exports import Exports, read_exports
from marketmile.sources.schemas import (
    CATEGORY,
    CUSTOMER_ZIP,
    EXPORTED_TABLES,
    SAMPLE_ZIP,
    SELLER_ZIP,
)

# The columns that consumers would assume to be each table's primary key.
EXPECTED_KEYS = {
    "market_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "geolocation": (SAMPLE_ZIP,),
}

# Child table, child column, parent table, parent column.
FOREIGN_KEYS = (
    ("order_items", "order_id", "market_orders", "order_id"),
    ("order_payments", "order_id", "market_orders", "order_id"),
    ("order_reviews", "order_id", "market_orders", "order_id"),
    ("market_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", CATEGORY, "category_translation", CATEGORY),
    ("customers", CUSTOMER_ZIP, "geolocation", SAMPLE_ZIP),
    ("sellers", SELLER_ZIP, "geolocation", SAMPLE_ZIP),
)


def audit_columns(raw: Exports) -> DataFrame:
    """Count null, NaN and blank values in every column, in one pass per table."""
    profiles = {name: profile_columns(raw[name]) for name in EXPORTED_TABLES}
    return union_with_labels("table_name", profiles)


def audit_keys(raw: Exports) -> DataFrame:
    """Count duplicate rows and duplicate keys per table."""
    profiles = {
        name: profile_key(raw[name], key) for name, key in EXPECTED_KEYS.items()
    }
    return union_with_labels("table_name", profiles)


def audit_foreign_keys(raw: Exports) -> DataFrame:
    """Count null and unmatched values for each foreign key."""
    return union_tables(
        profile_link(raw[child], child_column, raw[parent], parent_column).select(
            F.lit(child).alias("child_table"),
            F.lit(child_column).alias("child_column"),
            "*",
        )
        for child, child_column, parent, parent_column in FOREIGN_KEYS
    )


def input_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in every column of the nine input tables."""
    return audit_columns(read_exports(spark, data_dir))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and keys, which would cause silent join fan-out."""
    return audit_keys(read_exports(spark, data_dir))


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that reference a missing order, customer, product, seller, category or zip."""
    return audit_foreign_keys(read_exports(spark, data_dir))
