"""Sales star schema: an order item fact table and dimensions with stable surrogate keys."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.concurrency import run_concurrently
from marketmile.functions.numbers import null_to_zero
from marketmile.functions.times import day_of
from marketmile.operators.joins import skew_join
from marketmile.operators.ordering import scan_slices, sort_into_slices
from marketmile.operators.reshape import money_as_double, union_tables
from marketmile.plans.cleaning.orders import kept_orders
from marketmile.plans.cleaning.products import translate_products
from marketmile.plans.cleaning.sellers import tidy_sellers
from marketmile.sources.exports import Exports, read_exports
from marketmile.sources.schemas import BUYER, CATEGORY, PURCHASED_AT
from marketmile.sources.stores import (
    MissingTableError,
    TableStore,
    create_scratch_store,
)

FACT_TABLE = "sales_fact"
# Surrogate key of the default row used for missing or unknown dimension members.
UNKNOWN_KEY = 0


class Dimension(NamedTuple):
    """A dimension's table name, surrogate key (``key``) and natural key (``member``)."""

    table: str
    key: str
    member: str


BUYER_DIMENSION = Dimension("buyer_dimension", "buyer_key", BUYER)
SELLER_DIMENSION = Dimension("seller_dimension", "seller_key", "seller_id")
PRODUCT_DIMENSION = Dimension("product_dimension", "product_key", "product_id")

_ITEM_KEYS = ("order_id", "order_item_id")
_AMOUNT_COLUMNS = ("price", "freight_value")


def load_dimension(store: TableStore, dimension: Dimension, members: DataFrame) -> None:
    """Upsert members (SCD type 1), preserving existing surrogate keys and assigning new ones.

    New keys continue from the current maximum. Members missing from the export are retained
    unchanged so that their keys are never reused.
    """
    table, surrogate_key, natural_key = dimension
    try:
        existing = store.read(table)
    except MissingTableError:
        existing = union_tables(
            [
                store.spark.range(UNKNOWN_KEY, UNKNOWN_KEY + 1).toDF(surrogate_key),
                members.limit(0),
            ]
        )
    new_members = sort_into_slices(
        members.join(existing, natural_key, "anti"), natural_key
    )
    numbered = scan_slices(new_members, running_sums={surrogate_key: F.lit(1)})
    member_dfs = [
        existing.join(members, natural_key, "anti"),
        members.join(existing.select(surrogate_key, natural_key), natural_key),
        numbered.withColumn(
            surrogate_key,
            F.col(surrogate_key) + existing.agg(F.max(surrogate_key)).first()[0],
        ),
    ]
    store.write(table, union_tables(member_dfs).select(surrogate_key, *members.columns))


def load_star_schema(raw: Exports, store: TableStore) -> None:
    """Upsert the three dimensions, then overwrite the fact table with the items of valid orders."""
    products = translate_products(raw.products, raw.category_translation)
    members = {
        BUYER_DIMENSION: raw.customers.select(BUYER).distinct(),
        SELLER_DIMENSION: tidy_sellers(raw.sellers).select("seller_id", "seller_state"),
        PRODUCT_DIMENSION: products.select("product_id", CATEGORY),
    }
    load_tasks = {
        dim.table: partial(load_dimension, store, dim, df)
        for dim, df in members.items()
    }
    run_concurrently(store.spark, load_tasks)

    items = raw.order_items.select(
        *_ITEM_KEYS, *_AMOUNT_COLUMNS, "seller_id", "product_id"
    ).distinct()
    orders = kept_orders(raw.market_orders).join(raw.customers, "customer_id", "left")
    fact = skew_join(items, orders, "order_id")
    for (table, surrogate_key, natural_key), current in members.items():
        key_lookup = (
            store.read(table)
            .select(surrogate_key, natural_key)
            .join(current, natural_key, "semi")
        )
        fact = skew_join(fact, key_lookup, natural_key, "left")
    foreign_keys = [null_to_zero(dim.key).alias(dim.key) for dim in members]
    purchase_date = day_of(PURCHASED_AT).alias("purchase_date")
    store.write(
        FACT_TABLE,
        fact.select(*_ITEM_KEYS, purchase_date, *_AMOUNT_COLUMNS, *foreign_keys),
    )


def read_star_schema(store: TableStore) -> DataFrame:
    """Read the fact table and join it to its dimensions."""
    sales = store.read(FACT_TABLE)
    columns = [*_ITEM_KEYS, "purchase_date", *_AMOUNT_COLUMNS]
    for table, surrogate_key, _ in (
        BUYER_DIMENSION,
        SELLER_DIMENSION,
        PRODUCT_DIMENSION,
    ):
        dimension = store.read(table)
        sales = skew_join(sales, dimension, surrogate_key)
        columns += dimension.columns
    return sales.select(*columns)


def sales_star_schema(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Load sales into a star schema for reporting tools and return the denormalized view."""
    store = store or create_scratch_store(spark, "star")
    load_star_schema(read_exports(spark, data_dir), store)
    return money_as_double(read_star_schema(store))
