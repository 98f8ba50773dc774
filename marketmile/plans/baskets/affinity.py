"""Co-occurrence of products and categories in baskets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.operators.cooccurrence import find_repeated_pairs
from marketmile.operators.graph import connected_components, describe_components
from marketmile.plans.cleaning.orders import join_valid_orders
from marketmile.plans.cleaning.products import get_valid_products
from marketmile.session import shuffle_partitions
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import CATEGORY
from marketmile.sources.scratch import checkpoint

MIN_ITEMSET_BASKETS = 2
MIN_ITEMSET_SUPPORT = Fraction(1, 10_000)


def get_basket_products(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order id and product id of each item in a valid order."""
    return join_valid_orders(items, orders).select("order_id", "product_id")


def compute_pair_affinity(baskets: DataFrame) -> DataFrame:
    """Compute lift for product pairs that co-occur in at least two baskets."""
    pairs = find_repeated_pairs(baskets).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "baskets"
    )
    expected_orders = F.col("orders_a") / F.col("baskets") * F.col("orders_b")
    return pairs.withColumn("lift", F.col("pair_orders") / expected_orders).drop(
        "baskets"
    )


def find_bundle_groups(baskets: DataFrame) -> DataFrame:
    """Find connected components of repeated product pairs, labelled by smallest product id."""
    components = connected_components(find_repeated_pairs(baskets).select("a", "b"))
    members = components.withColumnRenamed("node", "product_id")
    return describe_components(members, "product_id", "group_id", "group_size")


def mine_category_itemsets(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    min_baskets: int = MIN_ITEMSET_BASKETS,
    min_support: Fraction | float = MIN_ITEMSET_SUPPORT,
) -> DataFrame:
    """Mine frequent category itemsets with parallel FP-growth."""
    baskets = checkpoint(
        join_valid_orders(items, orders)
        .join(products.select("product_id", CATEGORY), "product_id")
        .groupBy("order_id")
        .agg(F.collect_set(CATEGORY).alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    if basket_count < min_count:
        itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("long"))
    else:
        # FP-growth rounds minSupport * basket_count up; subtracting 0.5 yields exactly min_count.
        num_partitions = shuffle_partitions(baskets.sparkSession)
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / basket_count, numPartitions=num_partitions
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought together, with their lift."""
    raw = read_exports(spark, data_dir)
    return compute_pair_affinity(
        get_basket_products(raw.order_items, raw.market_orders)
    )


def product_bundle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of products to stock together, based on repeated co-purchases."""
    raw = read_exports(spark, data_dir)
    return find_bundle_groups(get_basket_products(raw.order_items, raw.market_orders))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category combinations that frequently appear in the same order."""
    raw = read_exports(spark, data_dir)
    products = get_valid_products(raw.products, raw.category_translation)
    return mine_category_itemsets(raw.order_items, raw.market_orders, products)
