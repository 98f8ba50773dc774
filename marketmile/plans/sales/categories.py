"""Sales by product category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmile.functions.numbers import null_to_zero, percent, total
from marketmile.functions.times import month_of
from marketmile.operators.ordering import top_per_group
from marketmile.operators.reshape import money_as_double
from marketmile.plans.cleaning.orders import kept_orders, join_valid_orders
from marketmile.plans.cleaning.products import get_valid_products
from marketmile.plans.cleaning.sellers import tidy_sellers
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import CATEGORY, PURCHASED_AT
from marketmile.sources.scratch import checkpoint

TOP_PRODUCTS = 10


def cube_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate items, distinct orders and sales by state, category and year, with all subtotals.

    ``rolled_up`` is the grouping id bitmask: 4 for state, 2 for category and 1 for year. A distinct
    count in a cube would expand every item into eight rows. Instead, each order is flagged once per
    state, once per category and once overall. The flags are additive, so only the small
    pre-aggregated result is cubed.
    """

    def is_first_in_order(*columns: str) -> Column:
        # Partition by order_id only, so that all flags share one shuffle.
        order_window = Window.partitionBy("order_id").orderBy(*columns or ["order_id"])
        key = F.struct("order_id", *columns)
        return ~F.lag(key).over(order_window).eqNullSafe(key)

    dimensions = ("seller_state", CATEGORY, "purchase_year")
    order_years = kept_orders(orders).select(
        "order_id", F.year(PURCHASED_AT).alias("purchase_year")
    )
    order_subtotals = (
        items.join(products.select("product_id", CATEGORY), "product_id")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("order_id", "seller_state", CATEGORY)
        .agg(F.count("*").alias("items"), total("price").alias("sales"))
        .join(order_years, "order_id")
    )
    flags = {
        "in_cell": F.lit(True),
        "in_state": is_first_in_order("seller_state"),
        "in_category": is_first_in_order(CATEGORY),
        "in_all": is_first_in_order(),
    }
    pre_aggregated = (
        order_subtotals.withColumns(flags)
        .groupBy(*dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in ("items", "sales")),
            *(F.count_if(name).alias(name) for name in flags),
        )
    )
    # Each order belongs to one year, so the state and category bits determine which flag to sum.
    grouping_id = F.grouping_id().cast("int")
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id.alias("rolled_up"),
        F.sum("items").alias("item_count"),
        F.get(F.array(*map(F.sum, flags)), F.shiftright(grouping_id, 1)).alias(
            "order_count"
        ),
        F.sum("sales").alias("sales"),
    )
    return cube.select("rolled_up", *dimensions, "item_count", "order_count", "sales")


def compute_monthly_trend(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly sales, growth and running total per category, filling gap months with 0."""
    category_window = Window.partitionBy(CATEGORY).orderBy("purchase_month")
    monthly = (
        join_valid_orders(items, orders, month_of(PURCHASED_AT).alias("purchase_month"))
        .join(products.select("product_id", CATEGORY), "product_id")
        .groupBy(CATEGORY, "purchase_month")
        .agg(total("price").alias("sales"))
        .withColumn("next_month", F.lead("purchase_month").over(category_window))
    )
    gap_months = null_to_zero(
        F.months_between("next_month", "purchase_month").cast("int") - 1
    )
    gap_filled = monthly.withColumn(
        "step", F.explode(F.sequence(F.lit(0), gap_months))
    ).select(
        CATEGORY,
        F.add_months("purchase_month", "step").alias("purchase_month"),
        F.when(F.col("step") == 0, F.col("sales")).otherwise(0).alias("sales"),
    )
    previous_sales = F.lag("sales").over(category_window)
    return gap_filled.withColumns(
        {
            "growth_percent": percent(F.col("sales") - previous_sales, previous_sales),
            "running_sales": F.sum("sales").over(category_window),
        }
    )


def get_top_products(
    items: DataFrame, orders: DataFrame, products: DataFrame, count: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each category's top products by sales, with their percentage of category sales."""
    product_sales = checkpoint(
        join_valid_orders(items, orders)
        .groupBy("product_id")
        .agg(F.count("*").alias("item_count"), total("price").alias("sales"))
        .join(products.select("product_id", CATEGORY), "product_id")
    )
    category_sales = product_sales.groupBy(CATEGORY).agg(
        F.sum("sales").alias("category_sales")
    )
    sort_keys = [F.desc("sales"), "product_id"]
    return (
        top_per_group(product_sales, [CATEGORY], sort_keys, count, "sales_rank")
        .join(category_sales, CATEGORY)
        .withColumn("category_percent", percent("sales", "category_sales"))
        .select(
            CATEGORY,
            "sales_rank",
            "product_id",
            "item_count",
            "sales",
            "category_percent",
        )
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by seller state, category and year, with all subtotals and the grand total."""
    raw = read_exports(spark, data_dir)
    products = get_valid_products(raw.products, raw.category_translation)
    cube = cube_sales(
        raw.order_items, raw.market_orders, products, tidy_sellers(raw.sellers)
    )
    return money_as_double(cube)


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month sales trend for each category."""
    raw = read_exports(spark, data_dir)
    products = get_valid_products(raw.products, raw.category_translation)
    return money_as_double(
        compute_monthly_trend(raw.order_items, raw.market_orders, products)
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top products by sales in each category (10 by default)."""
    raw = read_exports(spark, data_dir)
    products = get_valid_products(raw.products, raw.category_translation)
    return money_as_double(
        get_top_products(raw.order_items, raw.market_orders, products, count)
    )
