"""Revenue by seller state and product category.

These reports attribute an order's full payment to each of its items, so a three-item order is
counted three times. This overstates revenue; ``allocated_revenue`` reconciles with payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmile.functions.numbers import percent
from marketmile.operators.reshape import CrossTab, cross_tab, money_as_double
from marketmile.plans.reports.located import get_paid_items
from marketmile.plans.reports.staged import PRODUCTS, read_cleaned
from marketmile.sources.schemas import CATEGORY
from marketmile.sources.scratch import checkpoint
from marketmile.sources.stores import TableStore, publish

# Output table names for the two cross-tabs. Downstream consumers depend on them.
REVENUE_TABLE = "Question_2_pivot_1"
SHARE_TABLE = "Question_2_pivot_2"

LISTED_STATES = ("SP", "BV", "CQ", "DL", "EM", "ZZ")
CELL_KEYS = ("seller_state", CATEGORY)


def aggregate_revenue_cells(located: DataFrame, products: DataFrame) -> DataFrame:
    """Compute exact ``total_revenue`` by state and category for paid items with a valid product.

    ``located`` must have been built with ``with_payments=True``.
    """
    return (
        located.where(F.isnotnull("paid"))
        .join(products.select("product_id", CATEGORY), "product_id")
        .groupBy(*CELL_KEYS)
        .agg(F.sum("paid").alias("total_revenue"))
    )


def with_state_share(revenue: DataFrame) -> DataFrame:
    """Add the state's total revenue and each row's percentage of it (null if the total is 0)."""
    state_revenue = F.sum("total_revenue").over(Window.partitionBy("seller_state"))
    return revenue.withColumn("state_revenue", state_revenue).withColumn(
        "percentage_of_revenue", percent("total_revenue", "state_revenue")
    )


def build_revenue_cross_tab(
    revenue: DataFrame, states: Sequence[str] | None = None
) -> CrossTab:
    """Pivot revenue to one row per category and one column per state (inferred if not given)."""
    return cross_tab(revenue, CATEGORY, "seller_state", "total_revenue", states)


def build_share_cross_tab(
    revenue: DataFrame, categories: Sequence[str] | None = None
) -> CrossTab:
    """Pivot shares to one row per state and one column per category (inferred if not given)."""
    shares = with_state_share(revenue)
    return cross_tab(
        shares, "seller_state", CATEGORY, "percentage_of_revenue", categories
    )


def _read_revenue_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = read_cleaned(spark, data_dir)
    return aggregate_revenue_cells(get_paid_items(staged), staged(PRODUCTS))


def revenue_by_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and share of state revenue by seller state and category, in long format."""
    return money_as_double(with_state_share(_read_revenue_cells(spark, data_dir)))


def revenue_pivot(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Publish the cross-tab of revenue by category and seller state, and return its cells."""
    pivot = build_revenue_cross_tab(checkpoint(_read_revenue_cells(spark, data_dir)))
    return pivot.cells(publish(REVENUE_TABLE, pivot.wide, store))


def revenue_share_pivot(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Publish the cross-tab of each category's share of state revenue, and return its cells."""
    pivot = build_share_cross_tab(checkpoint(_read_revenue_cells(spark, data_dir)))
    return pivot.cells(publish(SHARE_TABLE, pivot.wide, store))


def revenue_pivot_listed_states(
    spark: SparkSession, data_dir: str, states: Sequence[str] = LISTED_STATES
) -> DataFrame:
    """Return the revenue cross-tab for a fixed list of states, which keeps its schema stable."""
    return build_revenue_cross_tab(_read_revenue_cells(spark, data_dir), states).wide
