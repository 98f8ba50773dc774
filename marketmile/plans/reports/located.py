"""Fact table for the reports: sold items enriched with customer and seller locations."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.geo import great_circle_km
from marketmile.functions.numbers import is_finite
from marketmile.operators.joins import (
    materialize_lookup_table,
    filter_by_keys,
    skew_join,
)
from marketmile.plans.cleaning.amounts import sum_payments_by_order
from marketmile.plans.reports.staged import (
    CENTROIDS,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    SELLERS,
    StagedTables,
    read_cleaned,
)
from marketmile.sources.schemas import (
    CUSTOMER_ZIP,
    SAMPLE_LAT,
    SAMPLE_LNG,
    SAMPLE_ZIP,
    SELLER_ZIP,
)
from marketmile.sources.scratch import checkpoint

CUSTOMER_POINT = ("geolocation_lat_cust", "geolocation_lng_cust")
SELLER_POINT = ("geolocation_lat_sell", "geolocation_lng_sell")
FACT_COLUMNS = (
    "order_id",
    "product_id",
    "customer_id",
    CUSTOMER_ZIP,
    *CUSTOMER_POINT,
    "seller_id",
    SELLER_ZIP,
    "seller_state",
    *SELLER_POINT,
)


class ItemLocator:
    """Enriches items with order, customer and seller columns, both zip centroids and a distance.

    Items with no match in any of those tables are dropped. A matched zip without coordinates gives
    a null ``distance_km``. The centroids are computed once and reused across item batches.
    ``with_payments`` adds ``paid``, the order's payment total, which is null if it has no payments.
    ``with_points=False`` returns the same items without reading or attaching coordinates.

    Spark prunes unused columns. Customers and payments are joined to orders before the fan-out
    to items, and coordinates are joined last, so shuffles carry zips rather than coordinates.
    """

    def __init__(
        self,
        staged: StagedTables,
        with_payments: bool = False,
        with_points: bool = True,
    ):
        self._staged = staged
        self._with_payments = with_payments
        self._with_points = with_points

    def __call__(self, items: DataFrame) -> DataFrame:
        return self._locate(items, *map(self._staged, (ORDERS, CUSTOMERS, SELLERS)))

    def increment(self, items: DataFrame, is_backlog: bool = False) -> DataFrame:
        """Enrich an incremental batch of items, pre-filtering the staged tables by its join keys.

        A backlog references most orders, so it is joined to the full tables. Filtering by its keys
        would add more shuffle than it saves.
        """
        if is_backlog:
            return self(items)
        items = checkpoint(items)
        orders = checkpoint(filter_by_keys(self._staged(ORDERS), items, "order_id"))
        customers = filter_by_keys(self._staged(CUSTOMERS), orders, "customer_id")
        sellers = filter_by_keys(self._staged(SELLERS), items, "seller_id")
        return self._locate(items, orders, customers, sellers)

    @cached_property
    def _centroids(self) -> DataFrame:
        point_cols = (SAMPLE_LAT, SAMPLE_LNG) if self._with_points else ()
        return materialize_lookup_table(
            self._staged(CENTROIDS).select(SAMPLE_ZIP, *point_cols)
        )

    def _locate(
        self,
        items: DataFrame,
        orders: DataFrame,
        customers: DataFrame,
        sellers: DataFrame,
    ) -> DataFrame:
        if self._with_payments:
            orders = orders.join(
                sum_payments_by_order(self._staged(PAYMENTS)), "order_id", "left"
            )
        # Tables staged by other tools may store zips as strings; malformed zips never match.
        sellers = sellers.withColumn(SELLER_ZIP, F.col(SELLER_ZIP).try_cast("int"))
        located = skew_join(items, sellers, "seller_id")
        located = skew_join(located, orders.join(customers, "customer_id"), "order_id")
        if not self._with_points:
            for zip_col in (CUSTOMER_ZIP, SELLER_ZIP):
                located = located.join(self._centroids.toDF(zip_col), zip_col, "semi")
            return located
        for zip_col, point_cols in (
            (CUSTOMER_ZIP, CUSTOMER_POINT),
            (SELLER_ZIP, SELLER_POINT),
        ):
            located = located.join(self._centroids.toDF(zip_col, *point_cols), zip_col)
        return located.withColumn(
            "distance_km", great_circle_km(*CUSTOMER_POINT, *SELLER_POINT)
        )


def locate_items(
    staged: StagedTables, distinct_units: bool = False, with_payments: bool = False
) -> DataFrame:
    """Enrich all staged items with customer and seller locations.

    With ``distinct_units``, items are deduplicated by order, product and seller id, and all other
    item columns are dropped.
    """
    items = staged(ITEMS)
    if distinct_units:
        items = items.select("order_id", "product_id", "seller_id").distinct()
    return ItemLocator(staged, with_payments)(items)


def get_paid_items(staged: StagedTables) -> DataFrame:
    """Return located items whose order has a payment, with ``paid`` but without coordinates."""
    locator = ItemLocator(staged, with_payments=True, with_points=False)
    return locator(staged(ITEMS)).where(F.isnotnull("paid"))


def filter_known_distance(located: DataFrame) -> DataFrame:
    """Keep items with finite customer and seller coordinates, and therefore a valid distance."""
    for coordinate in (*CUSTOMER_POINT, *SELLER_POINT):
        located = located.where(is_finite(coordinate))
    return located


def located_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold unit with its customer and seller coordinates."""
    return locate_items(read_cleaned(spark, data_dir)).select(*FACT_COLUMNS)


def located_items_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the located items, deduplicated by order, product and seller."""
    return locate_items(read_cleaned(spark, data_dir), distinct_units=True).select(
        *FACT_COLUMNS
    )
