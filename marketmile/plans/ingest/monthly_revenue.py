"""A materialized monthly revenue report, refreshed incrementally from order updates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import total
from marketmile.functions.times import month_of
from marketmile.operators.joins import broadcast_if_small, filter_by_keys
from marketmile.operators.ordering import latest_per_key
from marketmile.operators.reshape import money_as_double
from marketmile.plans.cleaning.amounts import sum_payments_by_order
from marketmile.plans.cleaning.orders import kept_orders
from marketmile.plans.ingest.updates import VERSION_COLUMNS
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import ORDER_COLUMNS, PURCHASED_AT, TIME
from marketmile.sources.scratch import checkpoint, new_scratch_path
from marketmile.sources.snapshots import SnapshotTable


def compute_monthly_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Count valid orders and sum their payments per purchase month."""
    return (
        kept_orders(orders)
        .join(sum_payments_by_order(payments), "order_id", "left")
        .groupBy(month_of(PURCHASED_AT).alias("purchase_month"))
        .agg(F.count("*").alias("order_count"), total("paid").alias("paid_total"))
    )


class MonthlyRevenue:
    """Revenue report partitioned by month. ``refreshed`` flags months affected by updates."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, F.col("purchase_month"))

    def build(self, orders: DataFrame, payments: DataFrame) -> None:
        """Rebuild the report from a full export."""
        self.table.overwrite(
            compute_monthly_totals(orders, payments).withColumn(
                "refreshed", F.lit(False)
            )
        )

    def refresh(
        self, orders: DataFrame, updates: DataFrame, payments: DataFrame
    ) -> list[date]:
        """Recompute each updated order's original and current month, and return the rewritten months.

        ``updates`` must contain all updates since the full export. Previously refreshed months are
        also rewritten, because an order moved there by an earlier update may have moved again.
        """
        latest_updates = checkpoint(
            latest_per_key(updates, "order_id", VERSION_COLUMNS).select(*ORDER_COLUMNS)
        )
        updated_ids = broadcast_if_small(latest_updates.select("order_id"))
        affected_orders = orders.join(updated_ids, "order_id", "semi").unionByName(
            latest_updates
        )
        affected_months = _collect_distinct_months(
            affected_orders.select(month_of(PURCHASED_AT))
        )
        previously_refreshed = _collect_distinct_months(
            self.table.read().where("refreshed").select("purchase_month")
        )
        months = sorted(affected_months | previously_refreshed)
        if not months:
            return []

        # The lower bound can be pushed down to the Parquet scan; the month predicate cannot.
        lower_bound = F.lit(months[0]).cast(TIME)
        in_scope = (F.col(PURCHASED_AT) >= lower_bound) & month_of(PURCHASED_AT).isin(
            months
        )
        current_orders = (
            orders.join(updated_ids, "order_id", "anti")
            .unionByName(latest_updates)
            .where(in_scope)
        )
        totals = compute_monthly_totals(
            current_orders, filter_by_keys(payments, current_orders, "order_id")
        ).withColumn("refreshed", F.col("purchase_month").isin(sorted(affected_months)))
        self.table.replace_partitions(totals, {month.isoformat() for month in months})
        return months


def _collect_distinct_months(df: DataFrame) -> set[date]:
    return {row[0] for row in df.distinct().collect()}


def monthly_revenue_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the monthly revenue report from order updates, building it first if it is missing."""
    raw = read_exports(spark, data_dir)
    report = MonthlyRevenue(
        spark, work_dir or new_scratch_path(spark, "monthly-revenue")
    )
    if not report.table.exists():
        report.build(raw.market_orders, raw.order_payments)
    report.refresh(raw.market_orders, raw.order_updates, raw.order_payments)
    return money_as_double(report.table.read())
