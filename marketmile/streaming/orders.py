"""Streaming jobs for orders, order updates and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.times import day_of, week_of
from marketmile.operators.copies import deduplicate_stream
from marketmile.operators.joins import filter_by_keys
from marketmile.operators.merging import get_partition_values, upsert
from marketmile.operators.reshape import money_as_double
from marketmile.plans.cleaning.orders import kept_orders
from marketmile.plans.ingest.updates import VERSION_COLUMNS
from marketmile.plans.reports.staged import ORDERS, PAYMENTS
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import DELIVERED_AT, PURCHASED_AT
from marketmile.sources.scratch import checkpoint
from marketmile.streaming.runtime import StreamRun, merge_batch_aggregates

_STATE_COLUMNS = ("update_id", "exported_at", "order_status", DELIVERED_AT)


def daily_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count valid orders by purchase date and customer state, with first and last purchase time."""
    return (
        kept_orders(orders)
        .join(filter_by_keys(customers, orders, "customer_id"), "customer_id", "left")
        .groupBy(day_of(PURCHASED_AT).alias("purchase_date"), "customer_state")
        .agg(
            F.count("*").alias("order_count"),
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
    )


def maintain_daily_orders(
    run: StreamRun, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Incrementally update daily order counts. Late-arriving orders update their purchase date."""
    table = run.table("daily_orders")
    group_keys = ("purchase_date", "customer_state")
    merge_funcs = {"first_purchase": F.min, "last_purchase": F.max}

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_aggregates(
            table, batch_id, daily_orders(batch_df, customers), group_keys, merge_funcs
        )

    return run.maintain(table, orders, merge_batch)


def maintain_order_states(run: StreamRun, updates: DataFrame) -> DataFrame:
    """Upsert each order's latest update and distinct update count.

    The table is partitioned by purchase week. An update can move an order to another partition, so
    the streaming state tracks every week seen for each order. A micro-batch reads and rewrites only
    the partitions tracked for its own orders.
    """
    table = run.table("order_states", week_of(PURCHASED_AT))
    update_columns = (*_STATE_COLUMNS, PURCHASED_AT)
    states = (
        deduplicate_stream(updates.select("order_id", *update_columns), ["update_id"])
        .groupBy("order_id")
        .agg(
            F.max_by(F.struct(*update_columns), F.struct(*VERSION_COLUMNS)).alias(
                "latest"
            ),
            F.count("*").alias("update_count"),
            F.collect_set(table.partition).alias("weeks"),
        )
        .select("order_id", "latest.*", "update_count", "weeks")
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        affected_weeks = get_partition_values(batch_df, F.explode("weeks"))
        upsert(
            table,
            batch_df.drop("weeks"),
            "order_id",
            ["update_count"],
            stored_in=affected_weeks,
        )

    stored_states = run.maintain(table, states, upsert_batch, mode="update")
    return stored_states.select("order_id", *_STATE_COLUMNS, "update_count")


def stream_clean_orders(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Clean order files as they arrive and append them to the staged orders."""
    run = run or StreamRun(spark)
    return run.append(kept_orders(run.arrivals(data_dir, "market_orders")), ORDERS)


def stream_daily_orders(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Count streamed orders by purchase date and customer state, including late-arriving data."""
    run = run or StreamRun(spark)
    customers = read_exports(spark, data_dir).customers
    return maintain_daily_orders(
        run, run.arrivals(data_dir, "market_orders"), customers
    )


def stream_latest_order_state(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Track each order's latest status, handling duplicate and out-of-order updates."""
    run = run or StreamRun(spark)
    return maintain_order_states(run, run.arrivals(data_dir, "order_updates"))


def stream_distinct_payments(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Deduplicate and stage streamed payments, regardless of how late duplicates arrive."""
    run = run or StreamRun(spark)
    payments = run.arrivals(data_dir, "order_payments")
    distinct_payments = deduplicate_stream(payments, ["order_id", "payment_sequential"])
    return money_as_double(run.append(distinct_payments, PAYMENTS))
