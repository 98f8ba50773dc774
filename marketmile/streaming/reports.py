"""Streaming jobs that incrementally update the zip centroids and seller state reports."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import total
from marketmile.functions.times import week_of
from marketmile.operators.joins import filter_by_keys
from marketmile.operators.merging import get_partition_values
from marketmile.operators.reshape import money_as_double, union_tables
from marketmile.plans.cleaning.amounts import sum_payments_by_order
from marketmile.plans.reports.distance import (
    FALLBACK_STATE,
    STATE_DISTANCE_TABLE,
    compute_mean_distance_by_state,
    sum_distances_by_state,
)
from marketmile.plans.reports.located import ItemLocator
from marketmile.plans.reports.revenue import CELL_KEYS
from marketmile.plans.reports.staged import (
    CENTROIDS,
    ORDERS,
    PRODUCTS,
    StagedTables,
    read_cleaned,
)
from marketmile.sources.schemas import (
    CATEGORY,
    PURCHASED_AT,
    SAMPLE_LAT,
    SAMPLE_LNG,
    SAMPLE_ZIP,
)
from marketmile.sources.scratch import checkpoint
from marketmile.streaming.runtime import (
    StreamRun,
    merge_batch_aggregates,
    combine_aggregates,
)


def maintain_centroids(run: StreamRun, samples: DataFrame) -> DataFrame:
    """Maintain a table of each zip's sample count and centroid. State is one row per zip."""
    table = run.table(CENTROIDS)
    mean_coords = [F.avg(name).alias(name) for name in (SAMPLE_LAT, SAMPLE_LNG)]
    centroids = samples.groupBy(SAMPLE_ZIP).agg(
        F.count("*").alias("row_count"), *mean_coords
    )
    return run.maintain(table, centroids, table.overwrite, mode="complete")


def maintain_state_distance(
    run: StreamRun,
    items: DataFrame,
    staged: StagedTables,
    anchor_state: str = FALLBACK_STATE,
) -> DataFrame:
    """Maintain the state distance report and the running sums it is derived from."""
    sums = run.table("distance_sums")
    report = run.table(STATE_DISTANCE_TABLE)
    locate_items = ItemLocator(staged).increment

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch_aggregates(
            sums,
            batch_id,
            sum_distances_by_state(locate_items(batch)),
            ["seller_state"],
        )
        report.overwrite(
            compute_mean_distance_by_state(sums.read(), anchor_state), batch_id
        )

    return run.maintain(
        report, items.select("order_id", "product_id", "seller_id"), process_batch
    )


def maintain_revenue(
    run: StreamRun, items: DataFrame, payments: DataFrame, staged: StagedTables
) -> DataFrame:
    """Maintain revenue per seller state and category from separate item and payment streams.

    A stream-stream join would need unbounded state and pair each item with each payment. Instead,
    a Parquet ledger partitioned by purchase week stores each order's payment total and its item
    count per seller state and category. A micro-batch reads and rewrites only the partitions of
    its own orders, and its revenue delta is added to the report.

    Orders, customers and sellers are prefiltered by the batch's join keys, unless the batch is a
    backlog covering over half of the orders. That check is approximate and affects only the plan.
    """
    report = run.table("revenue")
    ledger = run.table("ledger", F.col("week"))
    locate_items = ItemLocator(staged, with_points=False).increment
    week = week_of(PURCHASED_AT).alias("week")

    @cache
    def count_orders() -> int:
        return staged(ORDERS).count()

    def is_backlog(df: DataFrame) -> bool:
        return (
            2 * df.agg(F.approx_count_distinct("order_id")).first()[0] > count_orders()
        )

    def build_ledger_entries(batch: DataFrame) -> DataFrame:
        new_items = checkpoint(
            batch.where("is_item").select("order_id", "product_id", "seller_id")
        )
        products = filter_by_keys(staged(PRODUCTS), new_items, "product_id")
        # Replace the long product id with its category early to reduce shuffle size.
        categorised = new_items.join(products, "product_id").select(
            "order_id", "seller_id", CATEGORY
        )
        grouped_items = locate_items(categorised, is_backlog(new_items)).groupBy(
            "order_id", week, *CELL_KEYS
        )

        new_payments = batch.where(~F.col("is_item"))
        orders = staged(ORDERS)
        if not is_backlog(new_payments):
            orders = filter_by_keys(orders, new_payments, "order_id")
        payment_totals = sum_payments_by_order(new_payments)
        order_weeks = orders.select("order_id", week)
        return union_tables(
            [
                grouped_items.agg(F.count("*").alias("items")),
                payment_totals.join(order_weeks, "order_id"),
            ]
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if ledger.includes_batch(batch_id):
            return
        new_entries = checkpoint(build_ledger_entries(batch))
        weeks = get_partition_values(new_entries, ledger.partition)
        existing_entries = (
            ledger.read(weeks) if ledger.exists() else new_entries.limit(0)
        )
        # Entries for new week partitions need no lookup or merge.
        partition_exists = ledger.partition.isin(
            weeks & ledger.partitions()
        ).eqNullSafe(True)
        to_merge = new_entries.where(partition_exists)
        to_insert = new_entries.where(~partition_exists)
        # Write the report first, so a replay after an interruption still sees the unchanged ledger.
        revenue_delta = revenue_added(
            filter_by_keys(existing_entries, to_merge, "order_id"), new_entries
        )
        merge_batch_aggregates(report, batch_id, revenue_delta, CELL_KEYS)
        merged = combine_aggregates(
            to_merge, existing_entries, ["order_id", "week", *CELL_KEYS]
        )
        ledger.replace_partitions(union_tables([merged, to_insert]), weeks, batch_id)

    events = union_tables(
        [
            items.select(
                "order_id", "product_id", "seller_id", F.lit(True).alias("is_item")
            ),
            payments.select("order_id", "payment_value", F.lit(False).alias("is_item")),
        ]
    )
    return run.maintain(report, events, process_batch)


def revenue_added(existing_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Compute the revenue delta: new items * all payments + existing items * new payments."""
    entries = union_tables(
        [existing_entries, new_entries.withColumn("is_new", F.lit(True))]
    )
    is_new = F.col("is_new")
    payment_totals = (
        entries.where(F.isnotnull("paid"))
        .groupBy("order_id")
        .agg(
            F.sum("paid").alias("ever"),
            total(F.when(is_new, F.col("paid"))).alias("newly"),
        )
    )
    delta_per_item = F.when(is_new, F.col("ever")).otherwise(F.col("newly"))
    return (
        entries.where(F.isnotnull("items"))
        .join(payment_totals, "order_id")
        .groupBy(*CELL_KEYS)
        .agg(F.sum(F.col("items") * delta_per_item).alias("total_revenue"))
    )


def stream_zip_centroids(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Update the zip centroids as coordinate samples arrive."""
    run = run or StreamRun(spark)
    return maintain_centroids(run, run.arrivals(data_dir, "geolocation"))


def stream_seller_state_distance(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Update the mean delivery distance per seller state as order items arrive."""
    run = run or StreamRun(spark)
    items = run.arrivals(data_dir, "order_items")
    return maintain_state_distance(run, items, read_cleaned(spark, data_dir))


def stream_revenue_by_state_category(
    spark: SparkSession, data_dir: str, run: StreamRun | None = None
) -> DataFrame:
    """Update revenue per seller state and category from separate streams of items and payments."""
    run = run or StreamRun(spark)
    items, payments = (
        run.arrivals(data_dir, name) for name in ("order_items", "order_payments")
    )
    return money_as_double(
        maintain_revenue(run, items, payments, read_cleaned(spark, data_dir))
    )
