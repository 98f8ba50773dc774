"""Data quality checks that prevent a bad export from overwriting valid tables."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmile.concurrency import run_concurrently
from marketmile.functions.numbers import total
from marketmile.operators.profiling import profile_link
from marketmile.operators.reshape import union_tables, union_with_labels
from marketmile.plans.cleaning.geolocation import summarise_zips
from marketmile.plans.cleaning.orders import is_kept
from marketmile.plans.cleaning.products import WEIGHT, translate_products
from marketmile.plans.reports.staged import SOURCE_TABLES
from marketmile.sources.exports import Exports
from marketmile.sources.schemas import CATEGORY, CUSTOMER_ZIP, SAMPLE_ZIP, SELLER_ZIP
from marketmile.sources.scratch import checkpoint
from marketmile.sources.stores import MissingTableError, TableStore


class QualityCheckResult(NamedTuple):
    """Row counts and pass/fail status of the quality check on one input table."""

    table_name: str
    rows_checked: int
    rows_failed: int
    passed: bool


def check_exports(raw: Exports, limit_percent: float) -> list[QualityCheckResult]:
    """Check that each input is non-empty and at most ``limit_percent`` percent of its rows fail.

    Orders and products fail if cleaning drops them, and geolocation samples if they lack a zip or
    valid coordinates. Customers and sellers fail if their zip has no sample. Items and payments
    fail if they have no matching order.
    """

    def check_condition(df: DataFrame, is_valid: Column) -> DataFrame:
        return df.agg(F.count("*"), F.count("*") - F.count_if(is_valid)).toDF(
            "checked", "failed"
        )

    def check_foreign_key(
        child: DataFrame, column: str, parent: DataFrame, key: str
    ) -> DataFrame:
        failed = F.col("null_rows") + F.col("orphan_rows")
        profile = profile_link(child, column, parent, key)
        return profile.select("child_rows", failed).toDF("checked", "failed")

    products = translate_products(raw.products, raw.category_translation)
    # Orders and geolocation feed three checks each, so checkpoint what they need to avoid rescans.
    tasks = {
        "orders": partial(
            checkpoint, raw.market_orders.select("order_id", is_kept().alias("ok"))
        ),
        "zips": partial(checkpoint, summarise_zips(raw.geolocation)),
    }
    orders, zips = run_concurrently(products.sparkSession, tasks).values()
    sample_count = total("row_count")
    valid_count = total(F.when(F.isnotnull(SAMPLE_ZIP), F.col("point_count")))
    counts = {
        "market_orders": check_condition(orders, F.col("ok")),
        "products": check_condition(
            products, F.isnotnull(CATEGORY) & F.isnotnull(WEIGHT)
        ),
        "geolocation": zips.agg(sample_count, sample_count - valid_count).toDF(
            "checked", "failed"
        ),
        "customers": check_foreign_key(raw.customers, CUSTOMER_ZIP, zips, SAMPLE_ZIP),
        "sellers": check_foreign_key(raw.sellers, SELLER_ZIP, zips, SAMPLE_ZIP),
        "order_items": check_foreign_key(
            raw.order_items, "order_id", orders, "order_id"
        ),
        "order_payments": check_foreign_key(
            raw.order_payments, "order_id", orders, "order_id"
        ),
    }
    return [
        QualityCheckResult(
            name,
            checked,
            failed,
            checked > 0 and 100 * failed <= limit_percent * checked,
        )
        for name, checked, failed in union_with_labels("table_name", counts).collect()
    ]


def summarise_checks(
    checks: list[QualityCheckResult], limit_percent: float, store: TableStore
) -> DataFrame:
    """Return each check result with its staged table's row count (null if the table is missing)."""
    staged_name_by_source = {source: name for name, source in SOURCE_TABLES.items()}

    def summarise_check(check: QualityCheckResult) -> DataFrame:
        try:
            count_df = store.read(staged_name_by_source[check.table_name]).agg(
                F.count("*")
            )
        except MissingTableError:
            count_df = store.spark.range(1, numPartitions=1).select(
                F.lit(None).cast("long")
            )
        return count_df.toDF("rows_stored").select(
            F.lit(limit_percent).alias("limit_percent"),
            F.lit(check.table_name).alias("table_name"),
            F.lit(check.rows_checked).cast("long").alias("rows_checked"),
            F.lit(check.rows_failed).cast("long").alias("rows_failed"),
            F.lit(check.passed).alias("passed"),
            F.lit(all(result.passed for result in checks)).alias("published"),
            "rows_stored",
        )

    return checkpoint(union_tables(map(summarise_check, checks)))
