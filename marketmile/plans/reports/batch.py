"""Batch pipeline and its two stages: CSV to staged tables, and staged tables to reports.

Every table is fully overwritten, so a failed run can be recovered by rerunning it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import named, total
from marketmile.operators.reshape import union_tables
from marketmile.plans.reports.distance import (
    FALLBACK_STATE,
    ITEM_DISTANCE_COLUMNS,
    ITEM_DISTANCE_TABLE,
    STATE_DISTANCE_TABLE,
    compute_mean_distance_by_state,
    sum_distances_by_state,
)
from marketmile.plans.reports.gate import summarise_checks, check_exports
from marketmile.plans.reports.located import locate_items
from marketmile.plans.reports.revenue import (
    REVENUE_TABLE,
    SHARE_TABLE,
    aggregate_revenue_cells,
    build_revenue_cross_tab,
    build_share_cross_tab,
)
from marketmile.plans.reports.staged import PRODUCTS, SOURCE_TABLES, read_staged
from marketmile.plans.reports.staging import (
    summarise_staging,
    report_on_cleaning,
    shared_products_and_zips,
    stage_tables,
)
from marketmile.sources.csv_files import read_csv_exports
from marketmile.sources.scratch import cached, checkpoint
from marketmile.sources.stores import TableStore, create_scratch_store, write_tables

REPORT_TABLES = (ITEM_DISTANCE_TABLE, STATE_DISTANCE_TABLE, REVENUE_TABLE, SHARE_TABLE)


def run_batch(
    spark: SparkSession,
    csv_dir: str,
    store: TableStore,
    *,
    paths: Mapping[str, str] | None = None,
    single_line: Collection[str] = (),
    csv_options: Mapping[str, str] | None = None,
    cleaning: str = "standard",
    with_reviews: bool = False,
    diagnostics: TableStore | None = None,
    limit_percent: float | None = None,
    distinct_units: bool = False,
    anchor: str = FALLBACK_STATE,
) -> DataFrame:
    """Stage the CSV exports, write the four reports, and return a summary of the stored tables.

    A missing input or column fails the run before anything is written. Cleaning diagnostics are
    logged and written to ``diagnostics``, which defaults to a new scratch store.

    If ``limit_percent`` is set, the inputs are first validated in a separate pass, and the check
    results are returned instead. The store is unchanged if any input's failure rate exceeds it.
    """
    raw = read_csv_exports(spark, csv_dir, paths, single_line, **(csv_options or {}))
    diagnostics = diagnostics or create_scratch_store(spark, "diagnostics")
    with shared_products_and_zips(raw):
        checks = [] if limit_percent is None else check_exports(raw, limit_percent)
        if not all(check.passed for check in checks):
            report_on_cleaning(raw, diagnostics)
            return summarise_checks(checks, limit_percent, store)
        stage_tables(raw, store, cleaning, with_reviews, diagnostics)
    write_reports(store, distinct_units=distinct_units, anchor=anchor)
    return (
        summarise_checks(checks, limit_percent, store)
        if checks
        else summarise_tables(store)
    )


def run_staging(
    spark: SparkSession,
    csv_dir: str,
    store: TableStore,
    *,
    paths: Mapping[str, str] | None = None,
    single_line: Collection[str] = (),
    csv_options: Mapping[str, str] | None = None,
    cleaning: str = "standard",
    with_reviews: bool = False,
    diagnostics: TableStore | None = None,
) -> DataFrame:
    """Stage the CSV exports without writing reports, and return input and output row counts."""
    raw = read_csv_exports(spark, csv_dir, paths, single_line, **(csv_options or {}))
    diagnostics = diagnostics or create_scratch_store(spark, "diagnostics")
    return summarise_staging(
        stage_tables(raw, store, cleaning, with_reviews, diagnostics), store
    )


def write_reports(
    store: TableStore,
    *,
    distinct_units: bool = False,
    item_report: bool = True,
    anchor: str = FALLBACK_STATE,
) -> DataFrame:
    """Rebuild the reports from the staged tables only, and return one summary row per seller state.

    All reports share one item fact table. ``distinct_units`` deduplicates items by order, product
    and seller; ``item_report=False`` skips the large item-level report.
    """
    located = locate_items(read_staged(store), distinct_units, with_payments=True)
    with cached(located.select(*ITEM_DISTANCE_COLUMNS, "seller_state", "paid")) as fact:
        if item_report:
            write_tables(
                store, {ITEM_DISTANCE_TABLE: fact.select(*ITEM_DISTANCE_COLUMNS)}
            )
        distances = compute_mean_distance_by_state(sum_distances_by_state(fact), anchor)
        revenue = checkpoint(aggregate_revenue_cells(fact, store.read(PRODUCTS)))
    reports = {
        STATE_DISTANCE_TABLE: distances,
        REVENUE_TABLE: build_revenue_cross_tab(revenue).wide,
        SHARE_TABLE: build_share_cross_tab(revenue).wide,
    }
    write_tables(store, reports)
    return (
        union_tables([distances, revenue])
        .groupBy("seller_state")
        .agg(
            F.max("product_count").alias("product_count"),
            F.max("avg_distance_km").alias("avg_distance_km"),
            total("total_revenue").cast("double").alias("total_revenue"),
        )
    )


def summarise_tables(store: TableStore) -> DataFrame:
    """Return row counts for all eleven tables, with control totals for distance and revenue."""

    def summarise_table(name: str) -> DataFrame:
        df = store.read(name)
        control_total = F.lit(None)
        if name == ITEM_DISTANCE_TABLE:
            control_total = total("distance_km")
        elif name == REVENUE_TABLE:
            amounts = F.array(*map(named, df.columns[1:])).cast("array<double>")
            control_total = total(
                F.aggregate(amounts, F.lit(0.0), lambda acc, x: acc + x)
            )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            control_total.cast("double").alias("total"),
        )

    return checkpoint(
        union_tables(map(summarise_table, (*SOURCE_TABLES, *REPORT_TABLES)))
    )
