"""First stage of the batch: load the exports into staged tables, reading each export once."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marketmile.concurrency import run_concurrently
from marketmile.functions.numbers import named, total
from marketmile.operators.profiling import count_values
from marketmile.operators.reshape import union_tables, union_with_labels
from marketmile.plans.cleaning.geolocation import count_samples, summarise_zips
from marketmile.plans.cleaning.products import (
    count_rows_by_cleaning_step,
    count_missing_values,
    translate_products,
)
from marketmile.plans.reports.repaired import repaired
from marketmile.plans.reports.staged import (
    CENTROIDS,
    CUSTOMERS,
    ITEMS,
    PAYMENTS,
    PRODUCTS,
    SOURCE_TABLES,
    SOURCE_TABLES_WITH_REVIEWS,
    cleaned,
)
from marketmile.sources.csv_files import read_csv_exports
from marketmile.sources.exports import Exports
from marketmile.sources.schemas import CUSTOMER_ZIP, SCHEMAS
from marketmile.sources.scratch import cached, checkpoint
from marketmile.sources.stores import TableStore, write_tables

log = logging.getLogger(__name__)

CLEANING_STRATEGIES = {
    "standard": cleaned,
    "trimmed": partial(cleaned, trim=True),
    "repaired": repaired,
}
# Tables that are staged unchanged, and the columns the reports require from them.
PASSTHROUGH_TABLES = (CUSTOMERS, ITEMS, PAYMENTS)
REQUIRED_COLUMNS = (
    "customer_id",
    CUSTOMER_ZIP,
    "order_id",
    "product_id",
    "seller_id",
    "payment_value",
)


@contextmanager
def shared_products_and_zips(raw: Exports) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Cache the translated products and the zip summary, unless they are already cached.

    Checks, staged tables, diagnostics and counts all derive from these two, so Spark reuses them.
    """
    products = translate_products(raw.products, raw.category_translation)
    zips = summarise_zips(raw.geolocation)
    with ExitStack() as stack:
        for df in (products, zips):
            if df.storageLevel == StorageLevel.NONE:
                stack.enter_context(cached(df))
        yield products, zips


def stage_tables(
    raw: Exports,
    store: TableStore,
    cleaning: str = "standard",
    with_reviews: bool = False,
    diagnostics: TableStore | None = None,
) -> dict[str, int]:
    """Clean the exports with one of the ``CLEANING_STRATEGIES`` and overwrite the staged tables.

    Returns each table's source row count. Writes cleaning metrics to ``diagnostics``, if given.
    """
    clean = CLEANING_STRATEGIES[cleaning]
    sources = SOURCE_TABLES_WITH_REVIEWS if with_reviews else SOURCE_TABLES
    observations = {
        name: Observation() for name in sources.keys() - {PRODUCTS, CENTROIDS}
    }

    def build_table(name: str) -> DataFrame:
        df = raw[sources[name]]
        if name in observations:
            df = df.observe(observations[name], F.count("*").alias("rows"))
        return clean(
            Exports(lambda table: df if table == sources[name] else raw[table])
        )(name)

    with shared_products_and_zips(raw) as (products, zips):
        # Count first to populate the caches; otherwise concurrent writes would each scan the exports.
        count_tasks = {
            PRODUCTS: products.count,
            CENTROIDS: lambda: zips.agg(total("row_count")).first()[0],
        }
        row_counts = run_concurrently(store.spark, count_tasks)
        write_tasks = {
            "tables": partial(
                write_tables, store, {name: build_table(name) for name in sources}
            )
        }
        if diagnostics:
            write_tasks["diagnostics"] = partial(report_on_cleaning, raw, diagnostics)
        run_concurrently(store.spark, write_tasks)
    row_counts |= {
        name: observation.get["rows"] for name, observation in observations.items()
    }
    return {name: row_counts[name] for name in sources}


def report_on_cleaning(raw: Exports, diagnostics: TableStore) -> None:
    """Write product row and missing-value counts per cleaning step, and sample counts per zip."""
    translated = translate_products(raw.products, raw.category_translation)
    step_metrics = {
        "product_cleaning_counts": count_rows_by_cleaning_step(translated),
        "product_missing_profile": count_missing_values(translated),
    }
    write_tables(
        diagnostics,
        {**step_metrics, "zip_sample_counts": count_samples(raw.geolocation)},
    )
    if log.isEnabledFor(logging.INFO):
        for name in step_metrics:
            for row in diagnostics.read(name).collect():
                log.info("%s: %s", name, row.asDict())


def summarise_staging(rows_read: Mapping[str, int], store: TableStore) -> DataFrame:
    """Return each staged table's source row count and its stored row and column counts."""

    def summarise_table(name: str) -> DataFrame:
        df = store.read(name)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.lit(rows_read[name]).cast("long").alias("rows_read"),
            F.count("*").alias("rows_written"),
            F.lit(len(df.columns)).alias("column_count"),
        )

    return checkpoint(union_tables(map(summarise_table, rows_read)))


def stage_passthrough_tables(
    spark: SparkSession, csv_dir: str, store: TableStore
) -> DataFrame:
    """Stage customers, items and payments with all source columns, and return a column profile.

    Only the columns that the reports use are required and typed. The others are kept as raw
    strings, so that schema drift in them cannot fail the load.
    """
    schemas = {
        source: StructType(
            [field for field in SCHEMAS[source] if field.name in REQUIRED_COLUMNS]
        )
        for source in map(SOURCE_TABLES.get, PASSTHROUGH_TABLES)
    }
    raw = read_csv_exports(spark, csv_dir, schemas=schemas)
    write_tables(store, {name: raw[SOURCE_TABLES[name]] for name in PASSTHROUGH_TABLES})

    def profile_table(name: str) -> DataFrame:
        def build_metrics(field: StructField) -> dict:
            is_declared = F.lit(field.name in schemas[SOURCE_TABLES[name]].names)
            text_length = total(F.length(named(field.name).cast("string")))
            return {
                "is_declared": is_declared,
                "text_length": F.when(~is_declared, text_length),
            }

        metric_names = ("row_count", "value_count", "distinct_count", "text_length")
        profile = count_values(store.read(name), build_metrics)
        return profile.select("column_name", "position", "is_declared", *metric_names)

    return union_with_labels(
        "table_name", {name: profile_table(name) for name in PASSTHROUGH_TABLES}
    )
