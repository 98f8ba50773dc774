"""Check the reports against hand-calculated expected values."""

import math
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketmile.plans.cleaning.geolocation import mean_points, zip_centroids
from marketmile.plans.cleaning.orders import clean_orders, kept_orders
from marketmile.plans.cleaning.products import clean_products
from marketmile.plans.cleaning.sellers import tidy_sellers
from marketmile.plans.reports.distance import (
    compute_fallback_mean,
    compute_mean_distance_by_state,
    seller_customer_distance,
    seller_state_distance,
    sum_distances_by_state,
)
from marketmile.plans.reports.located import locate_items
from marketmile.plans.reports.revenue import revenue_by_state_category
from marketmile.plans.reports.staged import CENTROIDS, SELLERS, read_cleaned
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import CATEGORY, SAMPLE_ZIP, SELLER_ZIP
from marketmile.sources.stores import ParquetStore
from tests.support import assert_rows_equal, executed_plans, get_final_plan, settings
from tests.worked_example import KM_PER_DEGREE


def make_located_items(spark, *rows):
    df = spark.createDataFrame(rows, "seller_state string, distance_km double")
    return df.withColumn("product_id", F.lit("p"))


def test_cleaned_tables_match_worked_example(spark, worked_example):
    orders = clean_orders(spark, worked_example).select("order_id")
    assert_rows_equal(orders, [("o1",), ("o2",), ("o5",), ("o7",)])
    products = clean_products(spark, worked_example).select("product_id", CATEGORY)
    assert_rows_equal(products, [("p1", "toys"), ("p2", "drinks")])
    assert_rows_equal(
        zip_centroids(spark, worked_example),
        [(1000, 0, 0), (2000, 0, 1), (3000, 0, 3), (4000, None, None), (None, 0, 9)],
    )


def test_cleaning_is_idempotent(spark, messy):
    raw = read_exports(spark, messy)
    for clean, df in (
        (kept_orders, raw.market_orders),
        (mean_points, raw.geolocation),
        (tidy_sellers, raw.sellers),
        (lambda sellers: tidy_sellers(sellers, trim=True), raw.sellers),
    ):
        assert_rows_equal(clean(clean(df)), clean(df).collect())


def test_centroid_files_are_sorted_by_zip_with_nulls_first(
    spark, messy, tmp_path, many_tasks
):
    zip_centroids(spark, messy, ParquetStore(spark, str(tmp_path)))
    files = sorted((tmp_path / CENTROIDS).glob("*.parquet"))
    zips = [
        value for path in files for value in pq.read_table(path)[SAMPLE_ZIP].to_pylist()
    ]
    assert len(files) > 1 and zips == [None, *sorted(zips[1:])]


def test_item_distances_match_worked_example(spark, worked_example):
    report = seller_customer_distance(spark, worked_example)
    assert_rows_equal(
        report.select("order_id", "product_id", F.col("distance_km") / KM_PER_DEGREE),
        [
            ("o1", "p1", 0.0),
            ("o1", "p2", 3.0),
            ("o2", "p1", 1.0),
            ("o2", "p1", 1.0),
            ("o2", "p2", 1.0),
            ("o5", "p1", None),
            ("o5", "p3", 2.0),
        ],
    )


def test_state_without_distances_uses_fallback_mean(spark, worked_example):
    assert_rows_equal(
        seller_state_distance(spark, worked_example),
        [
            ("SP", 0.75 * KM_PER_DEGREE, 4),
            ("RJ", 2.5 * KM_PER_DEGREE, 2),
            ("MG", 111.0, 1),
        ],
    )


def test_fallback_mean_truncates_skips_zero_and_treats_nan_as_zero(spark):
    items = make_located_items(
        spark, *(("SP", km) for km in (math.nan, 0.0, 0.4, 10.9, 20.9, None))
    )
    assert_rows_equal(compute_fallback_mean(items), [(4, 7.5)])
    assert_rows_equal(
        compute_mean_distance_by_state(sum_distances_by_state(items)), [("SP", 7.5, 6)]
    )


def test_fallback_state_is_configurable_and_may_be_missing(spark):
    sums = sum_distances_by_state(
        make_located_items(spark, ("RJ", 2.5), ("SP ", 9.0), ("MG", None))
    )
    for fallback_state, expected_mean in (("RJ", 2.0), ("SP", None)):
        report = compute_mean_distance_by_state(sums, fallback_state).where(
            "seller_state = 'MG'"
        )
        assert_rows_equal(report, [("MG", expected_mean, 1)])


def test_revenue_attributes_full_order_payment_to_each_item(spark, worked_example):
    assert_rows_equal(
        revenue_by_state_category(spark, worked_example),
        [
            ("SP", "toys", 160.0, 190.0, 100 * 160 / 190),
            ("SP", "drinks", 30.0, 190.0, 100 * 30 / 190),
            ("RJ", "drinks", 100.0, 100.0, 100.0),
            ("MG", "toys", 0.0, 0.0, None),
        ],
    )


def test_locate_items_accepts_string_seller_zips(spark, worked_example):
    read_staged = read_cleaned(spark, worked_example)
    string_zip = F.when(F.col("seller_id") == "s1", "01000").otherwise("s/n")
    sellers = read_staged(SELLERS).withColumn(SELLER_ZIP, string_zip)
    items = locate_items(lambda name: sellers if name == SELLERS else read_staged(name))
    assert_rows_equal(items.select("seller_id"), [("s1",)] * 4)


def test_large_tables_are_pruned_and_never_shuffled_by_zip(spark, sample):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            sum_distances_by_state(locate_items(read_cleaned(spark, sample)))
        )
    assert plan.count("BroadcastHashJoin") == 2
    assert (
        "hashpartitioning(customer_zip" not in plan
        and "hashpartitioning(seller_zip" not in plan
    )
    assert (
        "PushedFilters: [IsNotNull(order_status), Not(EqualTo(order_status,unavailable))"
        in plan
    )
    assert not any(
        column in plan for column in ("price", "customer_city", "seller_city")
    )


def test_revenue_reads_only_zip_column_from_geolocation(spark, worked_example):
    with executed_plans(spark) as plans:
        revenue_by_state_category(spark, worked_example).collect()
    read_schemas = set(
        re.findall("ReadSchema: struct<(geolocation.*)>", "\n".join(plans))
    )
    assert read_schemas == {f"{SAMPLE_ZIP}:int"}
