"""Test audit and analysis jobs on small synthetic inputs against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from marketmile.catalog import jobs
from tests.support import assert_rows_equal, write_exports
from tests.worked_example import KM_PER_DEGREE, TABLES

_MASTER_DATA = (
    "geolocation",
    "customers",
    "sellers",
    "category_translation",
    "products",
)
DAY = "2023-05-01"


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a job runner that overlays the given tables on the worked example's master data."""

    def run_job(job_name, **tables):
        tables = {table: TABLES[table] for table in _MASTER_DATA} | tables
        return jobs()[job_name](
            spark, write_exports(tmp_path_factory.mktemp("by-hand"), **tables)
        )

    return run_job


def order(order_id, purchased_at=DAY, customer="c1", status="shipped", steps=()):
    return (order_id, customer, status, purchased_at, *steps)


def item(
    order_id,
    item_number=1,
    product="p1",
    seller="s1",
    price=None,
    freight=None,
    limit=None,
):
    return (order_id, item_number, product, seller, limit, price, freight)


def make_payment(order_id, amount, sequence_number=1):
    return (order_id, sequence_number, "card", 1, amount)


def make_review(review_id, order_id, score, answered_at=None):
    return (review_id, order_id, score, None, None, DAY, answered_at)


def test_cube_distinguishes_null_state_from_subtotal(run):
    cube_df = run(
        "sales_cube",
        sellers=[("s1", 1, None, "SP"), ("s2", 1, None, None)],
        market_orders=[order("a")],
        order_items=[
            item("a", price=10),
            item("a", 2, seller="s2", price=5),
            item("a", 3, "p5"),
        ],
    )
    expected = []
    for grouping_id, dimensions in enumerate(
        [("toys", 2023), ("toys", None), (None, 2023), (None, None)]
    ):
        expected.append((grouping_id, "SP", *dimensions, 1, 1, 10.0))
        expected.append((grouping_id, None, *dimensions, 1, 1, 5.0))
        expected.append((grouping_id + 4, None, *dimensions, 2, 1, 15.0))
    assert_rows_equal(cube_df, expected)


def test_trailing_sales_window_looks_back_exactly_29_days(run):
    trailing_sales_df = run(
        "seller_trailing_sales",
        market_orders=[
            order("a"),
            order("b", "2023-05-30", "c2"),
            order("c", "2023-05-31", "?"),
        ],
        order_items=[item("a", price=1), item("b", price=10), item("c", price=100)],
    )
    assert_rows_equal(
        trailing_sales_df,
        [
            ("s1", date(2023, 5, 1), 1.0, 1.0, 1),
            ("s1", date(2023, 5, 30), 10.0, 11.0, 2),
            ("s1", date(2023, 5, 31), 100.0, 110.0, 1),
        ],
    )


def test_backlog_ends_before_delivery_date_or_on_last_purchase_date(run):
    orders = [
        order("two days", steps=(None, None, "2023-05-03 23:00:00")),
        order("same day", steps=(None, None, "2023-05-01 23:00:00")),
        order("stuck", "2023-05-02"),
        order("horizon", "2023-05-04", status="canceled"),
    ]
    expected = [
        (None, date(2023, 5, day), count) for day, count in enumerate([1, 2, 1, 1], 1)
    ]
    assert_rows_equal(run("open_order_backlog", market_orders=orders), expected)


def test_status_history_keeps_zero_length_intervals_and_recurring_statuses(run):
    def make_update(update_id, status, day):
        return (
            update_id,
            *order("a", status=status, steps=[None] * 4),
            f"2024-01-0{day}",
        )

    updates = [
        make_update(1, "shipped", 1),
        make_update(2, None, 2),
        *[make_update(3, "shipped", 2)] * 2,
    ]
    changed_at = datetime(2024, 1, 2)
    assert_rows_equal(
        run("order_status_history", market_orders=[order("a")], order_updates=updates),
        [
            ("a", 1, "shipped", None, changed_at),
            ("a", 2, None, changed_at, changed_at),
            ("a", 3, "shipped", changed_at, None),
        ],
    )


def test_revenue_is_allocated_equally_when_order_total_is_zero(run):
    allocated_df = run(
        "allocated_revenue",
        market_orders=[order("paid"), order("free")],
        order_items=[
            *[item("paid", price=20, freight=10)] * 2,
            item("paid", 2, "?", "?", price=10),
            item("free", price=0),
            item("free", 2, "p2", "s2"),
        ],
        order_payments=[
            make_payment("paid", 100),
            make_payment("paid", 100),
            make_payment("free", 6),
        ],
    )
    expected = [
        ("SP", "toys", 2, 75.0 + 3),
        (None, None, 1, 25.0),
        ("RJ", "drinks", 1, 3.0),
    ]
    assert_rows_equal(allocated_df, expected)


def test_trend_fills_missing_months_and_has_null_growth_after_gap(run):
    price_by_date = {"2022-12-31": 10, "2023-01-01": 15, "2023-03-01": 4}
    trend_df = run(
        "category_monthly_trend",
        market_orders=[order(day, day) for day in price_by_date],
        order_items=[item(day, price=price) for day, price in price_by_date.items()],
    )
    assert_rows_equal(
        trend_df,
        [
            ("toys", date(2022, 12, 1), 10.0, None, 10.0),
            ("toys", date(2023, 1, 1), 15.0, 50.0, 25.0),
            ("toys", date(2023, 2, 1), 0.0, -100.0, 25.0),
            ("toys", date(2023, 3, 1), 4.0, None, 29.0),
        ],
    )


def test_dropped_items_get_first_matching_loss_reason(run):
    item_by_outcome = {
        "no_order": ("?", "?", "?"),
        "order_dropped": ("dropped", "?", "?"),
        "no_customer": ("nobody", "?", "?"),
        "customer_zip_unknown": ("nowhere", "?", "?"),
        "no_seller": ("unpaid", "?", None),
        "seller_zip_unknown": ("unpaid", "?", "zipless"),
        "no_payment": ("unpaid", "?", "s1"),
        "product_dropped": ("paid", "p5", "s1"),
        "reported": ("paid", "p1", "s3"),
    }
    reasons_df = run(
        "item_loss_reasons",
        sellers=[*TABLES["sellers"], ("zipless",)],
        market_orders=[
            order("dropped", customer="?", status="delivered"),
            order("nobody", customer="?"),
            order("nowhere", customer="c3"),
            order("unpaid"),
            order("paid"),
        ],
        order_items=[
            item(order_id, 1, *foreign_keys, price=2)
            for order_id, *foreign_keys in item_by_outcome.values()
        ],
        order_payments=[make_payment("paid", None)],
    )
    assert_rows_equal(reasons_df, [(outcome, 1, 2.0) for outcome in item_by_outcome])


def test_scorecard_deduplicates_reviews_and_treats_handover_at_deadline_as_on_time(run):
    scorecard_df = run(
        "seller_scorecard",
        market_orders=[order("a", steps=(None, "2023-05-03"))],
        order_items=[
            item("a", price=3, limit="2023-05-03"),
            item("a", 2, price=4, limit="2023-05-02 23:59:59"),
            item("a", 3),
        ],
        order_reviews=[
            *[make_review("r", "a", 5)] * 2,
            make_review("s", "a", 2),
            make_review("t", "a", None),
        ],
    )
    inactive_seller_rows = [(seller, 0, 0, 0.0, 0, 0, None) for seller in ("s2", "s3")]
    assert_rows_equal(
        scorecard_df, [("s1", 3, 1, 7.0, 1, 2, 3.5), *inactive_seller_rows]
    )


def test_delivery_radius_interpolates_between_known_distances(run):
    zip_by_customer = {"a": 1000, "b": 2000, "c": 3000, "no point": 4000}
    radius_df = run(
        "seller_delivery_radius",
        customers=[(name, "b", zip_code) for name, zip_code in zip_by_customer.items()],
        market_orders=[order(name, customer=name) for name in zip_by_customer],
        order_items=[item(name) for name in (*zip_by_customer, "a")],
    )
    # The distances are 0, 0, 1 and 3 degrees.
    assert_rows_equal(
        radius_df,
        [("s1", 4, *(degrees * KM_PER_DEGREE for degrees in (1, 0.5, 2.4, 3)))],
    )


def test_payments_are_reconciled_to_the_cent(run):
    charges_by_order = {
        "even": (0.1, 0.2),
        "over": (10, None),
        "under": (10, 1),
        "unpaid": (None, None),
    }
    payment_by_order = {"even": 0.3, "over": 10.01, "under": 10.99, "empty": 0}
    discrepancies_df = run(
        "payment_reconciliation",
        order_items=[
            item(order_id, price=price, freight=freight)
            for order_id, (price, freight) in charges_by_order.items()
        ]
        * 2,
        order_payments=[make_payment(*entry) for entry in payment_by_order.items()] * 3,
    )
    assert_rows_equal(
        discrepancies_df,
        [
            ("over", 10.0, 10.01, 0.01, "overpaid"),
            ("under", 11.0, 10.99, -0.01, "underpaid"),
            ("unpaid", 0.0, None, 0.0, "no_payment"),
            ("empty", None, 0.0, 0.0, "no_items"),
        ],
    )


def test_timeline_compares_each_step_with_previous_non_null_timestamp(run):
    orders = [
        order("equal", steps=(DAY, DAY, DAY)),
        order("skips", status=None, steps=(None, None, "2023-04-30 23:59:59.5")),
        order("once", steps=("2023-05-04", "2023-05-02", "2023-05-03")),
    ]
    assert_rows_equal(
        run("order_timeline_violations", market_orders=orders),
        [
            ("skips", "delivery", "purchase", 0.5),
            ("once", "carrier", "approval", 172_800.0),
        ],
    )


def test_score_by_delay_uses_calendar_days_and_latest_scored_review(run):
    delivery_times = {"a": "2023-05-09 23:59:59", "b": "2023-05-09", "c": "2023-05-10"}
    scores_df = run(
        "review_score_by_delay",
        market_orders=[
            order(
                order_id,
                status="delivered",
                steps=(None, None, delivered_at, "2023-05-09 12:00:00"),
            )
            for order_id, delivered_at in delivery_times.items()
        ],
        order_reviews=[
            make_review("z", "a", 1),
            make_review("r", "a", 5, "2023-06-01"),
            make_review("s", "a", None, "2023-06-02"),
            make_review("r", "b", 4, DAY),
            make_review("s", "b", 2, DAY),
            make_review("r", "c", 3),
        ],
    )
    assert_rows_equal(scores_df, [(0, 2, 3.5, 1), (1, 1, 3.0, 0)])


def test_centroid_imputation_breaks_ties_by_lower_zip(run):
    customers = [("a", "b", 1500), ("b", "b", 1501), ("c", "b", None)]
    assert_rows_equal(
        run("fill_missing_centroids", customers=customers),
        [
            (1000, 1000, 0.0, 0.0),
            (1500, 1000, 0.0, 0.0),
            (1501, 2000, 0.0, 1.0),
            (3000, 3000, 0.0, 3.0),
            (4000, 3000, 0.0, 3.0),
        ],
    )


def test_missing_measures_are_imputed_by_category_with_global_fallback(run):
    listing_fields = (None, None, None)
    products = [
        ("zero", "aa", *listing_fields, 0, 2.0),
        ("ten", "aa", *listing_fields, 10, math.nan),
        ("none", "aa", *listing_fields, None, 4.0),
        ("other", "AA", *listing_fields, 50, None, 7.0),
        ("loose", None, *listing_fields, None, 12.0),
    ]
    assert_rows_equal(
        run("impute_product_measures", products=products),
        [
            ("zero", 0.0, 2.0, 7.0, None, 2),
            ("ten", 10.0, 3.0, 7.0, None, 3),
            ("none", 5.0, 4.0, 7.0, None, 3),
            ("other", 50.0, 6.0, 7.0, None, 2),
            ("loose", 20.0, 12.0, 7.0, None, 3),
        ],
    )


def test_frequent_category_sets_require_two_baskets_and_ignore_empty_baskets(run):
    baskets = {"a": "p1 p1 p2", "b": "p1 p2 p3", "c": "p1", "d": "p1", "empty": "p5"}
    itemsets_df = run(
        "frequent_category_sets",
        category_translation=[*TABLES["category_translation"], ("cc", "rare")],
        market_orders=[order(order_id) for order_id in baskets],
        order_items=[
            item(order_id, *numbered_product)
            for order_id, products in baskets.items()
            for numbered_product in enumerate(products.split(), 1)
        ],
    )
    assert_rows_equal(
        itemsets_df,
        [("toys", 1, 4, 1.0), ("drinks", 1, 2, 0.5), ("drinks|toys", 2, 2, 0.5)],
    )


def test_buyer_cohort_is_assigned_from_first_valid_order(run):
    retention_df = run(
        "buyer_cohort_retention",
        customers=[("c1", "back"), ("c2", "back"), ("c3", "gone")],
        market_orders=[
            order("dropped", "2022-10-01", status="unavailable"),
            order("a", "2022-12-31"),
            order("b", "2022-12-01", "c3"),
            order("c", "2023-02-01", "c2"),
            order("d", "2023-02-02"),
            order("e", "2023-01-01", "?"),
        ],
    )
    cohort_month = date(2022, 12, 1)
    assert_rows_equal(
        retention_df, [(cohort_month, 0, 2, 2, 100.0), (cohort_month, 2, 1, 2, 50.0)]
    )


def test_order_summary_avoids_join_fan_out_and_double_counting(run):
    summary_df = run(
        "order_summary",
        market_orders=[
            order("a", steps=(None, None, "2023-04-30 12:00:00")),
            order("b", DAY, "?"),
        ],
        order_items=[
            *[item("a", price=5, freight=1)] * 2,
            item("a", 2, seller=None, price=7),
        ],
        order_payments=[
            make_payment("a", 10),
            make_payment("a", 10),
            make_payment("a", 3, 2),
        ],
        order_reviews=[
            make_review("r", "a", 2),
            make_review("s", "a", 4),
            make_review("t", "a", None, DAY),
        ],
    )
    purchased_at = datetime(2023, 5, 1)
    assert_rows_equal(
        summary_df,
        [
            (
                "a",
                "shipped",
                purchased_at,
                "b1",
                None,
                2,
                1,
                12.0,
                1.0,
                2,
                13.0,
                3,
                4,
                -0.5,
            ),
            (
                "b",
                "shipped",
                purchased_at,
                None,
                None,
                0,
                0,
                0.0,
                0.0,
                0,
                0.0,
                0,
                None,
                None,
            ),
        ],
    )


def test_untranslated_category_loss_matches_revenue_recovered_by_translation(run):
    tables = {
        "products": [*TABLES["products"], ("weightless", "cc")],
        "market_orders": [order("a"), order("unpaid"), order("nowhere", customer="c3")],
        "order_items": [
            item("a", 1, "p3", price=8),
            item("a", 2, "weightless", price=100),
            item("a", 3, "p3", "?", price=100),
            item("unpaid", 1, "p3", price=100),
            item("nowhere", 1, "p3", price=100),
        ],
        "order_payments": [make_payment("a", 208), make_payment("nowhere", 100)],
    }
    assert_rows_equal(
        run("untranslated_categories", **tables), [("cc", 2, 8.0, 208.0, None)]
    )
    tables["category_translation"] = [("cc", "new")]
    assert ("reported", 1, 8.0) in run("item_loss_reasons", **tables).collect()
    assert run("revenue_by_state_category", **tables).first().total_revenue == 208


def test_zips_without_samples_or_coordinates_are_listed(run):
    assert_rows_equal(
        run("unlocated_zips"),
        [(9999, "no_samples", 1, 0), (4000, "no_coordinates", 0, 1)],
    )


def test_centroid_drift_detects_outlier_shifting_mean_from_median(run):
    samples = [(1, 0.0, lng) for lng in (0.0, 0.1, 5.9)]
    samples += [(2, 0.0, lng) for lng in (0.0, 0.1, 0.4)]
    assert_rows_equal(
        run("centroid_drift", geolocation=samples), [(1, 1.9 * KM_PER_DEGREE, 3, 1)]
    )


def test_repaired_centroids_geolocate_every_item_in_worked_example(run):
    # After repair, zip 3000 is at 3.5 degrees, and zips 4000 and 9999 are imputed from it.
    assert_rows_equal(
        run("repaired_state_distance", **TABLES),
        [
            ("SP", 1.3 * KM_PER_DEGREE, 5),
            ("RJ", 3 * KM_PER_DEGREE, 2),
            ("MG", 2.5 * KM_PER_DEGREE, 1),
        ],
    )


def test_revenue_of_three_item_order_is_overstated_threefold(run):
    overstatement_df = run(
        "revenue_overstatement",
        market_orders=[order("a"), order("b")],
        order_items=[
            *(item("a", item_number) for item_number in (1, 2, 3)),
            item("b", seller="s2"),
        ],
        order_payments=[make_payment("a", 30), make_payment("b", 0)],
    )
    assert_rows_equal(
        overstatement_df, [("SP", 90.0, 30.0, 3.0), ("RJ", 0.0, 0.0, None)]
    )


def test_step_durations_are_medians_in_hours(run):
    def make_delivered_order(order_id, *hours):
        steps = [hour and f"{DAY} {hour:02d}:00:00" for hour in hours]
        return order(order_id, status="delivered", steps=steps)

    orders = [
        make_delivered_order("a", 1, 3, 10),
        make_delivered_order("b", 2, 6, 20),
        make_delivered_order("c", 9, None, 12),
    ]
    assert_rows_equal(
        run("order_step_durations", market_orders=orders), [(None, 2.0, 3.0, 10.5)]
    )
