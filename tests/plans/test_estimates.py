"""Check that approximate jobs meet their accuracy guarantees."""

import math

import numpy as np
import pytest

from marketmile.definitions import load_sql_definition
from marketmile.plans.buyers.activity import (
    approx_distinct_buyers,
    estimate_buyers,
    build_buyer_sketches,
)
from marketmile.plans.logistics.network import state_hub_location, warehouse_placement
from marketmile.plans.logistics.reach import approx_distance_quantiles
from marketmile.plans.sales.products import approx_frequent_products
from marketmile.sources.exports import read_exports
from tests.support import assert_rows_equal, pairwise_distances_km, fetch_sql_rows

LOCATED_CUSTOMERS_SQL = f"""
    customers JOIN ({load_sql_definition("zip_positions")}) ON zip = customer_zip_code_prefix
"""


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = fetch_sql_rows(
        data_dir,
        f"""SELECT customer_state, period, count(*), count(DISTINCT customer_unique_id)
        FROM ({load_sql_definition("buyer_orders")}), unnest([strftime(bought_on, '%Y-%m'), 'all']) p(period)
        GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3] for row in approx_distinct_buyers(spark, data_dir).collect()
    }
    assert estimates.keys() == {row[:3] for row in exact_counts}
    for row in exact_counts:
        assert estimates[row[:3]] == pytest.approx(row[3], rel=0.05, abs=2)


def test_merging_sketches_does_not_double_count_buyers(spark, messy):
    raw = read_exports(spark, messy)
    sketches = build_buyer_sketches(raw.market_orders, raw.customers)
    merged = estimate_buyers(sketches.union(sketches)).drop("order_count")
    assert_rows_equal(merged, estimate_buyers(sketches).drop("order_count").collect())


def test_distance_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    distances = dict(
        fetch_sql_rows(
            data_dir,
            f"""SELECT seller_state, list(distance_km ORDER BY distance_km)
            FROM ({load_sql_definition("item_routes")}) WHERE isfinite(distance_km) GROUP BY ALL""",
        )
    )
    actual = approx_distance_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in actual],
        [(state, len(distances[state])) for state in distances],
    )
    for state, n, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for q, km in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = math.ceil((q + 0.005) * n)
            assert (
                distances[state][min_rank - 1] - 1e-6
                <= km
                <= distances[state][max_rank - 1] + 1e-6
            )


def test_frequent_products_include_all_heavy_hitters_and_exclude_rare_products(
    spark, data_dir
):
    counts_sql = "SELECT product_id, count(*) FROM order_items WHERE product_id NOTNULL GROUP BY ALL"
    exact_counts = dict(fetch_sql_rows(data_dir, counts_sql))
    n = sum(exact_counts.values())
    estimates = dict(approx_frequent_products(spark, data_dir).collect())
    assert {
        product for product, count in exact_counts.items() if count >= 0.002 * n
    } <= estimates.keys()
    for product, estimate in estimates.items():
        assert (
            exact_counts[product] >= 0.001 * n
            and abs(estimate - exact_counts[product]) <= 0.0005 * n
        )


def test_state_hub_minimizes_mean_customer_distance(spark, data_dir):
    locations = dict(
        fetch_sql_rows(
            data_dir,
            f"""SELECT customer_state, list([lat, lng]) FROM {LOCATED_CUSTOMERS_SQL}
            WHERE customer_state NOTNULL GROUP BY ALL""",
        )
    )
    hubs = state_hub_location(spark, data_dir).collect()
    assert_rows_equal(
        [hub[:2] for hub in hubs],
        [(state, len(locations[state])) for state in locations],
    )
    offsets = (
        np.random.default_rng(0).normal(size=(300, 2))
        * np.logspace(-4, 1, 300)[:, None]
    )
    for state, _, lat, lng, mean_km in hubs:
        candidates = [
            (lat, lng),
            *(offsets + (lat, lng)),
            *np.unique(locations[state], axis=0),
        ]
        mean_distances = pairwise_distances_km(candidates, locations[state]).mean(
            axis=1
        )
        assert mean_km == pytest.approx(mean_distances[0], abs=1e-6)
        assert mean_km <= mean_distances.min() + 0.001


def test_warehouses_are_weighted_centroids_of_their_nearest_zips(spark, data_dir):
    demand_sql = f"SELECT zip, count(*), lat, lng FROM {LOCATED_CUSTOMERS_SQL} GROUP BY ALL ORDER BY zip"
    demand = fetch_sql_rows(data_dir, demand_sql)
    actual = sorted(warehouse_placement(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in demand]
    if not demand:
        return
    weights = np.array(demand)[:, 1]
    points = np.array(demand)[:, 2:]
    sites = np.array(sorted({row[2:] for row in actual}))
    assert sites[:, 0].tolist() == list(range(1, 9))

    assignments = np.array([row.site - 1 for row in actual])
    costs = np.square(points[:, None] - sites[:, 1:]).sum(axis=2)
    assert (assignments == costs.argmin(axis=1)).all()
    for index, site in enumerate(sites[:, 1:]):
        assert (
            np.linalg.norm(
                np.average(points, 0, weights * (assignments == index)) - site
            )
            <= 0.01
        )
    single_site_cost = weights @ np.square(points - np.average(points, 0, weights)).sum(
        axis=1
    )
    assert weights @ costs.min(axis=1) <= single_site_cost / 4
