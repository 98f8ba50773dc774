from collections import Counter, defaultdict

from marketmile.models import recommendations
from marketmile.models.recommendations import product_recommendations, recommend
from tests.support import (
    assert_rows_equal,
    get_max_task_shuffle_rows,
    settings,
    fetch_sql_rows,
)

PURCHASES_SQL = """
    SELECT customer_unique_id, product_id, min(order_purchase_timestamp) < '2023-09-01'
    FROM order_items JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
    WHERE product_id IS NOT NULL GROUP BY ALL
"""


def split_purchases_by_date(data_dir):
    train = defaultdict(set)
    held_out = defaultdict(set)
    for buyer, product, is_train in fetch_sql_rows(data_dir, PURCHASES_SQL):
        (train if is_train else held_out)[buyer].add(product)
    return train, held_out


def validate_recommendations(recs_df, purchases):
    """Assert each list is as long as possible and excludes past purchases; return lists by buyer."""
    recs_by_buyer = defaultdict(list)
    for buyer, rank, product in sorted(recs_df.collect()):
        recs_by_buyer[buyer].append(product)
        assert rank == len(recs_by_buyer[buyer])
    catalogue = set().union(*purchases.values())
    assert recs_by_buyer.keys() <= purchases.keys()
    for buyer, products in purchases.items():
        assert set(recs_by_buyer[buyer]) <= catalogue - products
        assert (
            len(set(recs_by_buyer[buyer]))
            == len(recs_by_buyer[buyer])
            == min(10, len(catalogue - products))
        )
    return recs_by_buyer


def get_recommendations(spark, purchases):
    rows = [
        (buyer, product, product) for buyer in purchases for product in purchases[buyer]
    ]
    schema = "customer_unique_id string, product_id int, bought_at int"
    return validate_recommendations(
        recommend(spark.createDataFrame(rows, schema)), purchases
    )


def test_recommendations_are_full_length_and_exclude_past_purchases(spark, data_dir):
    validate_recommendations(
        product_recommendations(spark, data_dir), split_purchases_by_date(data_dir)[0]
    )


def test_hit_rate_exceeds_popularity_baseline(spark, sample):
    train, held_out = split_purchases_by_date(sample)
    recs_by_buyer = validate_recommendations(
        product_recommendations(spark, sample), train
    )
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for buyer in train.keys() & held_out.keys():
        baseline_recs = [
            product for product in popular_products if product not in train[buyer]
        ][:10]
        hits += not held_out[buyer].isdisjoint(recs_by_buyer[buyer])
        baseline_hits += not held_out[buyer].isdisjoint(baseline_recs)
    assert hits >= 1.5 * baseline_hits


def test_recommends_all_remaining_products_when_few_are_unpurchased(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_NUMBERS_PER_ARRAY", 7)
    purchases = {
        "all": set(range(100)),
        "most": set(range(96)),
        "half": set(range(50)),
        "one": {0},
    }
    assert sorted(get_recommendations(spark, purchases)["most"]) == [96, 97, 98, 99]


def test_related_products_rank_above_popular_products(spark):
    purchases = {
        "asks": {1},
        "links": {1, 2},
        "a": {9},
        "b": {9},
        "c": {9},
        "d": {8},
        "e": {8},
    }
    assert get_recommendations(spark, purchases)["asks"] == [2, 9, 8]


def test_recommendations_are_independent_of_long_history_partitioning(
    spark, many_tasks
):
    purchases = {
        "all": set(range(10_001)),
        "one": {5000},
        "some": set(range(100, 10_000, 1250)),
    }
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition_recs = get_recommendations(spark, purchases)
    assert get_recommendations(spark, purchases) == single_partition_recs
    assert single_partition_recs["one"][:2] == [4999, 5001]


def test_recommends_weakly_related_product_when_stronger_candidates_are_purchased(
    spark,
):
    purchases = {f"{prefix} {n}": {0, n} for n in range(1, 30) for prefix in "ab"}
    purchases |= {f"other {n}": {50} for n in range(5)}
    purchases |= {"weak": {0, 99}, "asks": set(range(30))}
    assert get_recommendations(spark, purchases)["asks"] == [99, 50]


def test_candidates_use_more_partitions_than_session_default(spark, monkeypatch):
    monkeypatch.setitem(vars(recommendations), "OFFERS_PER_TASK", 1000)
    purchases = {f"buyer {n}": {n % 79, n * n % 83, n * 7 % 73} for n in range(400)}
    purchases["most"] = set(range(75))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        max_shuffle_rows = get_max_task_shuffle_rows(
            spark, lambda: get_recommendations(spark, purchases)
        )
    assert max_shuffle_rows < 3 * sum(map(len, purchases.values()))


def test_recommendations_match_reference_across_pages_and_splits(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_STEPS_PER_PAGE", 3)
    monkeypatch.setattr(recommendations, "_UNSPLIT_DEPTH", 11)
    pairs = [
        (a, b) for a in range(3) for b in range(3, 30) for _ in range((a + 2) * b % 5)
    ]
    purchases = {f"pair {n}": set(pair) for n, pair in enumerate(pairs)} | {
        "one": {0},
        "lone": {99},
    }
    transition_counts = Counter(pairs + [(b, a) for a, b in pairs])
    transition_totals = Counter(product for pair in pairs for product in pair)
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )

    def get_expected_recs(products):
        def sort_key(candidate):
            score = max(
                transition_counts[source, candidate] / (transition_totals[source] + 10)
                for source in products
            )
            return -score, -buyer_counts[candidate], candidate

        return sorted(buyer_counts.keys() - products, key=sort_key)[:10]

    assert get_recommendations(spark, purchases) == {
        buyer: get_expected_recs(purchases[buyer]) for buyer in purchases
    }


def test_null_buyer_falls_back_to_popular_unpurchased_products(spark):
    rows = [(None, 1, 1), ("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 3, 1)]
    schema = "customer_unique_id string, product_id int, bought_at int"
    recs_df = recommend(spark.createDataFrame(rows, schema))
    assert_rows_equal(recs_df, [(None, 1, 3), (None, 2, 2), ("b", 1, 2), ("b", 2, 1)])
