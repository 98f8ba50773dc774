"""Next-product recommendations for each buyer, using item-to-item collaborative filtering.

The model is a bidirectional Markov chain over products that counts every transition between a
buyer's consecutive purchases. This yields one edge per purchase, whereas pairing all of a buyer's
products would be quadratic. A product's score is its best transition score from any owned product.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmile.functions.numbers import null_to_zero, total
from marketmile.functions.times import day_of
from marketmile.models import TRAINING_END
from marketmile.operators.joins import materialize_lookup_table, skew_join
from marketmile.operators.ordering import scan_slices, sort_into_slices, top_per_group
from marketmile.operators.reshape import union_tables
from marketmile.session import shuffle_partitions
from marketmile.sources.exports import read_exports
from marketmile.sources.schemas import BUYER, PURCHASED_AT
from marketmile.sources.scratch import checkpoint

NUM_RECOMMENDATIONS = 10
# Pseudocount added to each product's transition total to down-weight rarely bought products.
PRIOR_TRANSITIONS = 10
# These only control how the work is partitioned. They do not affect the recommendations.
OFFERS_PER_TASK = 1_000_000
_STEPS_PER_PAGE = 32
_UNSPLIT_DEPTH = 64
_NUMBERS_PER_ARRAY = 10_000


def get_first_purchases(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the first purchase time per buyer and product, regardless of order status."""
    order_buyers = orders.join(customers, "customer_id").select(
        "order_id", BUYER, PURCHASED_AT
    )
    return (
        items.where(F.isnotnull("product_id"))
        .join(order_buyers, "order_id")
        .groupBy(BUYER, "product_id")
        .agg(F.min(PURCHASED_AT).alias("bought_at"))
    )


def recommend(purchases: DataFrame, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the top products each buyer does not own: related ones first, then popular ones.

    A buyer with n products owns at most n entries of any ranking, so only its first n + ``top_k``
    entries need to be considered as candidates.

    This still produces many candidates per purchase, a fan-out Spark cannot predict when sizing
    tasks. Candidates are therefore counted first to choose how many tasks generate and rank them.
    """
    purchases = checkpoint(purchases)
    buyer_depths = purchases.groupBy(BUYER).agg((F.count("*") + top_k).alias("depth"))
    popularity = materialize_lookup_table(
        _rank_by_popularity(purchases), hash_if_large=True
    )
    # From here on, identify products by popularity rank, which is compact and breaks ties.
    ranked_purchases = checkpoint(
        purchases.join(popularity, "product_id").drop("product_id")
    )

    transitions = _score_transitions(ranked_purchases)
    out_degrees = transitions.groupBy("rank").agg(F.count("*").alias("width"))
    seed_items = skew_join(ranked_purchases, buyer_depths, BUYER, "left")
    seed_items = skew_join(seed_items, out_degrees, "rank", "left")
    fan_out = F.least(null_to_zero("depth"), null_to_zero("width")).alias("reach")
    seed_items = checkpoint(seed_items.select(BUYER, "depth", "rank", fan_out))

    num_tasks = _estimate_task_count(seed_items, top_k)
    candidates = union_tables(
        [
            _generate_related_candidates(seed_items, transitions, num_tasks),
            _explode_range(
                buyer_depths.repartition(num_tasks, BUYER, "depth"),
                F.col("depth"),
                "rank",
            ),
            seed_items.select(BUYER, "depth", "rank", F.lit(True).alias("is_owned")),
        ]
    )
    top_candidates = _select_top_candidates(candidates, top_k, num_tasks)
    return top_candidates.join(popularity, "rank").select(
        BUYER, "position", "product_id"
    )


def _estimate_task_count(seed_items: DataFrame, top_k: int) -> int:
    """Estimate the number of tasks needed from the candidate count.

    Each purchase contributes itself, ``reach`` related items and up to 1 + ``top_k`` popular ones.
    """
    num_candidates = seed_items.agg(total(F.col("reach") + top_k + 2)).first()[0]
    return max(
        shuffle_partitions(seed_items.sparkSession),
        math.ceil(num_candidates / OFFERS_PER_TASK),
    )


def _generate_related_candidates(
    seed_items: DataFrame, steps: DataFrame, num_tasks: int
) -> DataFrame:
    """Generate candidates from the top ``reach`` transitions of each purchased product.

    Transitions are joined as paged arrays and only exploded after repartitioning.
    """
    entries = F.sort_array(F.collect_list(F.struct("place", "neighbour", "score")))
    pages = (
        steps.groupBy("rank", F.ceil(F.col("place") / _STEPS_PER_PAGE).alias("page"))
        .agg(entries.alias("entries"))
        .select("rank", "page", "entries.neighbour", "entries.score")
    )
    fan_out = F.col("reach")
    required_pages = _explode_range(
        seed_items.where(fan_out > 0), F.ceil(fan_out / _STEPS_PER_PAGE), "page"
    )
    remaining = fan_out - (F.col("page") - 1) * _STEPS_PER_PAGE
    return (
        skew_join(required_pages, pages, ["rank", "page"])
        .withColumns(
            {name: F.slice(name, 1, remaining) for name in ("neighbour", "score")}
        )
        .repartition(num_tasks, BUYER, "rank", "page")
        .select(
            BUYER,
            "depth",
            F.inline(F.arrays_zip("neighbour", "score")).alias("rank", "score"),
        )
    )


def _select_top_candidates(
    candidates: DataFrame, top_k: int, num_tasks: int
) -> DataFrame:
    """Return each buyer's ``top_k`` unowned products with their ``position``.

    Candidates for a buyer with a short history are ranked in one task. Those for a long history or
    a null buyer are salted by product, and only the top rows per salt reach the final ranking.
    """
    has_short_history = F.isnotnull(BUYER) & (F.col("depth") <= _UNSPLIT_DEPTH)
    unowned = (
        candidates.withColumn(
            "share", F.when(has_short_history, 0).otherwise(F.col("rank") % num_tasks)
        )
        .repartition(num_tasks, BUYER, "share")
        .groupBy(BUYER, "share", "rank")
        .agg(F.max("score").alias("score"), F.count("is_owned").alias("owned"))
        .where(F.col("owned") == 0)
    )
    order_by = [F.desc("score"), "rank"]
    top_per_salt = top_per_group(unowned, [BUYER, "share"], order_by, top_k, "position")
    return top_per_group(
        top_per_salt.repartition(num_tasks, BUYER), [BUYER], order_by, top_k, "position"
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    counts = purchases.groupBy("product_id").count()
    sorted_counts = sort_into_slices(counts, F.desc("count"), "product_id")
    return scan_slices(sorted_counts, running_sums={"rank": F.lit(1)}).select(
        "product_id", "rank"
    )


def _score_transitions(ranked_purchases: DataFrame) -> DataFrame:
    """Return each product's transitions with their ``neighbour``, ``score`` and ``place``."""
    # Order simultaneous purchases by a per-buyer hash, so any two of them can end up adjacent.
    timeline = sort_into_slices(
        ranked_purchases, BUYER, "bought_at", F.xxhash64(BUYER, "rank"), "rank"
    )
    transitions = scan_slices(timeline, [BUYER], previous={"neighbour": F.col("rank")})
    both_directions = F.stack(F.lit(2), "rank", "neighbour", "neighbour", "rank")
    edges = (
        transitions.where(F.isnotnull("neighbour"))
        .select(both_directions)
        .toDF("rank", "neighbour")
    )

    counts = edges.groupBy("rank", "neighbour").count()
    sorted_counts = sort_into_slices(counts, "rank", F.desc("count"), "neighbour")
    ranked_edges = scan_slices(
        sorted_counts, ["rank"], running_sums={"place": F.lit(1)}
    )
    totals = sorted_counts.groupBy("rank").agg(F.sum("count").alias("all_steps"))
    score = (F.col("count") / (F.col("all_steps") + PRIOR_TRANSITIONS)).alias("score")
    with_totals = skew_join(ranked_edges, totals, "rank")
    return checkpoint(with_totals.select("rank", "neighbour", "place", score))


def _explode_range(rows: DataFrame, last: Column, name: str) -> DataFrame:
    """Repeat each row for every number from 1 to ``last``, in chunks to avoid a large array."""
    chunk_starts = F.explode(F.sequence(F.lit(1), last, F.lit(_NUMBERS_PER_ARRAY)))
    numbers = F.explode(
        F.sequence(name, F.least(F.col(name) + _NUMBERS_PER_ARRAY - 1, last))
    )
    return rows.withColumn(name, chunk_starts).withColumn(name, numbers)


def product_recommendations(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Recommend ten products per buyer based on purchases in the training period."""
    raw = read_exports(spark, data_dir)
    training_orders = raw.market_orders.where(
        day_of(PURCHASED_AT) < F.lit(training_end)
    )
    return recommend(
        get_first_purchases(raw.order_items, training_orders, raw.customers)
    )
