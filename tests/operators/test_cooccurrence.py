from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from marketmile.operators import cooccurrence
from marketmile.operators.cooccurrence import find_repeated_pairs
from tests.support import assert_rows_equal


@pytest.mark.parametrize("block", [4, cooccurrence.MEMBERS_PER_BLOCK])
def test_repeated_pairs_match_brute_force(spark, many_tasks, monkeypatch, block):
    monkeypatch.setattr(cooccurrence, "MEMBERS_PER_BLOCK", block)
    rng = Random(6)
    groups = [
        rng.sample(range(80), rng.choice([1, 1, 2, 2, 3, 5, 30])) for _ in range(70)
    ]
    rows = [
        (group_id, member)
        for group_id, members in enumerate(groups)
        for member in members
    ]
    pair_counts = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    member_counts = Counter(member for _, member in rows)

    df = spark.createDataFrame(
        [*rows, *rows[:20], (999, None)], "basket int, product int"
    )
    expected = [
        (a, b, n, member_counts[a], member_counts[b], 70)
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    assert_rows_equal(find_repeated_pairs(df), expected)


def test_large_groups_with_small_overlap_avoid_pair_explosion(spark):
    """A naive self-join within each group would produce ten billion rows."""
    large_a_df = spark.range(0, 100_000).select(F.lit("a"), "id")
    large_b_df = spark.range(99_997, 200_000).select(F.lit("b"), "id")
    small_df = spark.range(2).select(F.lit("c"), "id")
    pairs_df = find_repeated_pairs(large_a_df.union(large_b_df).union(small_df)).select(
        "a", "b"
    )
    assert_rows_equal(pairs_df, [(0, 1), *combinations(range(99_997, 100_000), 2)])
