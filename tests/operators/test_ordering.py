import statistics
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from marketmile.operators.ordering import (
    SLICE,
    exact_medians,
    latest_per_key,
    scan_slices,
    sort_into_slices,
    top_per_group,
)
from tests.support import assert_rows_equal, get_final_plan

pytestmark = pytest.mark.usefixtures("many_tasks")


def skewed_rows(non_null_fraction):
    rng = Random(3)
    keys = ["hot"] * 12 + [None, None, *"abcdef"]
    non_null_steps = set(rng.sample(range(400), int(400 * non_null_fraction)))
    return [
        (rng.choice(keys), step, rng.randint(-5, 5) if step in non_null_steps else None)
        for step in range(400)
    ]


@pytest.mark.parametrize("share_present", [0.9, 0.02])
@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_slices_matches_sequential_scan_per_group(spark, keys, share_present):
    rows = skewed_rows(share_present)
    df = spark.createDataFrame(rows, "key string, step int, x int")
    sliced_df = sort_into_slices(df, *keys, "step")
    x = F.col("x")
    scanned_df = scan_slices(
        sliced_df,
        keys,
        running_sums={"sum": x},
        previous={"last": x},
        following={"next": x},
    )

    def get_group_key(row):
        return str(row[0]) if keys else ""

    expected = []
    for _, group in groupby(sorted(rows, key=get_group_key), key=get_group_key):
        group = list(group)
        for index, (_, step, value) in enumerate(group):
            preceding, following = (
                [row[2] for row in window_rows if row[2] is not None]
                for window_rows in (group[:index], group[index + 1 :])
            )
            running_sum = sum(preceding) + (value or 0)
            expected.append(
                (step, running_sum, [None, *preceding][-1], [*following, None][0])
            )
    assert_rows_equal(scanned_df.select("step", "sum", "last", "next"), expected)
    assert sliced_df.where("key = 'hot'").select(SLICE).distinct().count() >= 4


def test_medians_are_exact_with_ties_nulls_and_hot_key(spark):
    rows = [*skewed_rows(0.9), ("single", 7, 1), ("pair", 1, None), ("pair", 2, None)]
    df = spark.createDataFrame(rows, "key string, step int, x int")

    def compute_median(key, col_index):
        values = [
            row[col_index]
            for row in rows
            if row[0] == key and row[col_index] is not None
        ]
        return float(statistics.median(values)) if values else None

    expected = [
        (key, compute_median(key, 1), compute_median(key, 2))
        for key in {row[0] for row in rows}
    ]
    assert_rows_equal(exact_medians(df, ["key"], ["step", "x"]), expected)


def test_top_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", F.col("id") % 2)
    top_df = top_per_group(df, ["key"], [F.desc("id")], 2, "place")
    assert_rows_equal(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "2, Partial" in get_final_plan(top_df)


def test_latest_per_key_preserves_nulls_and_treats_null_version_as_oldest(spark):
    rows = [
        ("a", None, 9, "old"),
        ("a", 1, 1, "tie"),
        ("a", 1, 2, None),
        ("b", None, None, "only"),
    ]
    df = spark.createDataFrame(rows, "key string, day int, id int, status string")
    assert_rows_equal(latest_per_key(df, "key", ["day", "id"]), rows[2:])
