import pytest
from pyspark.sql import functions as F

from marketmile.operators import joins
from marketmile.operators.joins import materialize_lookup_table, skew_join
from tests.support import SMALL_SCALE_SKEW, assert_rows_equal, get_final_plan, settings


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    facts_df = spark.range(60_000, numPartitions=16).select(
        skewed_key.alias("key"), F.rand(1).alias("x")
    )
    counts_df = facts_df.groupBy("key").agg(F.count("*").alias("rows"))

    def summarise(joined_df):
        return (
            joined_df.groupBy("key")
            .agg(F.max(F.col("x") * F.col("rows")))
            .where("key % 100 = 0")
        )

    with settings(spark, SMALL_SCALE_SKEW):
        plain_join_df = summarise(facts_df.join(counts_df, "key"))
        skew_join_df = summarise(skew_join(facts_df, counts_df, "key"))
        assert "skew=true" not in get_final_plan(plain_join_df)
        assert "skew=true" in get_final_plan(skew_join_df)
        assert_rows_equal(skew_join_df, plain_join_df.collect())


def test_skew_join_treats_null_keys_like_plain_join(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (None, "b"), (3, "c")], "key int, l string"
    )
    right_df = spark.createDataFrame([(1, "x"), (None, "y")], "key int, r string")
    for how in ("inner", "left", "semi", "anti"):
        expected = left_df.join(right_df, "key", how).collect()
        assert_rows_equal(skew_join(left_df, right_df, "key", how), expected)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)

    def get_join_plan(text_length):
        lookup_df = spark.range(100).withColumn(
            "text", F.repeat(F.lit("x"), text_length)
        )
        return get_final_plan(
            spark.range(100).join(materialize_lookup_table(lookup_df), "id")
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_join_plan(1)
        assert "BroadcastHashJoin" not in get_join_plan(500)


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (10, "ShuffledHashJoin")]
)
def test_hash_if_large_uses_hash_join_without_sort(spark, monkeypatch, limit, join):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lookup_df = materialize_lookup_table(spark.range(100), hash_if_large=True)
        plan = get_final_plan(spark.range(1000).join(lookup_df, "id"))
    assert join in plan and "Sort" not in plan
