from pyspark.sql import functions as F
from marketmile.operators.sketches import find_frequent_values


def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(spark):
    row_count = 400_000
    bucket = F.col("id") % 10_000
    value_col = (
        F.when(bucket < 3000, "hot")
        .when(bucket < 3020, "just frequent")
        .when(bucket < 3029, "just rare")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(row_count, numPartitions=6).select(value_col.alias("value"))
    estimated_counts = dict(find_frequent_values(df, "value", 0.002, 0.0005).collect())
    assert estimated_counts.keys() == {"hot", "just frequent"}
    assert abs(estimated_counts["hot"] - 0.3 * row_count) <= 0.0005 * row_count
    assert (
        abs(estimated_counts["just frequent"] - 0.002 * row_count) <= 0.0005 * row_count
    )
