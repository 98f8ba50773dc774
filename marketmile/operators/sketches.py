"""Approximate aggregations using fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_GROUPS = 256

# A frequent-items sketch tracking n values has a count error of at most this factor * rows / n.
_ERROR_FACTOR = 3.5


def find_frequent_values(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Find values in at least ``min_share`` of the non-null rows, each with a count ``estimate``.

    Estimates are off by at most ``error`` times the row count. There are no false negatives, and
    no value below ``min_share - 2 * error`` is returned. Runs in a single pass and shuffles only
    sketches, which are merged in two stages so that no task receives one from every input split.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("error must be positive and less than half of min_share")
    top_k = math.ceil(1 / (min_share - 2 * error))
    max_items_tracked = max(math.ceil(_ERROR_FACTOR / error), top_k)

    values = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
    partial_sketches = values.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows; an ungrouped merge would fail on it.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    top_values = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        merged_sketch.select("rows", top_values.alias(column, "estimate"))
        .where(F.col("estimate") >= (min_share - error) * F.col("rows"))
        .select(column, "estimate")
    )
