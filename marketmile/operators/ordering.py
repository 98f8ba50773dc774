"""Running sums, lag/lead values and medians over arbitrarily large groups.

A window function processes each group in a single task. These operators instead range-partition
the rows into evenly sized slices, compute within each slice, and propagate one summary row across
each partition boundary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketmile.functions.numbers import ColumnOrName, null_to_zero
from marketmile.operators.joins import materialize_lookup_table
from marketmile.sources.scratch import checkpoint

SLICE = "_slice"
POSITION = "_position"


def sort_into_slices(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Range-partition and sort the rows, adding a slice id and consecutive positions per slice.

    ``order_by`` must start with the downstream grouping keys. Tied rows land in the same slice, so
    it should end with a nearly unique column. Partition boundaries are sampled, so the result is
    checkpointed to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    slice_columns = {
        SLICE: F.spark_partition_id(),
        POSITION: F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(slice_columns))


def scan_slices(
    sliced_df: DataFrame,
    keys: Sequence[str] = (),
    *,
    running_sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns, partitioned by ``keys``, to the output of ``sort_into_slices``.

    Each mapping is from output column name to input expression. ``running_sums`` include the
    current row and treat null as 0. ``previous`` and ``following`` return the nearest non-null
    value before and after the row; wrap the input in a struct to preserve nulls. The result can be
    filtered and scanned again.
    """
    sums, lags, leads = (
        dict(inputs or {}) for inputs in (running_sums, previous, following)
    )
    names = [*sums, *lags, *leads]
    df = sliced_df.withColumns({**sums, **lags, **leads})

    def position_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col(POSITION))

    def build_window_columns(window: WindowSpec, order_by: str) -> dict[str, Column]:
        preceding_window = window.orderBy(order_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        following_window = window.orderBy(F.desc(order_by)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return {
            **{name: F.sum(name).over(preceding_window) for name in sums},
            **{
                name: F.last(name, ignorenulls=True).over(preceding_window)
                for name in lags
            },
            **{
                name: F.last(name, ignorenulls=True).over(following_window)
                for name in leads
            },
        }

    summaries = df.groupBy(*keys, SLICE).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max_by(name, position_if_not_null(name)).alias(name) for name in lags),
        *(F.min_by(name, position_if_not_null(name)).alias(name) for name in leads),
    )
    # Only groups that span a slice boundary have carry values: at most two rows per boundary.
    carry_df = (
        summaries.withColumns(build_window_columns(Window.partitionBy(*keys), SLICE))
        .where(F.coalesce(*(F.when(F.col(name).isNotNull(), True) for name in names)))
        .select(F.struct(*keys, SLICE).alias("_run"), F.struct(*names).alias("_carry"))
    )
    carry = F.col("_carry")
    return (
        df.withColumns(build_window_columns(Window.partitionBy(*keys, SLICE), POSITION))
        .join(F.broadcast(carry_df), F.struct(*keys, SLICE) == F.col("_run"), "left")
        .withColumns({name: F.coalesce(name, carry[name]) for name in (*lags, *leads)})
        .withColumns(
            {
                name: null_to_zero(carry[name])
                + null_to_zero(name)
                + null_to_zero(sums[name])
                for name in sums
            }
        )
        .drop("_run", "_carry")
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's exact median per group, averaging the middle two for even counts.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This
    sorts the values into slices and locates the middle positions from per-slice counts.
    A hash of the whole row spreads equal values across slices, so include an id column in ``df``.
    Nulls are ignored, and groups with only nulls are omitted.
    """
    values = df.select(
        *keys,
        F.xxhash64(*df.columns).alias("_tie"),
        F.posexplode(F.array(*columns)).alias("_column", "_value"),
    ).where(F.col("_value").isNotNull())
    sliced_df = sort_into_slices(values, *keys, "_column", "_value", "_tie")

    window = Window.partitionBy(*keys, "_column")
    slice_stats = (
        sliced_df.groupBy(*keys, "_column", SLICE)
        .agg(F.count("*").alias("_length"), F.min(POSITION).alias("_start"))
        .withColumn("_count", F.sum("_length").over(window))
        .withColumn(
            "_before", F.sum("_length").over(window.orderBy(SLICE)) - F.col("_length")
        )
    )
    middle_ranks = (F.expr("(_count - 1) div 2"), F.expr("_count div 2"))
    offsets = F.array(*(rank - F.col("_before") for rank in middle_ranks))
    middle_positions = (
        slice_stats.withColumn("_offset", F.explode(offsets))
        .where(F.col("_offset").between(0, F.col("_length") - 1))
        .select((F.col("_start") + F.col("_offset")).alias(POSITION))
    )
    medians = [
        F.avg(F.when(F.col("_column") == index, F.col("_value"))).alias(name)
        for index, name in enumerate(columns)
    ]
    return (
        sliced_df.join(materialize_lookup_table(middle_positions), POSITION, "semi")
        .groupBy(*keys)
        .agg(*medians)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def latest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Keep the highest-version row per key (nulls rank lowest), using map-side aggregation."""
    value_cols = [name for name in df.columns if name != key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, "_latest.*").select(*df.columns)
