"""Join helpers that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketmile.functions.numbers import named, null_to_zero, total
from marketmile.sources.scratch import checkpoint

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16


def broadcast_if_small(rows: DataFrame, hash_if_large: bool = False) -> DataFrame:
    """Estimate the size of a join side that is cheap to rescan, and add a broadcast hint if small.

    Above the limit it falls back to a shuffle join, where adaptive query execution (AQE) splits
    skewed keys. ``hash_if_large`` requests a shuffle hash join: each task holds its partition of
    ``rows`` in memory, and the much larger probe side is streamed instead of sorted.
    """
    size_bytes = rows.agg(total(_estimate_row_bytes(rows))).first()[0]
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        return F.broadcast(rows)
    return rows.hint("shuffle_hash") if hash_if_large else rows


def materialize_lookup_table(rows: DataFrame, hash_if_large: bool = False) -> DataFrame:
    """Checkpoint a join side and broadcast it if it is small.

    Spark cannot tell in advance that an aggregate of a huge table is small, and would shuffle the
    other side before finding out.
    """
    return broadcast_if_small(checkpoint(rows), hash_if_large)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to ``keys_df``, without shuffling it if there are few keys."""
    return skew_join(
        df, materialize_lookup_table(keys_df.select(key).distinct()), key, "semi"
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``left.join(right, on, how)`` so that a skewed key is always split across tasks.

    AQE splits a skewed key only if the join has its own shuffles, and skips the optimisation when
    an upstream or downstream aggregate shares them. Adding the key's hash to the join keys matches
    the same rows, but forces a partitioning that no adjacent operator can reuse.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if any(
        left.schema[key].dataType != right.schema[key].dataType for key in join_keys
    ):
        raise TypeError(
            f"{join_keys} must have the same types on both sides, or their hashes differ"
        )
    left, right = (
        side.withColumn("_key_hash", F.hash(*join_keys)) for side in (left, right)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size_bytes = F.lit(_BYTES_PER_FIELD * len(rows.columns)).cast("long")
    for field in rows.schema:
        if not isinstance(field.dataType, NumericType):
            size_bytes += null_to_zero(F.octet_length(named(field.name).cast("string")))
    return size_bytes
