"""Incremental upserts into partitioned snapshot tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmile.operators.joins import broadcast_if_small
from marketmile.sources.scratch import checkpoint
from marketmile.sources.snapshots import SnapshotTable


def upsert(
    table: SnapshotTable,
    changes: DataFrame,
    key: str,
    version_cols: Sequence[str],
    stored_in: Collection[str] | None = None,
) -> set[str]:
    """Upsert rows into a partitioned table and return the rewritten partitions.

    ``changes`` must have the table's columns and one row per key. A change applies only if its
    version is greater than the stored one, so merges are idempotent and can run out of order. Only
    partitions that gain or lose a row are rewritten, and they are replaced atomically. If given,
    ``stored_in`` prunes the lookup to those partitions, and no other may hold a changed key.
    """
    if not table.exists():
        table.overwrite(changes)
        return table.partitions()

    changes = checkpoint(changes)
    stored_versions = (
        table.read(stored_in)
        .join(broadcast_if_small(changes.select(key)), key, "semi")
        .select(
            key,
            F.struct(*version_cols).alias("_stored"),
            table.partition.alias("_leaves"),
        )
    )
    is_newer = F.col("_stored").isNull() | (F.struct(*version_cols) > F.col("_stored"))
    upserts = checkpoint(changes.join(stored_versions, key, "left").where(is_newer))

    affected_partitions = get_partition_values(
        upserts, F.explode(F.array_compact(F.array("_leaves", table.partition)))
    )
    if affected_partitions:
        unchanged = table.read(affected_partitions).join(
            broadcast_if_small(upserts.select(key)), key, "anti"
        )
        table.replace_partitions(
            unchanged.unionByName(upserts.drop("_stored", "_leaves")),
            affected_partitions,
        )
    return affected_partitions


def get_partition_values(df: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct values of a partition expression, which must have low cardinality."""
    return {str(row[0]) for row in df.select(partition_expr).distinct().collect()}
