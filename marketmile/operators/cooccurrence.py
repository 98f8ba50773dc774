"""Co-occurrence counts for pairs of members that share multiple groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmile.operators.joins import materialize_lookup_table, skew_join
from marketmile.sources.scratch import checkpoint

MEMBERS_PER_BLOCK = 256


def find_repeated_pairs(memberships: DataFrame) -> DataFrame:
    """Find the exact set of member pairs that share two or more groups, for groups of any size.

    ``memberships`` has two columns, a group and a member, and duplicate rows count once. The result
    has members ``a`` < ``b`` and the counts ``shared_groups``, ``groups_a``, ``groups_b`` and
    ``all_groups``.

    A plain self-join would be quadratic in the largest group's size. However, if two members share
    two groups, at least one is not the largest group of either. Each member is therefore removed
    from its largest group first (a prefix filter), so a huge group keeps only members that also
    belong to an even larger one. One lookup per pair then restores the exact count.
    """
    deduplicated = memberships.toDF("group", "member").dropna().distinct()
    group_sizes = deduplicated.groupBy("group").agg(F.count("*").alias("size"))
    with_sizes = checkpoint(skew_join(deduplicated, group_sizes, "group"))
    non_singletons = with_sizes.where(F.col("size") > 1)
    member_stats = with_sizes.groupBy("member").agg(
        F.max(F.struct("size", "group")).alias("largest"), F.count("*").alias("groups")
    )
    prefix_entries = checkpoint(
        skew_join(non_singletons, member_stats, "member")
        .where(F.col("group") != F.col("largest.group"))
        .select("group", "size", F.struct("largest", "member", "groups").alias("entry"))
    )

    candidates = (
        _generate_candidate_pairs(prefix_entries)
        .groupBy("first", "second")
        .agg(F.count("*").alias("met"))
    )
    # The first member's largest group is the smaller of the two filtered out. That member is in no
    # larger group, so this is the only shared group that the count can have missed.
    joined = candidates.withColumns(
        {"group": F.col("first.largest.group"), "member": F.col("second.member")}
    ).join(non_singletons, ["group", "member"], "left")

    total_groups = with_sizes.groupBy("size").count().agg(F.expr("sum(count div size)"))
    pair_members = [
        F.struct(f"{side}.member", f"{side}.groups") for side in ("first", "second")
    ]
    a = F.least(*pair_members)
    b = F.greatest(*pair_members)
    return joined.select(
        a["member"].alias("a"),
        b["member"].alias("b"),
        (F.col("met") + F.isnotnull("size").cast("int")).alias("shared_groups"),
        a["groups"].alias("groups_a"),
        b["groups"].alias("groups_b"),
        total_groups.scalar().alias("all_groups"),
    ).where(F.col("shared_groups") >= 2)


def _generate_candidate_pairs(prefix_entries: DataFrame) -> DataFrame:
    """Self-join entries within each group, salting large groups into blocks for parallelism."""
    large_groups = (
        prefix_entries.where(F.col("size") > MEMBERS_PER_BLOCK).groupBy("group").count()
    )
    entries = prefix_entries.join(
        materialize_lookup_table(large_groups), "group", "left"
    )
    num_blocks = F.coalesce(F.ceil(F.col("count") / MEMBERS_PER_BLOCK), F.lit(1))
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    block_id = F.pmod(F.xxhash64("entry.member"), num_blocks)
    left = entries.select(
        "group", F.col("entry").alias("first"), all_block_ids.alias("block")
    )
    right = entries.select(
        "group", F.col("entry").alias("second"), block_id.alias("block")
    )
    return left.join(right, ["group", "block"]).where(F.col("first") < F.col("second"))
