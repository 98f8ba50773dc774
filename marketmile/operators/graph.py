"""Connected components by iterative graph contraction."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmile.operators.joins import skew_join
from marketmile.sources.scratch import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, the id of some member.

    ``edges`` must have two non-null columns of the same type. Each iteration finds the local
    components within every partition. A node with different roots in different partitions links
    those roots, and these edges form the contracted graph for the next iteration. Partitions stay
    balanced for any graph shape, and the number of iterations is logarithmic in the graph size.
    """
    node_type = edges.schema[0].dataType.simpleString()
    edges = edges.toDF("a", "b")
    label_history: list[DataFrame] = []
    while True:
        # Reseed each iteration so that a chain of ascending ids does not shrink one node at a time.
        seed = F.lit(len(label_history))
        ranked_edges = edges.select(
            "a", "b", F.xxhash64("a", seed), F.xxhash64("b", seed)
        )
        local_labels = (
            ranked_edges.toDF("a", "b", "a_rank", "b_rank")
            .hint("rebalance", "a")
            .mapInPandas(
                _label_partition_components,
                f"node {node_type}, rank long, root {node_type}",
            )
        )
        # A node has at most one root per partition.
        roots = F.array_sort(F.collect_set(F.struct("rank", "root")))["root"]
        nodes = checkpoint(local_labels.groupBy("node").agg(roots.alias("roots")))
        label_history.append(nodes.select("node", F.col("roots")[0].alias("component")))

        multi_root_nodes = nodes.where(F.size("roots") > 1)
        if multi_root_nodes.isEmpty():
            return _resolve_component_labels(label_history)
        root_edges = multi_root_nodes.select(
            F.col("roots")[0].alias("a"), F.explode("roots").alias("b")
        )
        edges = root_edges.where(F.col("a") != F.col("b")).distinct()


def describe_components(
    members: DataFrame, member_col: str, id_col: str, size_col: str
) -> DataFrame:
    """Replace ``component`` with its smallest member (``id_col``) and its size (``size_col``)."""
    summary = members.groupBy("component").agg(
        F.min(member_col).alias(id_col), F.count("*").alias(size_col)
    )
    return skew_join(members, summary, "component").drop("component")


def _resolve_component_labels(label_history: list[DataFrame]) -> DataFrame:
    labels = label_history[-1]
    for previous_labels in reversed(label_history[:-1]):
        joined = skew_join(
            previous_labels, labels.toDF("component", "final"), "component", "left"
        )
        final_label = F.coalesce("final", "component").alias("component")
        labels = checkpoint(joined.select("node", final_label))
    return labels


def _label_partition_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Label each node in a partition with the lowest-ranked node of its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pd.concat(batches)
    endpoints = np.concatenate([edges["a"], edges["b"]])
    ranks = np.concatenate([edges["a_rank"], edges["b_rank"]])
    nodes = pd.DataFrame({"node": endpoints, "rank": ranks}).drop_duplicates("node")
    nodes = nodes.sort_values(["rank", "node"])
    node_ids = nodes["node"].to_numpy()
    ranks = nodes["rank"].to_numpy()
    a, b = np.split(pd.Index(node_ids).get_indexer(endpoints), 2)

    root = np.arange(len(node_ids))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pd.DataFrame({"node": node_ids, "rank": ranks[root], "root": node_ids[root]})
