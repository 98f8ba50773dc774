"""Build a k-nearest-neighbour graph by inner product using NN-descent.

A neighbour of a neighbour is likely to be a neighbour (Dong, Charikar and Li, 2011). Each iteration
joins every node's edges to its neighbours' vectors, scores those neighbours against each other, and
keeps the top edges per node. The initial edges come from the leaves of random projection trees.

Nodes are rows of ``node``, ``segment`` and ``vector``; edges never cross segments. Vectors are
quantized to int8 before shuffling, which is precise enough for selecting edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmile.operators.joins import skew_join
from marketmile.operators.ordering import top_per_group
from marketmile.sources.scratch import checkpoint

NUM_TREES = 6
LEAF_NODES = 512
# NN-descent has converged when an iteration replaces less than this fraction of the edges.
CONVERGENCE_THRESHOLD = 0.2
# Maximum number of candidate neighbours per node from each leaf or neighbourhood.
_CANDIDATES_PER_NODE = 12
_EDGE_SCHEMA = "node long, neighbour long, score double"


def run_nn_descent(
    nodes: DataFrame, degree: int, leaf_nodes: int = LEAF_NODES
) -> DataFrame:
    """Return up to ``degree`` rows of ``neighbour`` and ``score`` for each ``node``.

    An edge is only ever replaced by a better one, so convergence is guaranteed.
    """
    scale = F.array_max(F.transform("vector", lambda value: F.abs(value))).cast(
        "double"
    )
    code = F.transform(
        "vector", lambda value: F.rint(value / F.col("scale") * 127).cast("byte")
    )
    quantized = nodes.withColumn("scale", scale).select(
        "node", "segment", "scale", code.alias("code")
    )
    quantized = checkpoint(quantized)

    graph = _keep_top_edges(
        _build_initial_edges(quantized, leaf_nodes).withColumn("born", F.lit(0)), degree
    )
    for iteration in count(1):
        candidates = _run_local_join(graph, quantized, degree, iteration).withColumn(
            "born", F.lit(iteration)
        )
        graph = _keep_top_edges(graph.drop("place").unionByName(candidates), degree)
        update_rate = graph.agg(
            F.avg((F.col("born") == iteration).cast("int"))
        ).first()[0]
        if not update_rate or update_rate < CONVERGENCE_THRESHOLD:
            return graph


def add_reverse_edges(graph: DataFrame) -> DataFrame:
    """Return each edge in both directions, with ``own`` true for the original direction."""
    reverse = graph.withColumns(
        {"node": graph["neighbour"], "neighbour": graph["node"]}
    )
    return graph.withColumn("own", F.lit(True)).union(
        reverse.withColumn("own", F.lit(False))
    )


def _keep_top_edges(candidates: DataFrame, degree: int) -> DataFrame:
    by_edge = candidates.repartition("node").groupBy("node", "neighbour")
    edges = by_edge.agg(F.max("score").alias("score"), F.min("born").alias("born"))
    best_first = [F.desc("score"), "neighbour"]
    return checkpoint(top_per_group(edges, ["node"], best_first, degree, "place"))


def _build_initial_edges(quantized: DataFrame, leaf_nodes: int) -> DataFrame:
    def build_tree_edges(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        codes = (
            members["code"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(members), -1)
        )
        rng = np.random.default_rng(members["tree"][0].as_py())

        def iter_leaves(indices: np.ndarray) -> Iterator[np.ndarray]:
            if len(indices) <= leaf_nodes:
                yield indices
                return
            projection_order = np.argsort(
                codes[indices] @ rng.normal(size=codes.shape[1]), kind="stable"
            )
            for half in np.array_split(indices[projection_order], 2):
                yield from iter_leaves(half)

        return _find_candidate_edges(members, iter_leaves(np.arange(len(members))))

    tree_ids = F.explode(F.sequence(F.lit(1), F.lit(NUM_TREES)))
    replicated = quantized.withColumn("tree", tree_ids).withColumn(
        "worst", F.lit(float("-inf"))
    )
    return replicated.groupBy("segment", "tree").applyInArrow(
        build_tree_edges, _EDGE_SCHEMA
    )


def _run_local_join(
    graph: DataFrame, quantized: DataFrame, degree: int, iteration: int
) -> DataFrame:
    """Find better edges among each node's ``degree`` most recently added neighbours."""
    adjacency = (
        add_reverse_edges(graph)
        .repartition("node")
        .groupBy("node", "neighbour")
        .agg(F.max("born"))
    )
    newest_first = [
        F.desc("max(born)"),
        F.xxhash64("node", "neighbour", F.lit(iteration)),
    ]
    sampled_edges = top_per_group(adjacency, ["node"], newest_first, degree, "place")
    memberships = sampled_edges.select(
        F.col("node").alias("centre"), F.col("neighbour").alias("node")
    )

    worst_scores = graph.where(F.col("place") == degree).select(
        "node", F.col("score").alias("worst")
    )
    node_data = (
        quantized.drop("segment")
        .join(worst_scores, "node", "left")
        .fillna({"worst": float("-inf")})
    )

    def score_neighbourhoods(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members in _rebatch_by_key(batches, "centre"):
            boundaries = np.flatnonzero(np.diff(members["centre"].to_numpy())) + 1
            yield from _find_candidate_edges(
                members, np.split(np.arange(len(members)), boundaries)
            ).to_batches()

    neighbourhoods = skew_join(memberships, node_data, "node").repartition("centre")
    return neighbourhoods.sortWithinPartitions("centre", "node").mapInArrow(
        score_neighbourhoods, _EDGE_SCHEMA
    )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_tables([*pending, pa.table(batch)])
        keys = rows[key].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        pending = [rows.slice(last_key_start)]
        if last_key_start:
            yield rows.slice(0, last_key_start)
    yield from pending


def _find_candidate_edges(members: pa.Table, groups: Iterable[np.ndarray]) -> pa.Table:
    """Return each node's top candidates per group that score higher than its current worst edge."""
    nodes, scales, worst_scores = (
        members[name].to_numpy() for name in ("node", "scale", "worst")
    )
    code_lists = members["code"].combine_chunks()
    components = code_lists.values.to_numpy()
    offsets = code_lists.offsets.to_numpy()
    edges = []
    for indices in groups:
        dimension = offsets[indices[0] + 1] - offsets[indices[0]]
        codes = components[offsets[indices, None] + np.arange(dimension)].astype(
            np.float64
        )
        # Omit the source node's scale, since it is the same for all of that node's edges.
        scores = codes @ codes.T * scales[indices]
        np.fill_diagonal(scores, -np.inf)
        top_k = np.argpartition(
            -scores, min(_CANDIDATES_PER_NODE, len(indices) - 1), axis=1
        )[:, :_CANDIDATES_PER_NODE]
        scores = np.take_along_axis(scores, top_k, axis=1)
        rows, cols = np.nonzero(scores > worst_scores[indices, None])
        edges.append(
            (
                nodes[indices[rows]],
                nodes[indices[top_k[rows, cols]]],
                scores[rows, cols],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*edges))), ["node", "neighbour", "score"]
    )
