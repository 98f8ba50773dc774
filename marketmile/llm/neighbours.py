"""Approximate nearest neighbours by inner product: greedy search over an NN-descent graph.

Distinct vectors are hash-partitioned into segments, each with its own graph that fits in one task's
memory. Every query searches every segment, so recall does not degrade as the table grows. The
candidates are rescored in double precision against the original vectors.

Columns other than the id and the vector are ignored. A query with fewer candidates than requested
returns all of them, so an empty table produces no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmile.functions.numbers import is_finite, null_to_zero
from marketmile.llm.corpus import read_table
from marketmile.llm.neighbour_graph import add_reverse_edges, run_nn_descent
from marketmile.operators.ordering import top_per_group
from marketmile.sources.scratch import checkpoint

NUM_NEIGHBOURS = 20
GRAPH_DEGREE = 32
BEAM_WIDTH = 320
SEGMENT_NODES = 65_536
# Graphs are replicated per block and queries per segment, so equal sizes minimize shuffle volume.
_QUERIES_PER_BLOCK = SEGMENT_NODES
_STEPS_PER_BATCH = 16
# A node id is its segment times this stride, plus its index within the segment.
_SEGMENT_STRIDE = 1 << 32


@dataclass(frozen=True)
class NeighbourIndex:
    """Graph ``nodes`` with their vector, ids and edges, and the segment range per dimension."""

    nodes: DataFrame
    segments: Mapping[int, range]
    neighbours: int


def build_index(
    embeddings: DataFrame,
    k: int = NUM_NEIGHBOURS,
    degree: int = GRAPH_DEGREE,
    segment_nodes: int = SEGMENT_NODES,
) -> NeighbourIndex:
    """Build an index over rows of ``vec_id`` and ``embedding`` for top-``k`` searches.

    Rows are skipped if the id is null, or the vector is null, empty, all zeros, or has a null or
    non-finite component. Duplicate rows count once. Equal vectors share a node, which keeps only
    the ``k + 1`` smallest ids, since ties go to the smaller id and one may be the query's own.
    """
    top_ids = top_per_group(
        _filter_valid_embeddings(embeddings), ["vector"], ["id"], k + 1, "place"
    )
    distinct_vectors = checkpoint(
        top_ids.groupBy("vector").agg(F.collect_list("id").alias("ids"))
    )

    segments, start = {}, 0
    for dimension, count in sorted(
        distinct_vectors.groupBy(F.size("vector")).count().collect()
    ):
        segments[dimension] = range(start, start + count // segment_nodes + 1)
        start = segments[dimension].stop

    segment_range = _get_segment_range(segments)
    vector_hash = F.xxhash64("vector")
    segment = segment_range[0] + F.pmod(
        vector_hash, segment_range[1] - segment_range[0]
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy("segment").orderBy(vector_hash, "vector")
        )
        - 1
    )
    nodes = distinct_vectors.withColumn("segment", segment)
    nodes = checkpoint(
        nodes.withColumn("node", F.col("segment") * _SEGMENT_STRIDE + local_index)
    )

    # Reverse edges make nodes with a low in-degree reachable.
    by_edge = (
        add_reverse_edges(run_nn_descent(nodes, degree))
        .repartition("node")
        .groupBy("node", "neighbour")
    )
    edges = by_edge.agg(F.max("own").alias("own"), F.min("place").alias("place"))
    forward_first = [F.desc("own"), "place", "neighbour"]
    edges = top_per_group(edges, ["node"], forward_first, 2 * degree, "kept")
    adjacency_list = F.collect_list(
        (F.col("neighbour") % _SEGMENT_STRIDE).cast("int")
    ).alias("links")
    graph = nodes.join(edges.groupBy("node").agg(adjacency_list), "node", "left")
    return NeighbourIndex(checkpoint(graph), segments, k)


def search(
    index: NeighbourIndex, queries: DataFrame, beam: int = BEAM_WIDTH
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the neighbours found per query.

    Queries have the same columns and validation rules as the embeddings. A query only matches
    vectors of the same dimension, and never its own id. Ties go to the smaller id. An id with
    several vectors is returned once, with its best score. A wider ``beam`` improves recall.
    """
    valid_queries = checkpoint(_filter_valid_embeddings(queries))
    spark, k = queries.sparkSession, index.neighbours
    n_segments = max(sum(map(len, index.segments.values())), 1)
    cores_per_segment = spark.sparkContext.defaultParallelism // n_segments
    n_blocks = max(valid_queries.count() // _QUERIES_PER_BLOCK + 1, cores_per_segment)

    segment_range = _get_segment_range(index.segments)
    valid_queries = valid_queries.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    )
    valid_queries = valid_queries.withColumn(
        "segment", F.explode(F.sequence(segment_range[0], segment_range[1] - 1))
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("long")))
    graphs = index.nodes.withColumn("block", block_ids)

    def search_segment(block: pa.Table, nodes: pa.Table) -> pa.Table:
        results = (
            _Segment(nodes).answers(block, k, beam) if len(block) and len(nodes) else ()
        )
        records = np.fromiter(
            results, [("query_id", "i8"), ("vec_id", "i8"), ("score", "f8")]
        )
        return pa.table({name: records[name] for name in records.dtype.names})

    cogrouped = valid_queries.groupBy("segment", "block").cogroup(
        graphs.groupBy("segment", "block")
    )
    candidates = cogrouped.applyInArrow(
        search_segment, "query_id long, vec_id long, score double"
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(
        best_scores, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: NeighbourIndex, queries: DataFrame, beam: int = BEAM_WIDTH
) -> float | None:
    """Return the fraction of true neighbours that a search finds, for tuning ``beam``.

    The ground truth is computed by brute force, so this is usually run on a sample of the queries.
    """
    join_keys = ["query_id", "vec_id"]
    retrieved = search(index, queries, beam).select(*join_keys, F.lit(1).alias("found"))
    ground_truth = search(index, queries, beam=_SEGMENT_STRIDE)
    return (
        ground_truth.join(retrieved, join_keys, "left")
        .agg(F.avg(null_to_zero("found")))
        .first()[0]
    )


class _Segment:
    """The in-memory graph of one segment, searched within a single task."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        self._ids = nodes["ids"].to_pylist()
        self._exact = _to_matrix(nodes["vector"])
        self._rough = _scale_to_float32(self._exact)

        # Pad each adjacency list with the next node, so the graph is connected for any input.
        adjacency = nodes["links"].combine_chunks()
        degrees = adjacency.value_lengths().fill_null(0).to_numpy()
        next_nodes = np.roll(np.arange(len(nodes), dtype=np.int32), -1)
        self._links = np.repeat(next_nodes[:, None], degrees.max() + 1, axis=1)
        self._links[np.arange(degrees.max() + 1) < degrees[:, None]] = (
            adjacency.flatten().to_numpy()
        )

    def answers(self, queries: pa.Table, k: int, beam: int) -> Iterator[tuple]:
        """Yield ``(query_id, vec_id, score)`` for the top ``k`` results of each query."""
        for query_id, vector in zip(
            queries["id"].to_pylist(), _to_matrix(queries["vector"])
        ):
            for vec_id, score in self._nearest(vector, query_id, k, max(beam, k + 1)):
                yield query_id, vec_id, score

    def _nearest(
        self, vector: np.ndarray, query_id: int, k: int, beam: int
    ) -> list[tuple]:
        """Rescore the beam search candidates and return the top ``k`` ``(id, score)`` pairs."""
        nodes = self._walk(_scale_to_float32(vector), beam)
        scores = (self._exact[nodes] * vector.astype(np.float64)).cumsum(axis=1)[:, -1]
        best_scores: dict[int, float] = {}
        previous_score = None
        for i in np.argsort(-scores):
            if len(best_scores) >= k and scores[i] != previous_score:
                break
            previous_score = scores[i]
            for vec_id in self._ids[nodes[i]]:
                if vec_id != query_id:
                    best_scores.setdefault(vec_id, float(scores[i]))
        return sorted(best_scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]

    def _walk(self, query: np.ndarray, beam: int) -> np.ndarray:
        """Run beam search until the top ``beam`` nodes have no unvisited neighbours."""
        visited, expanded = np.zeros((2, len(self._ids)), bool)
        nodes = np.arange(min(beam, len(self._ids)))
        scores, visited[nodes] = self._rough[nodes] @ query, True
        while True:
            top_indices = np.argsort(-scores)[:beam]
            nodes = nodes[top_indices]
            scores = scores[top_indices]
            frontier = nodes[~expanded[nodes]][:_STEPS_PER_BATCH]
            if not len(frontier) or len(nodes) == len(visited):
                return nodes
            neighbours = self._links[frontier].ravel()
            new_nodes = np.sort(neighbours[~visited[neighbours]])
            new_nodes = new_nodes[np.diff(new_nodes, prepend=-1) > 0]
            expanded[frontier] = visited[new_nodes] = True
            nodes = np.concatenate([nodes, new_nodes])
            scores = np.concatenate([scores, self._rough[new_nodes] @ query])


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding").toDF(
        "id", "vector"
    )
    all_finite = F.forall("vector", lambda value: is_finite(value))
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return rows.where(F.col("id").isNotNull() & all_finite & is_nonzero).distinct()


def _get_segment_range(segments: Mapping[int, range]) -> Column:
    """Return the ``[start, stop)`` segment range for the vector's dimension, or null if none."""
    bounds = [
        F.when(
            F.size("vector") == dimension,
            F.lit([segment_range.start, segment_range.stop]),
        )
        for dimension, segment_range in segments.items()
    ]
    return F.coalesce(*bounds, F.lit(None).cast("array<long>"))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _scale_to_float32(values: np.ndarray) -> np.ndarray:
    return (values / np.abs(values).max()).astype(np.float32)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest rows in the full table for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.where(F.col("vec_id") % 20 == 0))
