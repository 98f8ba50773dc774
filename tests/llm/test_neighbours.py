"""Test approximate nearest neighbour search against brute-force search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketmile.llm.neighbour_graph import run_nn_descent
from marketmile.llm.neighbours import (
    build_index,
    measure_recall,
    nearest_embeddings,
    search,
)
from tests.llm.samples import with_clashing_columns
from tests.support import assert_rows_equal


def table(rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))
    return pa.table(columns, ["vec_id", "embedding"])


def brute_force_neighbours(vectors, query_ids, k=20):
    vectors_f64 = vectors.astype(np.float64)
    for query_id in query_ids:
        scores = (vectors_f64 * vectors_f64[query_id]).sum(axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, int(n), scores[n]) for rank, n in enumerate(nearest, 1)
        )


def recall(actual_pairs, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(expected_pairs & set(actual_pairs)) / len(expected_pairs)


def test_recall_across_segments_with_clusters_and_varying_norms(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 24))[rng.integers(30, size=6000)]
    vectors = (rng.normal(centres, 0.7) * rng.uniform(0.5, 2, (6000, 1))).astype(
        np.float32
    )
    embeddings = with_clashing_columns(
        spark.createDataFrame(table(list(enumerate(vectors))))
    )
    index = build_index(embeddings, degree=16, segment_nodes=4000)
    queries = embeddings.where("vec_id % 20 = 0")
    results = search(index, queries, beam=60).collect()

    assert len(index.segments[24]) == 2 and len(results) == 300 * 20
    pairs = [(row.query_id, row.vec_id) for row in results]
    recall_at_k = recall(pairs, brute_force_neighbours(vectors, range(0, 6000, 20)))
    assert recall_at_k >= 0.95 and measure_recall(
        index, queries, beam=60
    ) == pytest.approx(recall_at_k)
    dot_products = [
        vectors[a].astype(float) @ vectors[b].astype(float) for a, b in pairs
    ]
    assert [row.score for row in results] == pytest.approx(dot_products, 1e-12)


def test_nn_descent_converges_from_poor_initial_graph(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 8)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nodes = spark.createDataFrame(table(list(enumerate(vectors)))).toDF(
        "node", "vector"
    )
    graph = run_nn_descent(
        nodes.withColumn("segment", F.lit(0)), degree=12, leaf_nodes=3
    )
    edges = [(row.node, row.neighbour) for row in graph.collect()]
    assert recall(edges, brute_force_neighbours(vectors, range(0, 1500, 10), 10)) >= 0.9


def test_handles_invalid_vectors_duplicates_and_ties(spark, tmp_path):
    vectors = np.random.default_rng(2).integers(1, 4, size=(130, 3)).astype(np.float32)
    vectors[:70:2] = 5
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0, -0.0, 0], [9, None, 9], [9, nan, 9], [inf, 9, 9]]
    rows = [
        *enumerate(vectors.tolist()),
        *zip(range(200, 320, 20), invalid_vectors),
        (None, [9, 9, 9]),
    ]
    rows += [
        rows[0],
        rows[1],
        (400, [1, 2]),
        (401, [-3, 1]),
        (401, [-3, 0]),
        (420, [7]),
    ]
    pq.write_table(table(rows), tmp_path / "embeddings.parquet")
    expected = [
        *brute_force_neighbours(vectors, range(0, 130, 20)),
        (400, 1, 401, -1.0),
    ]
    assert_rows_equal(nearest_embeddings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_fewer_than_two_vectors_returns_no_neighbours(spark, tmp_path, rows):
    pq.write_table(table(rows), tmp_path / "embeddings.parquet")
    assert nearest_embeddings(spark, str(tmp_path)).collect() == []
