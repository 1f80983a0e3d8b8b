"""Test approximate nearest neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from covermart.llm.neighbours import build_index, nearest_neighbours
from covermart.llm.queries import neighbour_search
from covermart.llm.router import balanced_partition, neighbour_graph
from covermart.llm.vectors import l2_normalize, select_valid_vectors
from tests.llm.support import make_embeddings_df
from tests.support import row_multiset


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(40, 24))[rng.integers(40, size=2_000)]
        + rng.normal(size=(2_000, 24)) * 0.4
    )
    return (
        (points * rng.uniform(0.8, 1.2, size=(2_000, 1)))
        .astype(np.float32)
        .astype(np.float64)
    )


def compute_recall(rows, matrix, k):
    """Return recall@k, asserting that the scores are exact inner products in descending order."""
    neighbours_by_query = defaultdict(list)
    for query_id, _, neighbour_id, score in sorted(rows):
        assert score == pytest.approx(
            matrix[query_id] @ matrix[neighbour_id], rel=1e-12
        )
        neighbours_by_query[query_id].append((-score, neighbour_id))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert len(set(neighbours)) == k and neighbours == sorted(neighbours)
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-(matrix @ matrix[query_id]))
            if vec_id != query_id
        ][:k]
        hits += len(
            {neighbour_id for _, neighbour_id in neighbours}.intersection(exact_top_k)
        )
    return hits / (k * len(neighbours_by_query))


def test_graph_partitions_are_balanced_with_small_edge_cut(clustered):
    points = l2_normalize(clustered)
    graph = neighbour_graph(points)
    labels = balanced_partition(points, graph, 10)
    assert 180 <= np.bincount(labels).min() and np.bincount(labels).max() <= 221
    assert (labels[graph] == labels[:, None]).mean() > 0.85


def test_few_probes_give_high_recall_on_clustered_data_regardless_of_tiling(
    spark, clustered
):
    vectors_df = select_valid_vectors(
        make_embeddings_df(spark, list(enumerate(clustered.tolist()))),
        "vec_id",
        "embedding",
    )
    index = build_index(vectors_df, sample_size=1_024)
    queries_df = vectors_df.filter("id % 20 = 0")
    assert index.sizes.sum() == 2_000 and len(index.sizes) == 16
    neighbours = row_multiset(index.search(queries_df, k=10, probes=4))
    measured_recall = index.recall_by_probes(queries_df, k=10, sample_size=100)[3]
    assert (
        compute_recall(neighbours, clustered, 10) == pytest.approx(measured_recall)
        and measured_recall > 0.9
    )
    assert (
        row_multiset(index.search(queries_df, k=10, probes=4, tile_rows=20))
        == neighbours
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (2, [-1.0, 0.0]),
    ]
    rows += [(4, None), (5, [0.0, 0.0]), (6, [9.0, None]), (7, [float("inf"), 0.0])]
    rows += [(8, [9.0]), (None, [9.0, 9.0])]
    embeddings_df = make_embeddings_df(spark, rows)
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 2, -1.0),
    ]
    assert nearest_neighbours(embeddings_df, make_embeddings_df(spark, [])).isEmpty()
    assert (
        nearest_neighbours(make_embeddings_df(spark, []), embeddings_df).dtypes
        == neighbours_df.dtypes
    )


def test_identical_vectors_are_ranked_by_id(spark):
    embeddings_df = make_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)]
    )
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 1"), k=3
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 2, 3]


def test_neighbour_search_query_meets_recall_target(spark, medium):
    rows = (
        spark.read.parquet(f"{medium}/embeddings.parquet").orderBy("vec_id").collect()
    )
    neighbours = neighbour_search(spark, medium).collect()
    assert {row.query_id for row in neighbours} == set(range(0, len(rows), 20))
    assert (
        compute_recall(neighbours, np.array([row.embedding for row in rows]), 20) >= 0.9
    )
