"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from covermart.llm.collisions import calibrate
from covermart.llm.crowds import find_skewed_cells, find_cliques, assign_tiles
from covermart.llm.embedding_dedup import embedding_groups
from covermart.llm.queries import embedding_dedup
from covermart.llm.shipping import ship_package
from covermart.llm.vectors import l2_normalize
from covermart.sources.scratch import ScratchSpace
from tests.llm.support import reference_connected_components, make_embeddings_df
from tests.support import row_multiset


def brute_force_dedup(matrix):
    normalized = l2_normalize(matrix.astype(np.float64))
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return Counter(
        (i, int(adjacency[i].sum()), components[i], components[i] == i)
        for i in range(len(normalized))
    )


@pytest.mark.parametrize("block_rows", [1_000, 60])
def test_groups_match_brute_force_with_and_without_tiling(spark, block_rows):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(300, 32))
    cluster = base_vectors[0] + rng.normal(size=(150, 32)) * 0.1
    near_duplicates = (base_vectors[1:41] + rng.normal(size=(40, 32)) * 0.3) * 7
    angles = np.arange(12)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    matrix = rng.permutation(
        np.vstack([base_vectors, cluster, cluster[:20], near_duplicates, chain])
    ).astype(np.float32)
    groups_df = embedding_groups(
        make_embeddings_df(spark, list(enumerate(matrix.tolist()))),
        block_rows=block_rows,
    )
    assert row_multiset(groups_df) == brute_force_dedup(matrix)


def test_dense_cluster_keeps_edges_to_partially_connected_neighbours(spark):
    rng = np.random.default_rng(3)
    angles = np.concatenate([rng.normal(size=400) * 0.05, np.linspace(0.15, 0.7, 40)])[
        :, None
    ]
    matrix = (np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]).astype(
        np.float32
    )
    matrix = rng.permutation(np.vstack([matrix, matrix[:30]]))
    embeddings_df = make_embeddings_df(spark, list(enumerate(matrix.tolist())))
    assert row_multiset(
        embedding_groups(embeddings_df, recall=0.999_999, block_rows=100)
    ) == brute_force_dedup(matrix)


def test_tile_assignments_scale_linearly_with_clique_size(spark):
    vectors_df = spark.range(2_010).selectExpr(
        "id AS node",
        "1L AS copies",
        "IF(id < 2000, array(1D, id / 20000), array(0D, 1D)) AS vector",
        "binary('') AS sketch",
        "2 AS dimension",
        "array(0L) AS cells",
    )
    ship_package(spark)
    with ScratchSpace(spark) as scratch:
        skewed_cells = find_skewed_cells(vectors_df, block_rows=20)
        cliques_df = find_cliques(vectors_df, skewed_cells, 0.9, scratch)
        assert row_multiset(cliques_df.select("clique", "links")) == {(0, 1_999): 2_000}
        # The other 10 rows form one block, which is paired with itself and each of the clique's 100 blocks.
        assert (
            assign_tiles(vectors_df, skewed_cells, cliques_df, block_rows=20).count()
            == 2_000 + 10 * 101
        )


def test_calibration_meets_recall_at_threshold_with_few_false_positives():
    rng, num_pairs = np.random.default_rng(2), 2_000
    left = l2_normalize(rng.normal(size=(num_pairs, 64)))
    noise = rng.normal(size=(num_pairs, 64))
    orthogonal = l2_normalize(noise - (noise * left).sum(axis=1, keepdims=True) * left)
    right = 0.9 * left + np.sqrt(1 - 0.9**2) * orthogonal
    plan = calibrate(threshold=0.9, recall=0.99, vectors=1_000_000)
    sketches = plan.sketches(np.vstack([left, right]))
    is_candidate = (
        plan.collisions(
            sketches, np.arange(num_pairs), np.arange(num_pairs) + num_pairs
        )
        >= plan.min_collisions
    )
    shares_cell = (
        plan.cells(sketches[:num_pairs]) == plan.cells(sketches[num_pairs:])
    ).any(axis=1)
    assert (
        is_candidate.diagonal() & shares_cell
    ).mean() > 0.985 and is_candidate.mean() < 0.01


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 1.0]),
        (21, [2.0, 2.0]),
        (21, [2.0, 2.0]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22]]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (21, 1, 20, False),
        (None, 0, None, False),
    ]
    assert row_multiset(embedding_groups(make_embeddings_df(spark, rows))) == Counter(
        expected
    )
    assert embedding_groups(make_embeddings_df(spark, [])).isEmpty()


def test_embedding_dedup_query_matches_brute_force(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").orderBy("vec_id").collect()
    assert row_multiset(embedding_dedup(spark, small)) == brute_force_dedup(
        np.array([row.embedding for row in rows])
    )
