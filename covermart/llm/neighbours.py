"""Approximate nearest neighbour search by inner product, over learned partitions.

A router fitted on a bounded sample assigns each vector to one partition and routes each query to its
most probable partitions, where the candidates are ranked exactly. The number of partitions to probe is
calibrated against brute-force search, so recall holds regardless of how well the data clusters.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from covermart.llm.arrays import list_array, offsets
from covermart.llm.router import Router, fit_router
from covermart.llm.shipping import ship_package
from covermart.llm.vectors import as_matrix, select_valid_vectors
from covermart.operators.reshape import empty_dataframe
from covermart.sources.scratch import store

log = logging.getLogger(__name__)

# Sampled vectors per partition, so a larger sample gives a finer-grained index.
SAMPLE_ROWS_PER_PARTITION = 64
# Approximate maximum size of both the vector shard and the query block that a task processes.
TILE_ROWS = 8_192

_QUERY_BATCH_SIZE = 128
_CANDIDATE_SCHEMA = "query_id bigint, id bigint, score double, partition int"
_RESULT_COLUMNS = {
    "query_id": "bigint",
    "rank": "int",
    "id": "bigint",
    "score": "double",
}


@dataclass(frozen=True)
class PartitionIndex:
    """The indexed vectors (``id``, ``vector``, ``partition``) and the size of each partition."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray

    def recall_by_probes(
        self, queries: DataFrame, k: int, sample_size: int
    ) -> np.ndarray:
        """Measure recall@k for 1, 2, ... probes, using up to ``sample_size`` queries against all rows."""
        sample = _sample(self._comparable(queries), sample_size).sort_by("id")
        if not len(sample):
            return np.ones(len(self.sizes))

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _exact_knn(sample, pa.table(batch), k).to_batches()

        exact = _top_k_per_query(
            self.rows.mapInArrow(brute_force_search, _CANDIDATE_SCHEMA), k
        ).toArrow()
        partition_ranks = np.argsort(
            self.router.ranking(as_matrix(sample["vector"])), axis=1
        )
        probe_ranks = partition_ranks[
            np.searchsorted(sample["id"], exact["query_id"]),
            exact["partition"].to_numpy(),
        ]
        missed = len(probe_ranks) - np.cumsum(
            np.bincount(probe_ranks, minlength=len(self.sizes))
        )
        return 1 - missed / max(len(probe_ranks), 1)

    def search(
        self, queries: DataFrame, k: int, probes: int, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Return each query's top ``k`` in its probed partitions: ``query_id``, ``rank``, ``id``, ``score``.

        A query probes additional partitions while it has fewer than ``k`` candidates. Large partitions are
        split into shards and their queries into blocks, and each (block, shard) pair runs in its own task.
        """
        router, sizes = self.router, self.sizes

        @arrow_udf("array<int>")
        def route_queries(vectors: pa.Array) -> pa.Array:
            ranking = router.ranking(as_matrix(vectors)).astype(np.int32)
            prior_candidates = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            is_probed = ((np.arange(len(sizes)) < probes) | (prior_candidates <= k)) & (
                sizes[ranking] > 0
            )
            return list_array(offsets(is_probed.sum(axis=1)), ranking[is_probed])

        routed = store(
            self._comparable(queries).withColumn("partition", route_queries("vector")),
            "routes",
        )
        query_probes = routed.withColumn("partition", explode("partition"))
        num_blocks = -(-_partition_sizes(query_probes, len(sizes)) // tile_rows)
        num_shards = -(-sizes // tile_rows)

        def group_by_tile(
            df: DataFrame,
            salt_key: str,
            salts: np.ndarray,
            replica_key: str,
            replicas: np.ndarray,
        ):
            num_salts, num_replicas = (
                lit(counts.tolist())[col("partition")] for counts in (salts, replicas)
            )
            df = df.filter(num_replicas > 0).withColumn(
                salt_key, pmod(xxhash64("id"), num_salts).cast("int")
            )
            df = df.withColumn(replica_key, explode(sequence(lit(0), num_replicas - 1)))
            return df.groupBy("partition", "block", "shard")

        def rerank(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _exact_knn(block, shard, k)

        tiles = group_by_tile(
            query_probes, "block", num_blocks, "shard", num_shards
        ).cogroup(group_by_tile(self.rows, "shard", num_shards, "block", num_blocks))
        return _top_k_per_query(
            tiles.applyInArrow(rerank, _CANDIDATE_SCHEMA), k
        ).select(*_RESULT_COLUMNS)

    def _comparable(self, queries: DataFrame) -> DataFrame:
        return queries.filter(F.size("vector") == len(self.router.weights))


def build_index(vectors: DataFrame, sample_size: int) -> PartitionIndex | None:
    """Index the ``vectors`` (``id``, ``vector``) with the most common dimension, or return ``None`` if empty.

    The router is fitted on at most ``sample_size`` vectors; only those are collected to the driver.
    """
    ship_package(vectors.sparkSession)
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return None
    vectors = vectors.filter(F.size("vector") == most_common["length"])
    sample = np.unique(as_matrix(_sample(vectors, sample_size)["vector"]), axis=0)
    num_partitions = math.ceil(len(sample) / SAMPLE_ROWS_PER_PARTITION)
    router = fit_router(sample, num_partitions)

    @arrow_udf("int")
    def assign_partition(batch: pa.Array) -> pa.Array:
        return pa.array(router.logits(as_matrix(batch)).argmax(axis=1), pa.int32())

    indexed = store(
        vectors.withColumn("partition", assign_partition("vector")), "index"
    )
    return PartitionIndex(router, indexed, _partition_sizes(indexed, num_partitions))


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    sample_size: int = 8_192,
    calibration_queries: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's approximate top ``k`` in ``corpus``: ``query_id``, ``rank``, id, ``score``.

    ``score`` is the inner product of the original vectors in double precision. Ties go to the smaller id,
    self-matches are excluded, and a query with fewer than ``k`` candidates returns them all. The number
    of probes is calibrated on up to ``calibration_queries`` queries to reach the target ``recall``.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, contain a null or
    non-finite element, or differ from the most common dimension. Rows are deduplicated by id. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    index = build_index(
        select_valid_vectors(corpus, id_column, vector_column), sample_size
    )
    if index is None:
        return empty_dataframe(corpus.sparkSession, _RESULT_COLUMNS).withColumnRenamed(
            "id", id_column
        )
    queries = select_valid_vectors(queries, id_column, vector_column)
    recalls = index.recall_by_probes(queries, k, calibration_queries)
    probes = int(np.argmax(recalls >= min(recall, 1))) + 1
    log.info(
        "probing %d of %d partitions, for a recall of %.3f",
        probes,
        len(recalls),
        recalls[probes - 1],
    )
    return index.search(queries, k, probes).withColumnRenamed("id", id_column)


def _sample(vectors: DataFrame, size: int) -> pa.Table:
    return vectors.orderBy(xxhash64("id"), "id").limit(size).toArrow()


def _partition_sizes(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` candidates per query. Spark also applies the limit per task, before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _exact_knn(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's exact ``k`` nearest neighbours among ``candidates``."""
    query_ids = queries["id"].to_numpy()
    ids = candidates["id"].to_numpy()
    results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    if len(queries) and len(candidates):
        query_vectors = as_matrix(queries["vector"])
        vectors = np.asfortranarray(as_matrix(candidates["vector"]))
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_idx, row_idx, scores = _top_pairs(
                query_vectors[batch], query_ids[batch], vectors, ids, k
            )
            results.append((query_idx + start, row_idx, scores))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results))
    return pa.table(
        [
            query_ids[query_idx],
            ids[row_idx],
            scores,
            candidates["partition"].take(row_idx),
        ],
        names=["query_id", "id", "score", "partition"],
    )


def _top_pairs(
    query_vectors: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, row indices and scores of each query's top ``k`` matches.

    Rounding in a matrix product depends on position, so it is only used to shortlist candidates. These
    are rescored with a fixed summation order to make the ranking deterministic.
    """
    not_self = query_ids[:, None] != ids
    approx_scores = np.where(not_self, query_vectors @ vectors.T, -np.inf)
    kth = max(len(ids) - k, 0)
    tolerance = (
        4
        * vectors.shape[1]
        * np.finfo(float).eps
        * (np.abs(query_vectors) @ np.abs(vectors).max(axis=0))
    )
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, row_idx = np.nonzero(not_self & (approx_scores >= threshold[:, None]))

    scores = np.zeros(len(query_idx))
    for left, right in zip(query_vectors.T, vectors.T):
        scores += left.take(query_idx) * right.take(row_idx)
    order = np.lexsort((ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], row_idx[top_k], scores[top_k]
