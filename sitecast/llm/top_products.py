"""Exact maximum inner product search using norm-bucketed retrieval (LEMP; Teflioudi et al., 2015).

Candidates are sorted by norm and partitioned into shards. Every query searches the highest-norm shard first, then only
the shards whose norms are large enough to beat its k-th best score. Each task splits its shard into buckets, and that
score gives the query a local threshold per bucket: the cosine the bucket's highest-norm vector would need to reach it.
Above 1, the bucket is skipped. Near 1, few directions qualify, and sorted coordinate lists are used to find them.
Otherwise, candidates are pruned by norm only. All remaining products are computed exactly, in integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from sitecast.llm.arrays import enumerate_rows
from sitecast.llm.frames import store
from sitecast.llm.products import (
    NEGATIVE_OVERFLOW,
    IntegerVectors,
    inner_product_matrix,
    checked_score,
    paired_inner_products,
    store_integer_vectors,
)
from sitecast.llm.shards import SAFETY, TopKScores, LengthShards, top_k_per_key, meet
from sitecast.llm.vectors import select_valid_vectors

_QUERIES_AT_ONCE = 1024
# Coordinate pruning is tried at or above this local threshold, and used if it leaves at most this fraction of a bucket.
_COORDINATE_COSINE = 0.8
_COORDINATE_SHARE = 0.125
_FOCUS_COORDINATES = 4


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top `k` inner products per integer query vector as `query_id`, `rank`, the candidate id and `score`.

    Ties are broken by smaller id, and a query with fewer than `k` candidates returns them all. Rows with a null id, a
    null vector, or a null or non-finite component are ignored. Large vectors are included, and overflow is an error
    only if a returned score does not fit in 64 bits. Rows are deduplicated by id, keeping the smallest vector.
    Shorter vectors are zero-padded. All other columns are dropped.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_vectors = store_integer_vectors(
        select_valid_vectors(queries, id_col, vector_col)
    )
    candidate_vectors = store_integer_vectors(
        select_valid_vectors(candidates, id_col, vector_col)
    )
    width = max(query_vectors.width, candidate_vectors.width)
    shards = LengthShards(candidate_vectors.rows, candidate_vectors.count, width)

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, width, k, skip_own_id)

    top_k = None
    for sweep in shards.sweeps():
        bounded = query_vectors.rows.withColumn("bar", lit(NEGATIVE_OVERFLOW))
        if top_k is not None:
            kth_scores = top_k.filter(col("rank") == k).selectExpr(
                "query_id AS id", "score"
            )
            bounded = (
                bounded.join(kth_scores, "id", "left")
                .withColumn("bar", coalesce("score", "bar"))
                .drop("score")
            )
        probes = shards.visits(bounded, col("bar"), sweep)
        matches = meet(
            probes,
            shards.members,
            width,
            search,
            "query_id bigint, id bigint, score bigint",
        )
        matches = matches if top_k is None else matches.union(top_k.drop("rank"))
        top_k = store(top_k_per_key(matches, k, ["query_id"], desc("score"), "id"))
    return top_k.select(
        "query_id",
        "rank",
        col("id").alias(id_col),
        checked_score("score").alias("score"),
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, width: int, k: int, skip_own_id: bool
) -> pa.Table:
    queries = IntegerVectors.of(query_block, width)
    top_k = TopKScores(query_block["bar"].to_numpy(), k)
    for bucket in IntegerVectors.of(shard, width).buckets():
        thresholds = queries.local_thresholds(top_k.bars(), bucket)
        active = np.flatnonzero(thresholds <= 1)
        for start in range(0, len(active), _QUERIES_AT_ONCE):
            batch = active[start : start + _QUERIES_AT_ONCE]
            for query_idx, ids, scores in _search_bucket(
                queries.take(batch), thresholds[batch], bucket, k + skip_own_id
            ):
                allowed = (ids != queries.ids[batch[query_idx]]) | (not skip_own_id)
                top_k.offer(batch[query_idx[allowed]], ids[allowed], scores[allowed])
    query_idx, ids, scores = top_k.found()
    return pa.table({"query_id": queries.ids[query_idx], "id": ids, "score": scores})


def _search_bucket(
    queries: IntegerVectors, thresholds: np.ndarray, bucket: IntegerVectors, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (query index, id, exact score) arrays covering each query's top k in a bucket that meet its threshold."""
    prune_by_norm = np.ones(len(queries.ids), bool)
    if len(selective := np.flatnonzero(thresholds >= _COORDINATE_COSINE)):
        prunable, query_idx, cand_idx = _prune_by_coordinates(
            queries.take(selective), thresholds[selective], bucket
        )
        prune_by_norm[selective[prunable]] = False
        yield selective[query_idx], bucket.ids[cand_idx], paired_inner_products(
            queries, bucket, selective[query_idx], cand_idx
        )
    if prune_by_norm.any():
        meets_min_norm = (
            bucket.lengths >= thresholds[prune_by_norm].min() * bucket.lengths.max()
        )
        query_idx, ids, scores = _brute_force_top_k(
            queries.take(prune_by_norm), bucket.take(meets_min_norm), k
        )
        yield np.flatnonzero(prune_by_norm)[query_idx], ids, scores


def _prune_by_coordinates(
    queries: IntegerVectors, thresholds: np.ndarray, bucket: IntegerVectors
) -> tuple[np.ndarray, ...]:
    """Return a mask of the queries that benefit from coordinate pruning, and their remaining (query, candidate) pairs.

    If a unit vector is within some angle of the query, their angles to any axis differ by at most that much, which
    bounds each of its coordinates to an interval. The query's largest coordinates give the most selective intervals.
    """
    query_dirs = queries.directions()
    cand_dirs = bucket.directions()
    focus = np.argsort(-np.abs(query_dirs), axis=1)[:, :_FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(query_dirs, focus, 1).clip(-1, 1))
    radius = np.arccos(thresholds)[:, None]
    low = np.cos(np.minimum(angles + radius, np.pi)) - SAFETY
    high = np.cos(np.maximum(angles - radius, 0)) + SAFETY

    # Shift each coordinate's sorted list into a disjoint range so that together they form one sorted array.
    order = np.argsort(cand_dirs.T, axis=1)
    sorted_coords = (
        np.take_along_axis(cand_dirs.T, order, 1) + 4 * np.arange(len(order))[:, None]
    ).ravel()
    starts = np.searchsorted(sorted_coords, low + 4 * focus)
    sizes = np.searchsorted(sorted_coords, high + 4 * focus, "right") - starts
    prunable = sizes.min(axis=1) <= _COORDINATE_SHARE * len(cand_dirs)

    query_idx, positions = enumerate_rows(sizes.min(axis=1) * prunable)
    cand_idx = order.ravel()[
        starts[query_idx, sizes.argmin(axis=1)[query_idx]] + positions
    ]
    values = cand_dirs[cand_idx[:, None], focus[query_idx]]
    in_bounds = ((low[query_idx] <= values) & (values <= high[query_idx])).all(axis=1)
    return prunable, query_idx[in_bounds], cand_idx[in_bounds]


def _brute_force_top_k(
    queries: IntegerVectors, candidates: IntegerVectors, k: int
) -> tuple[np.ndarray, ...]:
    """Score every candidate and return each query's top k. Candidates must be sorted by id."""
    products = inner_product_matrix(queries, candidates)
    rows, results = np.arange(len(products)), []
    for _ in range(min(k, len(candidates.ids))):
        best_idx = products.argmax(axis=1)
        results.append((rows, candidates.ids[best_idx], products[rows, best_idx]))
        products[rows, best_idx] = NEGATIVE_OVERFLOW - 1
    return tuple(np.concatenate(column) for column in zip(*results))
