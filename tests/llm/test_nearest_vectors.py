from __future__ import annotations

import numpy as np
import pytest

from sitecast.llm import nearest_vectors as search
from sitecast.llm import shards, vector_index
from sitecast.llm.nearest_vectors import (
    Probing,
    adaptive_scan,
    nearest_vectors,
    tolerated_shares,
)
from sitecast.llm.vector_index import IndexConfig, VectorIndex, build_index
from tests.compare import collect_sorted_rows
from tests.llm.corpora import add_conflicting_columns

RNG = np.random.default_rng(12)
VECTOR_DATASETS = {
    "clustered": 4 * RNG.normal(size=(60, 96))[RNG.integers(0, 60, 4000)]
    + RNG.normal(size=(4000, 96)),
    "unstructured": RNG.normal(size=(3000, 40)),
    "far from the origin": 1e6
    + RNG.normal(size=(1000, 20)) * RNG.lognormal(-4, 2, (1000, 1)),
}


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def brute_force_neighbours(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, float]]:
    distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
    return [
        (vec_id, distances[vec_id])
        for vec_id in np.argsort(distances, kind="stable")[: k + 1]
        if vec_id != query_id
    ][:k]


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_recall_generalizes_to_unaudited_queries_and_distances_are_exact(spark, shape):
    vectors = VECTOR_DATASETS[shape]
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df, IndexConfig(sample_size=800))
    result = nearest_vectors(
        vectors_df.filter("vec_id % 5 = 0"), index, 10, Probing(n_audited=100)
    )
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in result.neighbours.collect()
    }
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 5)
        for vec_id, _ in brute_force_neighbours(vectors, query_id, 10)
    }
    assert index.list_sizes.sum() == len(vectors) and len(actual) == len(expected)
    assert result.recall >= 0.95 and len(expected & actual.keys()) >= 0.93 * len(
        expected
    )
    assert list(actual.values()) == pytest.approx(
        [np.linalg.norm(vectors[a] - vectors[b]) for a, b in actual], rel=1e-14
    )
    assert shape != "clustered" or result.n_probes <= 4


@pytest.mark.parametrize("width", [1, 64, 768, 4096])
def test_sample_and_broadcast_sizes_are_bounded_for_any_dimension(width):
    n_lists, n_sampled = IndexConfig().sizes(10**10, width)
    assert (
        16 * n_lists <= n_sampled
        and max(n_sampled, width) * width <= IndexConfig().max_numbers
    )


def test_indexes_all_vectors_with_low_matrix_size_limit(spark):
    vectors = VECTOR_DATASETS["unstructured"][:600]
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df, IndexConfig(max_numbers=64 * 40))
    assert len(index.list_sizes) <= 4 and index.list_sizes.sum() == len(vectors)
    neighbours_df = nearest_vectors(
        vectors_df.filter("vec_id = 0"), index, 5, Probing(min_recall=1)
    ).neighbours
    assert [row[2] for row in collect_sorted_rows(neighbours_df)] == [
        vec_id for vec_id, _ in brute_force_neighbours(vectors, 0, 5)
    ]
    with pytest.raises(ValueError, match="needs max_numbers of 1600"):
        build_index(vectors_df, IndexConfig(max_numbers=1599))


def test_indexes_duplicate_vectors_once_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "SHARD_NUMBERS", 100 * 5)
    monkeypatch.setattr(shards, "BLOCK_NUMBERS", 30 * 5)
    monkeypatch.setattr(vector_index, "PAGE_VECTORS", 16)
    vectors = np.where(
        np.arange(1500)[:, None] % 3 == 0, 7.0, RNG.normal(size=(1500, 4))
    )
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df, IndexConfig(max_lists=4, block_width=3))
    assert (
        index.pages.groupBy("shard")
        .sum("n_vectors")
        .agg({"sum(n_vectors)": "max"})
        .first()[0]
        < 200
    )
    assert index.list_sizes.sum() == 1001 and collect_sorted_rows(index.copies) == [
        (duplicate_id, 0) for duplicate_id in range(3, 1500, 3)
    ]
    neighbours_df = nearest_vectors(
        vectors_df.filter("vec_id % 10 = 0"), index, 4, Probing(min_recall=1)
    ).neighbours
    assert collect_sorted_rows(neighbours_df) == [
        (query_id, rank, vec_id, distance)
        for query_id in range(0, 1500, 10)
        for rank, (vec_id, distance) in enumerate(
            brute_force_neighbours(vectors, query_id, 4), 1
        )
    ]


def test_probes_more_lists_when_recall_is_below_target(spark, monkeypatch):
    monkeypatch.setattr(search, "_probes_needed", lambda *args: 8)
    vectors_df = table(spark, list(enumerate(VECTOR_DATASETS["unstructured"].tolist())))
    result = nearest_vectors(
        vectors_df.filter("vec_id < 100"), build_index(vectors_df), 3
    )
    assert result.n_probes > 8 and result.recall >= 0.95


def test_reuses_saved_index_and_falls_back_to_exact_search(
    spark, tmp_path, monkeypatch
):
    vectors = VECTOR_DATASETS["unstructured"][:15]
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    index_dir = str(tmp_path / "index")
    build_index(vectors_df, IndexConfig(block_width=7), folder=index_dir)
    with pytest.raises(FileExistsError):
        build_index(vectors_df, folder=index_dir)
    monkeypatch.setattr(search, "_recall", lambda *args: 0.0)
    neighbours_df = nearest_vectors(
        vectors_df, VectorIndex.read(spark, index_dir), 6, Probing(confidence=0.01)
    ).neighbours
    assert collect_sorted_rows(neighbours_df, "query_id", "vec_id") == sorted(
        (query_id, vec_id)
        for query_id in range(len(vectors))
        for vec_id, _ in brute_force_neighbours(vectors, query_id, 6)
    )


def test_adaptive_scan_prunes_most_pairs_after_first_block_with_high_recall():
    rotation = np.linalg.qr(RNG.normal(size=(96, 96)))[0]
    vectors = VECTOR_DATASETS["clustered"] @ rotation
    distances = np.linalg.norm(vectors[:100, None] - vectors, axis=2)
    radii = np.sort(distances)[:, 10]
    thresholds = np.square(
        1e-6 + radii[:, None] * tolerated_shares([16] * 6, Probing().confidence)
    )
    (query_ids, vec_ids, squared_distances), n_compared = adaptive_scan(
        np.hsplit(vectors[:100], 6), np.hsplit(vectors, 6), thresholds
    )
    assert n_compared < 1.2 * distances.size
    assert (distances[query_ids, vec_ids] <= radii[query_ids]).sum() > 0.99 * (
        distances <= radii[:, None]
    ).sum()
    assert np.sqrt(squared_distances.clip(0)) == pytest.approx(
        distances[query_ids, vec_ids], abs=1e-5
    )


@pytest.mark.parametrize("dense_share", [0, 0.3, 1])
def test_dense_and_sparse_scans_return_same_pairs(monkeypatch, dense_share):
    monkeypatch.setattr(search, "_DENSE_SHARE", dense_share)
    queries, vectors = np.split(VECTOR_DATASETS["unstructured"][:500], [30])
    thresholds = np.outer(np.linspace(0, 1.2, len(queries)), [25, 42, 58, 70])
    partial_sums = np.square(queries[:, None] - vectors).cumsum(axis=2)[:, :, 9::10]
    candidate_mask = (partial_sums <= thresholds[:, None]).all(axis=2)
    pairs, _ = adaptive_scan(np.hsplit(queries, 4), np.hsplit(vectors, 4), thresholds)
    assert np.array_equal(
        pairs[:2], np.nonzero(candidate_mask)
    ) and pairs.squares == pytest.approx(partial_sums[candidate_mask, -1])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [3.0]),
        (2, [9.0, 9.0]),
        (3, [0.0, 4.0]),
        (-4, [3.0, 2.0**100]),
    ]
    rows += [
        (None, [3.0]),
        (5, None),
        (6, [3.0, None]),
        (7, []),
        (8, [0.0, -0.0]),
        (9, [3.0, np.nan]),
        (10, [np.inf]),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, rows), "score", "id", "rank", "radius", "shard"
    )
    index = build_index(vectors_df)
    neighbours_df = nearest_vectors(
        vectors_df.filter("vec_id = 1 OR vec_id > 4"), index, 9
    ).neighbours
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 2, 0),
        (1, 2, 3, 5),
        (1, 3, -4, 2.0**100),
    ]
    higher_dim_neighbours_df = nearest_vectors(
        table(spark, [(1, [3.0, 0.0, 12.0])]), index, 3, skip_own_id=False
    ).neighbours
    assert collect_sorted_rows(higher_dim_neighbours_df) == [
        (1, 1, 1, 12),
        (1, 2, 2, 12),
        (1, 3, 3, 13),
    ]
    assert nearest_vectors(vectors_df.limit(0), index, 3).neighbours.isEmpty()
    assert nearest_vectors(
        vectors_df, build_index(vectors_df.limit(0)), 3
    ).neighbours.isEmpty()
