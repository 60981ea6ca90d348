from __future__ import annotations

import numpy as np
import pytest

from sitecast.llm import shards
from sitecast.llm import top_products as search
from sitecast.llm.products import IntegerVectors, quantize
from sitecast.llm.top_products import top_k_inner_products
from tests.compare import collect_sorted_rows
from tests.llm.corpora import add_conflicting_columns

RNG = np.random.default_rng(3)
VECTOR_DATASETS = {
    "varied lengths": RNG.normal(size=(1500, 12)) * RNG.lognormal(3, 1.5, (1500, 1)),
    "few dimensions": 1000
    * np.stack(
        [f(RNG.uniform(0, 7, 1)[0] + np.arange(4000)) for f in (np.cos, np.sin)], 1
    ),
    "ties and zeros": RNG.integers(-1, 2, (1500, 3)),
    "beyond double precision": 10**9 + RNG.integers(0, 3, (300, 4)),
}


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>")


@pytest.mark.parametrize("numbers_per_part", [700, 10**6])
@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_search_matches_brute_force(spark, monkeypatch, shape, numbers_per_part):
    monkeypatch.setattr(shards, "BLOCK_NUMBERS", numbers_per_part)
    monkeypatch.setattr(shards, "SHARD_NUMBERS", 4 * numbers_per_part)
    vectors = VECTOR_DATASETS[shape].astype(np.int64)
    expected = []
    for query_id in range(0, len(vectors), 9):
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:5]
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    df = table(spark, list(enumerate(vectors.tolist())))
    assert (
        collect_sorted_rows(top_k_inner_products(df.filter("vec_id % 9 = 0"), df, 4))
        == expected
    )


def test_coordinate_pruning_drops_most_candidates_without_false_negatives():
    vectors = IntegerVectors(
        np.arange(1000),
        np.arange(1000),
        (1000 * RNG.normal(size=(1000, 6))).astype(np.int64),
    )
    uses_pruning, query_indices, candidate_indices = search._prune_by_coordinates(
        vectors, np.full(1000, 0.98), vectors
    )
    expected_matches = (
        vectors.directions() @ vectors.directions().T >= 0.98
    ) & uses_pruning[:, None]
    assert (
        uses_pruning.mean() > 0.5
        and len(query_indices) < 20 * uses_pruning.sum()
        and expected_matches[query_indices, candidate_indices].sum()
        == expected_matches.sum()
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [-3]), (2, [9, 9]), (3, []), (4, [-1, -1, 5])]
    rows += [(None, [1, 1]), (5, None), (6, [1, None])]
    vectors = add_conflicting_columns(table(spark, rows), "score", "id", "rank")
    first_query_matches = top_k_inner_products(vectors.filter("vec_id = 1"), vectors, 9)
    assert collect_sorted_rows(first_query_matches) == [
        (1, 1, 3, 0),
        (1, 2, 2, -3),
        (1, 3, 4, -3),
    ]
    with_self_matches = top_k_inner_products(vectors, vectors, 1, skip_own_id=False)
    assert collect_sorted_rows(with_self_matches) == [
        (1, 1, 1, 5),
        (2, 1, 2, 9),
        (3, 1, 1, 0),
        (4, 1, 4, 27),
    ]
    assert top_k_inner_products(vectors, vectors.limit(0), 3).count() == 0


def test_queries_skip_most_shards_when_norms_vary(spark, monkeypatch):
    probe_counts = []

    def meet_spy(probes, *args):
        probe_counts.append(probes.count())
        return shards.meet(probes, *args)

    monkeypatch.setattr(shards, "SHARD_NUMBERS", 30 * 13)
    monkeypatch.setattr(search, "meet", meet_spy)
    df = table(
        spark,
        list(enumerate(VECTOR_DATASETS["varied lengths"].astype(np.int64).tolist())),
    )
    assert top_k_inner_products(df, df, 5).count() == 1500 * 5
    assert sum(probe_counts) < 0.1 * 1500 * 50


def test_supports_large_values_unless_a_returned_score_overflows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2e7, 0.0]),
        (2, [0.5, 0.0]),
        (3, [0.0, 1e30]),
        (4, [2.0**70, -(2.0**70)]),
    ]
    rows += [(5, [-(2.0**70), -(2.0**70)])]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    vectors = vectors.withColumn("embedding", quantize("embedding", 256))
    first_query_matches = top_k_inner_products(
        vectors.filter("vec_id = 0"), vectors.filter("vec_id != 4"), 3
    )
    assert collect_sorted_rows(first_query_matches) == [
        (0, 1, 1, 256 * 256 * 20_000_000),
        (0, 2, 2, 256 * 128),
        (0, 3, 3, 0),
    ]
    assert collect_sorted_rows(
        top_k_inner_products(vectors.filter("vec_id = 5"), vectors, 1)
    ) == [(5, 1, 4, 0)]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        top_k_inner_products(vectors.filter("vec_id = 0"), vectors, 1).collect()


def test_floats_must_be_quantized(spark):
    float_vectors = spark.createDataFrame(
        [(1, [-0.001, 0.5, 2.0**100])], "vec_id int, embedding array<float>"
    )
    assert float_vectors.select(quantize("embedding", 256)).first()[0] == [
        -1,
        128,
        2**108,
    ]
    with pytest.raises(TypeError, match="integers"):
        top_k_inner_products(float_vectors, float_vectors, 1)
