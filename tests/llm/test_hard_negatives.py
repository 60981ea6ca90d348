from __future__ import annotations

import numpy as np
import pytest

from sitecast.llm import hard_negatives, queries, shards
from sitecast.llm.hard_negatives import (
    CoordinateLists,
    FocusCoordinates,
    MiningConfig,
    mine_hard_negatives,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import add_conflicting_columns

RNG = np.random.default_rng(11)
VECTOR_DATASETS = {
    "varied lengths": RNG.normal(size=(1200, 12)) * RNG.lognormal(3, 1.5, (1200, 1)),
    "few dimensions": 1000
    * np.stack([f(np.arange(3000)) for f in (np.cos, np.sin)], 1),
    "ties and zeros": RNG.integers(-2, 3, (1200, 3)),
    "beyond double precision": RNG.integers(-(10**9), 10**9, (400, 4)),
}


def table(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<bigint>, label string"
    )


def brute_force_triplets(
    vectors: np.ndarray, labels: list[str], anchors: range, config: MiningConfig
) -> list[tuple]:
    triplets = []
    for anchor in anchors:
        scores = (vectors @ vectors[anchor]).tolist()
        ranked = sorted(
            range(len(vectors)), key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        positives = [
            vec_id
            for vec_id in ranked
            if labels[vec_id] == labels[anchor] and vec_id != anchor
        ]
        for positive in positives[: config.n_positives]:
            low, high = (
                config.low_percent * scores[positive],
                config.high_percent * scores[positive],
            )
            negatives = [
                vec_id
                for vec_id in ranked
                if labels[vec_id] != labels[anchor]
                and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(negatives[: config.n_negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


@pytest.mark.parametrize(
    "numbers_per_part, mining",
    [(300, MiningConfig(3, 4, 0, 100)), (10**6, MiningConfig())],
)
@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_triplets_match_brute_force(
    spark, monkeypatch, shape, numbers_per_part, mining
):
    monkeypatch.setattr(shards, "BLOCK_NUMBERS", numbers_per_part)
    monkeypatch.setattr(shards, "SHARD_NUMBERS", 3 * numbers_per_part)
    vectors = VECTOR_DATASETS[shape].astype(np.int64)
    labels = [str(label) for label in np.random.default_rng(2).zipf(1.5, len(vectors))]
    vectors_df = table(spark, list(zip(range(len(vectors)), vectors.tolist(), labels)))
    expected = brute_force_triplets(vectors, labels, range(0, len(vectors), 13), mining)
    assert (
        expected
        and collect_sorted_rows(
            mine_hard_negatives(
                vectors_df.filter("vec_id % 13 = 0"), vectors_df, mining
            )
        )
        == expected
    )


def test_prunes_shards_by_vector_norm_despite_label_skew(spark, monkeypatch):
    def meet_spy(probes_df, *args):
        probe_counts.append(probes_df.count())
        return shards.meet(probes_df, *args)

    monkeypatch.setattr(shards, "SHARD_NUMBERS", 40 * 13)
    monkeypatch.setattr(hard_negatives, "meet", meet_spy)
    vectors = VECTOR_DATASETS["varied lengths"].astype(np.int64)
    probe_counts = []
    vectors_df = table(
        spark,
        [
            (n, vector, "hot" if n % 3 else "other")
            for n, vector in enumerate(vectors.tolist())
        ],
    )
    mine_hard_negatives(
        vectors_df.filter("vec_id < 100"), vectors_df, MiningConfig(2, 2)
    )
    # Without pruning, each anchor would probe all 30 shards for negatives and at least 10 for positives.
    assert sum(probe_counts) < 100 * (30 + 10) / 5


@pytest.mark.parametrize(
    "cosine, most_left", [(-1, 1), (0, 1), (0.6, 0.8), (0.95, 0.05), (0.999999, 0.002)]
)
def test_feasible_ranges_prune_candidates_without_false_negatives(cosine, most_left):
    directions = np.vstack([RNG.normal(size=(1000, 6)), np.eye(6), -np.eye(6)])
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    index = CoordinateLists(directions)
    candidate_mask = index.mark(
        ranges := index.feasible_ranges(
            FocusCoordinates.of(directions), np.full(len(directions), cosine)
        )
    )
    assert (
        candidate_mask[directions @ directions.T >= cosine].all()
        and candidate_mask.mean() <= most_left
    )
    assert np.array_equal(
        np.sort(np.ravel_multi_index(index.intersect(ranges), candidate_mask.shape)),
        np.flatnonzero(candidate_mask),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [10, 0], "a"),
        (1, [10, 0], "a"),
        (2, [10], "a"),
        (2, [99, 9], "a"),
        (3, [], "a"),
        (4, [-5, 1], "a"),
    ]
    rows += [
        (5, [3, 7, 7], "b"),
        (6, [9, 0], "b"),
        (7, [10, 0], "b"),
        (8, [2, 0], "b"),
        (9, [0, 4], ""),
    ]
    rows += [
        (None, [5, 0], "b"),
        (10, None, "b"),
        (11, [5, None], "b"),
        (12, [5, 0], None),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, rows), "score", "id", "band", "shard", "length"
    )
    triplets_df = mine_hard_negatives(vectors_df.filter("vec_id = 1"), vectors_df)
    assert collect_sorted_rows(triplets_df) == [
        (1, 2, 1, 6, 100, 90),
        (1, 2, 2, 5, 100, 30),
        (1, 3, 1, 9, 0, 0),
    ]
    assert mine_hard_negatives(vectors_df, vectors_df.limit(0)).isEmpty()


def test_empty_input_returns_no_triplets_with_expected_schema(spark, empty_corpus):
    triplets_df = queries.mine_embedding_triplets(
        queries.read_table(spark, empty_corpus, "embeddings")
    )
    assert (
        triplets_df.isEmpty()
        and [dtype for _, dtype in triplets_df.dtypes]
        == ["bigint"] * 2 + ["int"] + ["bigint"] * 3
    )


def test_rejects_inverted_score_band():
    with pytest.raises(ValueError, match="band"):
        MiningConfig(low_percent=90, high_percent=30)
