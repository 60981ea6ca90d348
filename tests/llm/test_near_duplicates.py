from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from sitecast.llm import blocks, near_duplicates
from sitecast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from sitecast.llm.shingles import PROFILE_DTYPE, WeightedSampler, weighted_jaccard
from sitecast.operators import joins
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    add_conflicting_columns,
    words,
)


def brute_force_clusters(
    texts: list[str | None], threshold: float = 0.8, idf_power: float = 0.5
) -> list[int]:
    """Return the cluster ID of each text, based on all-pairs weighted Jaccard similarity."""
    tokenized = [(text or "").lower().encode().split() for text in texts]
    shingle_counts = [
        Counter(
            tuple(tokens[pos : pos + 5])
            for pos in range(max(len(tokens) - 4, bool(tokens)))
        )
        for tokens in tokenized
    ]
    doc_freqs = Counter(shingle for counts in shingle_counts for shingle in counts)
    idf = {
        shingle: (1 + math.log((1 + len(texts)) / (1 + n))) ** idf_power
        for shingle, n in doc_freqs.items()
    }
    weights = [
        Counter(
            {shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in counts.items()}
        )
        for counts in shingle_counts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(weights), 2):
        if left and (left & right).total() >= threshold * (left | right).total():
            merged_ids = {cluster_ids[i], cluster_ids[j]}
            cluster_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in cluster_ids
            ]
    return cluster_ids


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return unrelated texts, many exact duplicates, increasingly edited copies, and a transitive chain with dissimilar ends."""
    rng = random.Random(5)
    original = words(rng, 200)
    chain_words = words(rng, 400)
    shared_prefix = words(rng, 90)
    tokenized = [words(rng, 60) for _ in range(30)] + [original] * 25
    for n_edits in [1, 1, 1, 2, 2, 3, 4, 6, 9] * 2:
        edit_positions = set(rng.sample(range(200), n_edits))
        tokenized.append(
            [word + "x" * (pos in edit_positions) for pos, word in enumerate(original)]
        )
    tokenized += [
        chain_words[start : start + 150]
        for start in itertools.accumulate([5, 9, 12, 7, 30, 4, 11, 8, 35, 6, 10, 9])
    ]
    # Add pairs that share LSH bands with other pairs but are not near-duplicates of them.
    for suffix in [words(rng, 12) for _ in range(8)]:
        tokenized += [shared_prefix + suffix, shared_prefix + suffix + ["end"]]
    texts = [" ".join(tokens) for tokens in tokenized] + [
        "two words",
        "TWO\n words ",
        "two",
        None,
        None,
        "",
        " ",
        "la " * 99,
    ]
    texts += [" ".join(chain_words[300:330] * n_repeats) for n_repeats in (2, 20, 30)]
    rng.shuffle(texts)
    return texts


def test_signature_agreement_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    profile = np.zeros(300, PROFILE_DTYPE)
    profile["key"], profile["weight"] = rng.integers(
        0, 2**64, 300, np.uint64
    ), rng.uniform(1, 12, 300)
    sampler = WeightedSampler(4000, seed=1)
    for n_shared, max_scale in [(300, 1.0), (300, 1.6), (300, 9.0), (150, 1.2)]:
        perturbed = profile[-n_shared:].copy()
        perturbed["weight"] *= rng.uniform(1, max_scale, n_shared)
        agreement = (sampler.signature(profile) == sampler.signature(perturbed)).mean()
        assert agreement == pytest.approx(
            weighted_jaccard(profile, perturbed), abs=0.025
        )


def test_clusters_match_brute_force(spark, texts):
    expected = brute_force_clusters(texts)
    actual = collect_sorted_rows(
        find_near_duplicates(make_numbered_documents(spark, texts)),
        "doc_id",
        "class_id",
        "kept",
    )
    assert actual == [(n, label, n == label) for n, label in enumerate(expected)]
    assert 25 < Counter(expected).most_common(1)[0][1] < 43


def test_clusters_are_independent_of_partitioning_and_join_strategy(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(blocks, "BUCKET_BYTES", 9000)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 400)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    clusters_df = find_near_duplicates(
        make_numbered_documents(spark, texts),
        SimilarityConfig(0.85, idf_power=1, n_bands=12, band_samples=2),
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == list(
        enumerate(brute_force_clusters(texts, 0.85, idf_power=1))
    )


def test_limits_profiles_per_tile_for_short_texts(spark, monkeypatch):
    rng = random.Random(8)
    original_link_tiles = near_duplicates._link_tiles
    n_tiles = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)

    def link_tiles_spy(members, similarity):
        n_tiles.add(1)
        n_oversized.add(int(len(members) > 30))
        return original_link_tiles(members, similarity)

    monkeypatch.setattr(near_duplicates, "_link_tiles", link_tiles_spy)
    monkeypatch.setattr(near_duplicates, "TILE_PROFILES", 5)
    shared_prefix = words(rng, 16)
    texts = [
        " ".join(shared_prefix + [f"own{n}", *words(rng, 3)]) for n in range(120)
    ] * 2
    clusters_df = find_near_duplicates(
        make_numbered_documents(spark, texts),
        SimilarityConfig(n_bands=3, band_samples=1),
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == [
        (n, n % 120) for n in range(240)
    ]
    assert n_tiles.value > 30 and n_oversized.value == 0


def test_detects_edited_copies_of_heavily_duplicated_text(spark):
    rng = random.Random(7)
    original = words(rng, 120)
    copies = [
        [*original[: n % 110], f"edit{n}", *original[n % 110 + 1 :]] for n in range(600)
    ]
    texts = [
        " ".join(tokens)
        for tokens in [original, *copies, *(words(rng, 20) for _ in range(1200))]
    ]
    assert (
        find_near_duplicates(make_numbered_documents(spark, texts))
        .filter("class_id = 0")
        .count()
        == 601
    )


def test_handles_long_texts_null_ids_and_conflicting_columns(spark):
    rng = random.Random(6)
    prefix = " ".join(words(rng, 20_000))
    suffix = " ".join(words(rng, 20_000))
    rows = [
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} new {suffix}"),
        (3, f"{prefix} {suffix[::-1]}"),
        (None, f"{prefix} {suffix}"),
    ]
    clusters_df = find_near_duplicates(
        add_conflicting_columns(
            documents(spark, rows + rows[1:2]), "node", "class_id", "_row", "Kept"
        )
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id", "kept", "node") == [
        (*row, "node")
        for row in [
            (None, None, True),
            (1, 1, True),
            (2, 1, False),
            (2, 1, False),
            (3, 3, True),
        ]
    ]


def test_drop_near_duplicates_deduplicates_repeated_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, "c"),
        (3, "d"),
        (4, None),
        (4, None),
        (None, "c"),
        (None, "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows), "row")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, "row")
        for row in [(None, "c"), (None, "c"), (1, "a b"), (3, "d"), (4, None)]
    ]
