"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

1. Compute the document frequency of every shingle. A document's similarity to any other is bounded by the fraction of
   its weight on shingles that also occur in other documents, so prune those whose fraction is below the threshold.
2. Deduplicate identical profiles (weighted shingle sets), and split each profile's signature into LSH bands. Profiles
   that share a band are candidates.
3. Verify each band member against the band's most representative member. This resolves most groups in linear time.
4. If a band's remaining members still span several clusters, compare those clusters in tiles of bounded size.
   Only already connected pairs are skipped, so the result is the same as verifying every candidate pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
)

from sitecast.functions.columns import quoted
from sitecast.llm import arrays
from sitecast.llm.blocks import (
    map_blocks_with_responses,
    store_blocks,
    aggregate_key_counts,
)
from sitecast.llm.frames import WIDE_ROW_WRITE_OPTIONS, attach, store
from sitecast.llm.shingles import (
    PROFILE_DTYPE,
    WeightedSampler,
    count_shingles,
    weighted_jaccard,
)
from sitecast.llm.texts import sanitize_text
from sitecast.operators.components import connected_components
from sitecast.operators.joins import join_lookup
from sitecast.sources.scratch import short_lived_folder

# Shingles and profiles per tile of an unresolved band. The cost of comparing two tiles is the product of these values.
# They affect the execution plan, not the result.
TILE_SHINGLES = 200_000
TILE_PROFILES = 200

# Tolerance for threshold comparisons, since weights are stored in single precision.
_ROUNDING = 1e-7


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. With the default bands, 99.995% of pairs at similarity 0.8 become candidates.

    The IDF is raised to `idf_power`. At 1, the shingles of a heavily duplicated text have such low weight that changing
    one word in a hundred can cause a missed match. The default dampens this while still downweighting boilerplate.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    n_bands: int = 25
    band_samples: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_samples) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes at least 1"
            )
        if self.idf_power < 0:
            raise ValueError("idf_power cannot be negative")

    def reached_by(self, similarity: np.ndarray) -> np.ndarray:
        return similarity >= self.threshold - _ROUNDING


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `class_id`, the smallest id in the row's near-duplicate cluster, and `kept`, true if the row has that id.

    Clusters are connected components of pairs whose weighted Jaccard similarity meets the threshold. Text is lowercased
    and split on ASCII whitespace. A shingle's weight is 1 + ln(term frequency) times a power of its IDF,
    1 + ln((1 + document count) / (1 + document frequency)). Texts are never truncated, and a text shorter than the
    shingle size forms a single shingle. Document frequencies are counted on truncated hashes, so the IDF is
    underestimated for about one shingle in a million.

    A null or blank text forms its own cluster. Rows with a null id are excluded from matching and kept with a null
    `class_id`. Rows that share an id, such as duplicate rows, are treated as one document and get the same result.
    """
    doc_id = col(quoted(id_col)).cast("bigint")
    clusters = _find_duplicate_clusters(docs, similarity, id_col, text_col).toDF(
        "node", "class_id"
    )
    clustered = attach(docs, doc_id, clusters)
    return clustered.withColumns(
        {"class_id": coalesce("class_id", doc_id), "kept": col("class_id").isNull()}
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per `find_near_duplicates` cluster, plus all rows with a null id, preserving the input columns.

    The row with the smallest id is kept. Ties are broken by the maximum text value.
    """
    rows = docs.select(
        struct(*map(quoted, docs.columns)).alias("row"),
        col(quoted(id_col)).cast("bigint").alias("node"),
    )
    near_duplicates = _find_duplicate_clusters(
        docs, similarity, id_col, text_col
    ).selectExpr("node", "true AS is_copy")
    duplicate_ids = (
        rows.filter("node IS NOT NULL").groupBy("node").count().filter("count > 1")
    )
    flags = near_duplicates.unionByName(
        duplicate_ids.selectExpr("node", "false AS is_copy")
    )
    flags = store(flags.groupBy("node").agg(F.max("is_copy").alias("is_copy")))
    deduped = join_lookup(rows, flags, ["node"], "left_anti").select("row")
    if not (tied_ids := flags.filter("NOT is_copy")).isEmpty():
        max_text_row = max_by("row", struct(col("row")[text_col])).alias("row")
        deduped = deduped.union(
            join_lookup(rows, tied_ids, ["node"], "left_semi")
            .groupBy("node")
            .agg(max_text_row)
            .select("row")
        )
    return deduped.select("row.*")


def _find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Map each id (`node`) to the smallest id in its cluster (`component`), omitting ids that map to themselves."""
    texts = docs.select(
        col(quoted(id_col)).cast("bigint").alias("node"),
        sanitize_text(text_col).alias("text"),
    )
    with short_lived_folder(docs.sparkSession, "near-duplicates") as folder:
        profiles = _compute_shingle_weights(
            texts.filter("node IS NOT NULL"), similarity, folder
        )
        profiles = store(
            profiles.withColumn("digest", unhex(sha2("profile", 256))),
            folder,
            WIDE_ROW_WRITE_OPTIONS,
        )
        distinct_profiles = profiles.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.first("shared").alias("shared"),
            F.first("profile").alias("profile"),
        )
        banded_profiles = store(
            _with_bands(distinct_profiles, similarity), folder, WIDE_ROW_WRITE_OPTIONS
        )

        candidates = store(_find_band_candidates(banded_profiles, folder), folder)
        clusters = connected_components(
            _verify_against_pivots(candidates, banded_profiles, similarity, folder)
        )
        extra_edges = _verify_remaining_candidates(
            candidates, clusters, banded_profiles, similarity, folder
        )
        canonical_ids = banded_profiles.selectExpr("digest", "node AS original")
        exact_edges = join_lookup(
            profiles.select("node", "digest"), canonical_ids, ["digest"]
        ).select("node", "original")
        return connected_components(clusters.union(extra_edges).union(exact_edges))


def _compute_shingle_weights(
    texts: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Compute the `profile` and `shared` weight fraction of each text that could have a near-duplicate."""
    blocks = store_blocks(texts, "text", folder)
    n_docs = blocks.n_docs

    def count_doc_freqs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys = count_shingles(batch["text"], similarity.shingle_words).key
        offsets = arrays.run_offsets(keys)
        return keys[offsets[:-1]], np.diff(offsets)

    def build_profiles(_: int, batch: pa.RecordBatch, doc_freq: np.ndarray) -> pa.Table:
        keys, doc_idx, term_freq = count_shingles(
            batch["text"], similarity.shingle_words
        )
        doc_freq = np.repeat(doc_freq, np.diff(arrays.run_offsets(keys)))
        weights = (1 + np.log(term_freq)) * (
            1 + np.log((1 + n_docs) / (1.0 + doc_freq))
        ) ** similarity.idf_power
        in_profile = doc_freq > 1
        total = np.bincount(doc_idx, weights, len(batch))
        shared = np.bincount(doc_idx, weights * in_profile, len(batch))
        shared_fraction = shared / np.maximum(total, 1)
        eligible = similarity.reached_by(shared_fraction)

        # Shingles unique to one document never match, so collapse their total weight into the first one.
        unique_idx = np.flatnonzero(~in_profile & eligible[doc_idx])
        docs_with_unique, first = np.unique(doc_idx[unique_idx], return_index=True)
        weights[unique_idx[first]], in_profile[unique_idx[first]] = (total - shared)[
            docs_with_unique
        ], True

        entry_idx = np.flatnonzero(in_profile & eligible[doc_idx])
        entry_idx = entry_idx[np.argsort(doc_idx[entry_idx], kind="stable")]
        entries = np.empty(len(entry_idx), PROFILE_DTYPE)
        entries["key"], entries["weight"] = keys[entry_idx], weights[entry_idx]
        profiles = arrays.pack_binary_rows(
            entries, arrays.run_offsets(doc_idx[entry_idx])
        )
        return pa.table(
            {
                "node": batch["node"].filter(eligible),
                "shared": shared_fraction[eligible],
                "profile": profiles,
            }
        )

    doc_freqs = aggregate_key_counts(blocks, count_doc_freqs, folder)
    return map_blocks_with_responses(
        blocks,
        [doc_freqs],
        build_profiles,
        "node bigint, shared double, profile binary",
    )


def _with_bands(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_samples = similarity.n_bands * similarity.band_samples
    sampler = WeightedSampler(n_samples, similarity.seed)

    @arrow_udf("array<bigint>")
    def hash_bands(profiles: pa.Array) -> pa.Array:
        signatures = np.array(
            [sampler.signature(_entries(profile)) for profile in profiles]
        )
        positional_hashes = arrays.mix64(
            signatures + np.arange(n_samples, dtype=np.uint64)
        )
        keys = (
            positional_hashes.reshape(-1, similarity.band_samples)
            .sum(axis=1)
            .view(np.int64)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(profiles) + 1) * similarity.n_bands, keys
        )

    return profiles.withColumns(
        {
            "size": expr(f"length(profile) DIV {PROFILE_DTYPE.itemsize}"),
            "bands": hash_bands("profile"),
        }
    )


def _find_band_candidates(banded_profiles: DataFrame, folder: str) -> DataFrame:
    """Pair each band's `pivot`, the member with the largest shared weight fraction, with the band's other members."""
    members = banded_profiles.select(
        "node", "shared", "size", explode("bands").alias("band")
    )
    pivots = members.groupBy("band").agg(
        expr("min_by(node, (-shared, node)) AS pivot"), expr("count(*) AS n")
    )
    pivots = store(pivots.filter("n > 1").drop("n"), folder)
    return join_lookup(members.drop("shared"), pivots, ["band"], "inner").filter(
        "node != pivot"
    )


def _verify_against_pivots(
    candidates: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
    folder: str,
) -> DataFrame:
    @arrow_udf("boolean")
    def is_similar(left_profiles: pa.Array, right_profiles: pa.Array) -> pa.Array:
        scores = [
            weighted_jaccard(_entries(left), _entries(right))
            for left, right in zip(left_profiles, right_profiles)
        ]
        return pa.array(similarity.reached_by(np.array(scores)))

    pairs = store(candidates.select("node", "pivot").distinct(), folder)
    pairs = join_lookup(
        pairs,
        profiles.selectExpr("node AS pivot", "profile AS pivot_profile"),
        ["pivot"],
        "inner",
    )
    # A node has at most one pivot per band, so the join key is not skewed.
    pairs = pairs.join(profiles.select("node", "profile").hint("merge"), "node")
    return store(
        pairs.filter(is_similar("profile", "pivot_profile")).select("node", "pivot"),
        folder,
    )


def _verify_remaining_candidates(
    candidates: DataFrame,
    clusters: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
    folder: str,
) -> DataFrame:
    """Find edges between clusters that still share a band, skipping tile pairs within the band's largest cluster."""
    members = join_lookup(candidates, clusters, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )
    padded_size = greatest("size", lit(TILE_SHINGLES // TILE_PROFILES))
    cluster_sizes = members.groupBy("band", "component").agg(
        F.sum(padded_size).alias("size")
    )
    bands = cluster_sizes.groupBy("band").agg(
        expr("max_by(component, (size, component)) AS largest"),
        expr(f"ceil(max(size) / {TILE_SHINGLES}) AS n_inside"),
        expr(f"ceil((sum(size) - max(size)) / {TILE_SHINGLES}) AS n_outside"),
    )
    unresolved_bands = store(bands.filter("n_outside > 0"), folder)
    if unresolved_bands.isEmpty():
        return clusters.filter("false")

    tiled = join_lookup(members, unresolved_bands, ["band"], "inner").selectExpr(
        "band",
        "node",
        "component",
        "if(component = largest, n_outside + pmod(xxhash64(node), n_inside), pmod(xxhash64(node), n_outside)) AS tile",
        "if(component = largest, n_outside, n_outside + n_inside) AS n_met",
    )
    tile_pairs = tiled.join(
        profiles.select("node", "profile").hint("merge"), "node"
    ).selectExpr(
        "band", "component", "profile", "tile", "explode(sequence(0, n_met - 1)) AS met"
    )
    tile_pairs = tile_pairs.withColumns(
        {"low": least("tile", "met"), "high": greatest("tile", "met")}
    )

    def compare_tiles(members: pa.Table) -> pa.Table:
        return _link_tiles(members, similarity)

    return store(
        tile_pairs.groupBy("band", "low", "high").applyInArrow(
            compare_tiles, "node bigint, component bigint"
        ),
        folder,
    )


def _link_tiles(members: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return enough edges to merge all clusters connected by a near-duplicate pair spanning the two tiles."""
    entries, offsets = arrays.unpack(members["profile"], PROFILE_DTYPE)
    keys, shingle_idx = np.unique(entries["key"], return_inverse=True)
    weights = entries["weight"].astype(float)
    totals = arrays.reduce_rows(weights, offsets)
    old_labels = members["component"].to_numpy()
    tile = members["tile"].to_numpy()
    labels = old_labels.copy()
    in_high_tile = tile == members["high"][0].as_py()
    query_weights = np.zeros(len(keys))
    for i in np.flatnonzero(tile == members["low"][0].as_py()):
        is_candidate = in_high_tile & (labels != labels[i])
        if is_candidate.any():
            query_slice = slice(offsets[i], offsets[i + 1])
            query_weights[shingle_idx[query_slice]] = weights[query_slice]
            intersection = arrays.reduce_rows(
                np.minimum(query_weights[shingle_idx], weights), offsets
            )
            query_weights[shingle_idx[query_slice]] = 0
            is_match = is_candidate & similarity.reached_by(
                intersection / (totals + totals[i] - intersection)
            )
            labels[np.isin(labels, labels[is_match])] = labels[i]
    merged_labels, first = np.unique(
        old_labels[old_labels != labels], return_index=True
    )
    return pa.table(
        {"node": merged_labels, "component": labels[old_labels != labels][first]}
    )


def _entries(profile: pa.Scalar) -> np.ndarray:
    return np.frombuffer(profile.as_buffer(), PROFILE_DTYPE)
