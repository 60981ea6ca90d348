"""Mine hard negatives for contrastive training using coordinate pruning in norm buckets (Teflioudi et al., 2015).

Both searches retrieve an anchor's top-k inner products within score bands: one unbounded band for positives, and one
band per positive for negatives. Each candidate shard is split into buckets of similar norm, and each bucket indexes
its unit vectors in one sorted list per coordinate. An anchor's current score threshold restricts each of its focus
coordinates (those of largest magnitude) to a range of those lists. Only members within all of the ranges are scored
exactly, and each inner product is reused across all of the anchor's bands.

The positive search shards by label and norm, so a large label spans many shards; the negative search shards by norm.
Each anchor searches the highest-norm shards first, then only those whose norms could still improve its results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, desc, expr, greatest

from sitecast.llm.arrays import (
    enumerate_rows,
    sparse_nonzero,
    lengths_to_offsets,
    reduce_rows,
)
from sitecast.llm.frames import store
from sitecast.llm.products import (
    POSITIVE_OVERFLOW,
    NEGATIVE_OVERFLOW,
    IntegerVectors,
    inner_product_matrix,
    checked_score,
    paired_inner_products,
    store_integer_vectors,
)
from sitecast.llm.shards import (
    SAFETY,
    TopKScores,
    LabelShards,
    LengthShards,
    top_k_per_key,
    meet,
)
from sitecast.llm.vectors import select_valid_vectors

_FOCUS_COORDINATES = 5
_ANCHORS_AT_ONCE = 256
# Scan an anchor's narrowest range if it covers at most this fraction of the bucket.
_NARROW_SHARE = 0.15
# If more than this fraction of pairs remains after pruning, one matrix product is faster than scoring each pair.
_DENSE_SHARE = 0.02
# Coordinates lie in [-1, 1], so offsetting a bucket's lists by this spacing combines them into one sorted array.
_LIST_SPACING = 4


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the negatives' band as a percentage of the positive's score."""

    n_positives: int = 5
    n_negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90

    def __post_init__(self):
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.low_percent < self.high_percent <= 100
        ):
            raise ValueError(
                "Both numbers must be at least 1, and the band must rise within 0 to 100 percent"
            )


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    config: MiningConfig = MiningConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return triplets as `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    Vectors are integer-valued and scored by inner product with the anchor. Positives are the highest-scoring candidates
    with the anchor's label, excluding the anchor itself. Each positive's negatives are the highest-scoring candidates
    with a different label within its score band (inclusive), ranked from 1. Ties are broken by the smaller id. If fewer
    candidates qualify than requested, all are used. A positive with an empty band, such as one scoring below zero,
    produces no rows.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. A positive's score overflowing
    64 bits raises an error. Rows are deduplicated by id, keeping the smallest by vector, then label. Shorter vectors
    are zero-padded. All other columns are dropped.
    """
    queries = store_integer_vectors(
        select_valid_vectors(anchors, id_col, vector_col, label_col=label_col)
    )
    corpus = store_integer_vectors(
        select_valid_vectors(candidates, id_col, vector_col, label_col=label_col)
    )
    width = max(queries.width, corpus.width)
    label_shards = LabelShards(corpus.rows, width)
    length_shards = LengthShards(corpus.rows, corpus.count, width)
    unbounded = queries.rows.selectExpr(
        "id AS anchor_id",
        "0L AS band",
        f"{NEGATIVE_OVERFLOW}L AS low",
        f"{POSITIVE_OVERFLOW}L AS high",
    )
    positives = _find_top_k_per_band(
        queries.rows, unbounded, label_shards, width, config.n_positives
    ).filter("score >= 0")
    bands = positives.select(
        "anchor_id", col("id").alias("band"), checked_score("score").alias("top")
    ).selectExpr(
        "*",
        f"(CAST(top AS decimal(20)) * {config.low_percent} + 99) div 100 AS low",
        f"CAST(top AS decimal(20)) * {config.high_percent} div 100 AS high",
    )
    bands = store(bands.filter("low <= high"))
    negatives = _find_top_k_per_band(
        queries.rows, bands, length_shards, width, config.n_negatives
    )
    triplets = negatives.join(bands, ["anchor_id", "band"]).select(
        "anchor_id", "band", "rank", "id", "top", "score"
    )
    return triplets.toDF(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _find_top_k_per_band(
    anchors: DataFrame,
    bands: DataFrame,
    shards: LabelShards | LengthShards,
    width: int,
    k: int,
) -> DataFrame:
    """Return the top `k` candidates per `band`, with the anchor's label for `LabelShards` and another label otherwise."""
    same_label = isinstance(shards, LabelShards)
    top_k = None

    def search(anchor_batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(anchor_batch, shard, width, k, same_label)

    for sweep in shards.sweeps():
        narrowed = bands
        if top_k is not None:
            kth_best = top_k.filter(col("rank") == k).select(
                "anchor_id", "band", "score"
            )
            narrowed = bands.join(kth_best, ["anchor_id", "band"], "left").withColumn(
                "low", greatest("low", "score")
            )
        grouped = narrowed.groupBy(col("anchor_id").alias("id")).agg(
            expr("collect_list((band, low, high)) bands")
        )
        probes = shards.visits(
            store(anchors.join(grouped, "id")), array_min("bands.low"), sweep
        )
        matches = meet(
            probes,
            shards.members,
            width,
            search,
            "anchor_id bigint, band bigint, id bigint, score bigint",
        )
        matches = matches if top_k is None else matches.union(top_k.drop("rank"))
        top_k = store(
            top_k_per_key(matches, k, ["anchor_id", "band"], desc("score"), "id")
        )
    return top_k


class FocusCoordinates(NamedTuple):
    """The largest-magnitude `coordinates` of each anchor's unit vector, and their `values`."""

    coordinates: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> FocusCoordinates:
        coordinates = np.argsort(-np.abs(unit_vectors), axis=1)[:, :_FOCUS_COORDINATES]
        return cls(
            coordinates, np.take_along_axis(unit_vectors, coordinates, 1).clip(-1, 1)
        )

    def take(self, indices: np.ndarray) -> FocusCoordinates:
        return FocusCoordinates(self.coordinates[indices], self.values[indices])


class CoordinateLists:
    """Index of a bucket's unit vectors, with one sorted list per coordinate."""

    def __init__(self, unit_vectors: np.ndarray):
        self._members = np.argsort(unit_vectors.T, axis=1)
        offsets = _LIST_SPACING * np.arange(len(self._members))[:, None]
        self._values = (
            np.take_along_axis(unit_vectors.T, self._members, 1) + offsets
        ).ravel()
        self._places = np.empty(
            self._members.shape, np.min_scalar_type(len(unit_vectors))
        )
        np.put_along_axis(self._places, self._members, np.arange(len(unit_vectors)), 1)

    def feasible_ranges(
        self, focus: FocusCoordinates, min_cosines: np.ndarray
    ) -> np.ndarray:
        """Return (coordinate, start, end) per anchor and focus coordinate, covering all members meeting `min_cosines`."""
        (coordinates, values), min_cosines = focus, min_cosines[:, None]
        # Unit vectors with values v and x at a coordinate have a cosine of at most v * x + sqrt(1 - v^2) * sqrt(1 - x^2).
        half_width = np.sqrt((1 - values**2) * (1 - min_cosines**2))
        lower = (
            np.where(-values >= min_cosines, -1, values * min_cosines - half_width)
            - SAFETY
        )
        upper = (
            np.where(values >= min_cosines, 1, values * min_cosines + half_width)
            + SAFETY
        )
        positions = np.searchsorted(
            self._values, np.stack([lower, upper]) + _LIST_SPACING * coordinates
        )
        return np.stack(
            [coordinates, *(positions - self._places.shape[1] * coordinates)], axis=2
        )

    def intersect(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (anchor, member) pairs within all of the anchor's ranges. Cost is linear in its narrowest range."""
        narrowest = (ranges[:, :, 2] - ranges[:, :, 1]).argmin(axis=1)
        coordinate, start, end = ranges[np.arange(len(ranges)), narrowest].T
        anchor, offset = enumerate_rows(end - start)
        member = self._members[coordinate[anchor], start[anchor] + offset]
        for coordinate, start, end in ranges.transpose(1, 2, 0):
            positions = self._places[coordinate[anchor], member]
            in_range = (start[anchor] <= positions) & (positions < end[anchor])
            anchor = anchor[in_range]
            member = member[in_range]
        return anchor, member

    def mark(self, ranges: np.ndarray) -> np.ndarray:
        """Return the `intersect` result as a boolean mask with one row per anchor. Faster when all ranges are wide."""
        in_range = np.ones((len(ranges), self._places.shape[1]), bool)
        for coordinate, *bounds in ranges.transpose(1, 2, 0):
            positions, (start, end) = (
                self._places[coordinate],
                np.array(bounds, self._places.dtype)[:, :, None],
            )
            in_range &= (start <= positions) & (positions < end)
        return in_range


def _search_shard(
    anchor_batch: pa.Table, shard: pa.Table, width: int, k: int, same_label: bool
) -> pa.Table:
    """Return a shard's top `k` members for each band of each anchor in the batch."""
    anchors = IntegerVectors.of(anchor_batch, width)
    band_lists = anchor_batch["bands"].combine_chunks()
    n_bands = band_lists.value_lengths().to_numpy()
    band_ids, lows, highs = (
        column.to_numpy() for column in band_lists.flatten().flatten()
    )
    band_offsets = lengths_to_offsets(n_bands)
    top_k = TopKScores(lows, k)
    focus = FocusCoordinates.of(anchors.directions())
    anchor_labels, member_labels = _encode_labels(anchor_batch["label"], shard["label"])

    for bucket in IntegerVectors.of(shard, width).buckets():
        min_scores = reduce_rows(top_k.bars(), band_offsets, np.minimum)
        if (
            len(
                active_rows := np.flatnonzero(
                    anchors.local_thresholds(min_scores, bucket) <= 1
                )
            )
            == 0
        ):
            break
        for anchor, member, scores in _retrieve_candidates(
            anchors, active_rows, focus, min_scores, bucket
        ):
            is_eligible = (
                anchor_labels[anchor] == member_labels[bucket.rows[member]]
            ) == same_label
            pair, offset = enumerate_rows(
                n_bands[anchor]
                * (is_eligible & (anchors.ids[anchor] != bucket.ids[member]))
            )
            band = band_offsets[anchor[pair]] + offset
            within_max = scores[pair] <= highs[band]
            top_k.offer(
                band[within_max],
                bucket.ids[member[pair[within_max]]],
                scores[pair[within_max]],
            )

    band, ids, scores = top_k.found()
    anchor_ids = np.repeat(anchors.ids, n_bands)
    return pa.table(
        {
            "anchor_id": anchor_ids[band],
            "band": band_ids[band],
            "id": ids,
            "score": scores,
        }
    )


def _retrieve_candidates(
    anchors: IntegerVectors,
    rows: np.ndarray,
    focus: FocusCoordinates,
    min_scores: np.ndarray,
    bucket: IntegerVectors,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield exact (row, member, score) arrays for the anchors in `rows`, covering all members meeting `min_scores`."""
    index = CoordinateLists(bucket.directions())
    ranges = index.feasible_ranges(
        focus.take(rows), anchors.local_thresholds(min_scores, bucket)[rows]
    )
    is_narrow = (ranges[:, :, 2] - ranges[:, :, 1]).min(axis=1) <= _NARROW_SHARE * len(
        bucket.ids
    )
    for batch in _batch_selected_indices(is_narrow):
        anchor, member = index.intersect(ranges[batch])
        yield rows[batch[anchor]], member, paired_inner_products(
            anchors, bucket, rows[batch[anchor]], member
        )
    for batch in _batch_selected_indices(~is_narrow):
        anchor_batch = anchors.take(rows[batch])
        candidate_mask = index.mark(ranges[batch])
        scores = _verify(anchor_batch, bucket, candidate_mask)
        anchor, member = sparse_nonzero(
            candidate_mask & (scores >= min_scores[anchor_batch.rows, None])
        )
        yield anchor_batch.rows[anchor], member, scores[anchor, member]


def _batch_selected_indices(mask: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [
        indices[start : start + _ANCHORS_AT_ONCE]
        for start in range(0, len(indices), _ANCHORS_AT_ONCE)
    ]


def _encode_labels(
    anchor_labels: pa.ChunkedArray, member_labels: pa.ChunkedArray
) -> list[np.ndarray]:
    combined = pa.chunked_array(
        anchor_labels.cast(member_labels.type).chunks + member_labels.chunks
    ).combine_chunks()
    return np.split(
        combined.dictionary_encode().indices.to_numpy(), [len(anchor_labels)]
    )


def _verify(
    anchors: IntegerVectors, members: IntegerVectors, candidate_mask: np.ndarray
) -> np.ndarray:
    """Return a score matrix with the exact inner product for every pair in `candidate_mask`."""
    if candidate_mask.mean() > _DENSE_SHARE:
        return inner_product_matrix(anchors, members)
    scores = np.zeros(candidate_mask.shape, np.int64)
    scores[candidate_mask] = paired_inner_products(
        anchors, members, *np.nonzero(candidate_mask)
    )
    return scores
