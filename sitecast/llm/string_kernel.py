"""A gap-weighted subsequence kernel between words (Lodhi et al., 2002), evaluated against fixed landmark words.

Each word is padded with boundary markers, and its features are all its three-character subsequences, with any gaps.
Each skipped character multiplies a subsequence's weight by a decay, so a word with an inserted or missing letter stays
close to the original. The kernel is the cosine of two feature vectors, raised to a power to suppress chance overlaps.

The kernel never enumerates subsequences. Those centered on one position are the outer product of two vectors: the
decayed character counts to its left and right. Each pair of positions with the same character therefore contributes a
product of two dot products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitecast.llm.arrays import run_offsets
from sitecast.llm.texts import batch_by_length

_BOUNDARY_MARKER = ord(" ")
_WORDS_PER_GROUP = 1024

# Longer words are processed in segments of this many positions, and their feature norm is approximated by the sum of
# the segment norms. Each segment includes context up to the distance where weights become negligible in float32.
_SEGMENT_LENGTH = 48

# Upper bounds bucket characters by code point modulo 32, which is enough to distinguish the letters of one script.
_CHAR_CLASSES = np.arange(_BOUNDARY_MARKER + 1, dtype=np.uint32)
# Longer words have so many subsequences that the exact sum is cheaper than a bound, so their bound is infinite.
_BOUNDED_LENGTH = 24
_N_ENVELOPES = 8
_BOUND_SAFETY_FACTOR = 1.001


@dataclass(frozen=True)
class KernelConfig:
    """Kernel hyperparameters. A `power` of 2 tolerates more missing and substituted letters than 3, at the cost of
    more false positives.
    """

    decay: float = 0.6
    power: int = 3

    def __post_init__(self):
        if not 0 < self.decay < 1 or self.power < 1:
            raise ValueError(
                "The decay must lie between 0 and 1, and the power be at least 1"
            )


class LandmarkKernel:
    """Evaluates the kernel between arbitrary words and a fixed set of landmarks."""

    def __init__(self, landmarks: pa.Array, shape: KernelConfig):
        self._shape = shape
        self._n_landmarks = len(landmarks)
        self._alphabet = np.unique(
            [_BOUNDARY_MARKER, *map(ord, "".join(landmarks.to_pylist()))]
        )
        position_features = []
        for indices, code_points in batch_by_length(landmarks, _WORDS_PER_GROUP):
            segments = list(_WordSegment.cut(code_points, shape.decay))
            norms = sum(segment.norms() for segment in segments)
            for segment in segments:
                one_hot = (
                    np.eye(len(landmarks), dtype=np.float32)[indices] / norms[:, None]
                )
                position_features.append(
                    (
                        *segment.places(self._alphabet),
                        np.tile(one_hot, (len(segment.middles), 1)),
                    )
                )
        # Index landmark positions by character: left counts, right counts and a norm-scaled one-hot of the landmark.
        centers, left, right, one_hot = map(np.concatenate, zip(*position_features))
        self._places = {
            char: (left[idx].T, right[idx].T, one_hot[idx])
            for char, idx in _group_by_character(centers)
        }

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix of shape (n_words, n_landmarks). An empty word gets a row of zeros."""
        result = np.zeros((len(words), self._n_landmarks), np.float32)
        for indices, values in self._groups(words):
            result[indices] = values
        return result

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute `matrix(words) @ weights` without materializing the full matrix."""
        result = np.zeros(len(words))
        weights = weights.astype(np.float32)
        for indices, values in self._groups(words):
            result[indices] = values @ weights
        return result

    def _groups(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for indices, code_points in batch_by_length(words, _WORDS_PER_GROUP):
            if len(code_points) == 0:
                continue
            products = norms = 0
            for segment in _WordSegment.cut(code_points, self._shape.decay):
                products = products + self._products(segment)
                norms = norms + segment.norms()
            yield indices, np.multiply.reduce(
                [products / norms[:, None]] * self._shape.power
            )

    def _products(self, segment: _WordSegment) -> np.ndarray:
        centers, left, right = segment.places(self._alphabet)
        position_products = np.zeros((len(centers), self._n_landmarks), np.float32)
        for char, idx in _group_by_character(centers):
            if char in self._places:
                landmark_left, landmark_right, one_hot = self._places[char]
                position_products[idx] = (
                    (left[idx] @ landmark_left) * (right[idx] @ landmark_right)
                ) @ one_hot
        return position_products.reshape(*segment.middles.shape, -1).sum(axis=0)


def upper_bounds(
    words: pa.Array, landmarks: pa.Array, weights: np.ndarray, shape: KernelConfig
) -> np.ndarray:
    """Return an upper bound on `weighted_sums` for each word, at a fraction of the cost of the exact value.

    By Minkowski's inequality, the `power`-th root of the sum is at most the word's inner product with an envelope,
    which stores that root for each individual subsequence. Bucketing characters into classes can only increase the
    inner product, as can assuming that all of the word's subsequences are distinct.
    """
    envelopes = _compute_envelopes(landmarks, weights, shape)
    bounds = np.full(len(words), np.inf)
    for indices, code_points in batch_by_length(
        words, _WORDS_PER_GROUP // _N_ENVELOPES
    ):
        if 0 < len(code_points) <= _BOUNDED_LENGTH:
            padded = np.pad(
                code_points % _BOUNDARY_MARKER,
                [(1, 1), (0, 0)],
                constant_values=_BOUNDARY_MARKER,
            )
            is_earlier = ~np.tri(len(padded), dtype=bool)
            first, center, last = np.nonzero(is_earlier[:, :, None] & is_earlier)
            decays = (shape.decay ** (last - first - 2.0)).astype(np.float32)
            subsequences = (padded[center] * len(_CHAR_CLASSES) + padded[first]) * len(
                _CHAR_CLASSES
            ) + padded[last]
            products = np.tensordot(
                decays / np.linalg.norm(decays), envelopes.take(subsequences, 0), 1
            )
            bounds[indices] = (products**shape.power).sum(axis=1)
    return bounds * _BOUND_SAFETY_FACTOR


def _compute_envelopes(
    landmarks: pa.Array, weights: np.ndarray, shape: KernelConfig
) -> np.ndarray:
    """Return a matrix with one row per (center, first, last) class triple and one column per envelope.

    Only landmarks with positive weights contribute. Similar landmarks give tighter envelopes, so each envelope covers
    an alphabetically contiguous range of them.
    """
    order = pc.sort_indices(landmarks).to_numpy()
    group_weights = np.zeros((_N_ENVELOPES, len(landmarks)))
    for envelope, members in enumerate(
        np.array_split(order[weights[order] > 0], _N_ENVELOPES)
    ):
        group_weights[envelope, members] = weights[members]
    sums = 0
    for indices, code_points in batch_by_length(landmarks, _WORDS_PER_GROUP):
        features = np.zeros((len(indices), *[len(_CHAR_CLASSES)] * 3), np.float32)
        for segment in _WordSegment.cut(code_points % _BOUNDARY_MARKER, shape.decay):
            contexts = (
                counts.reshape(*segment.middles.shape, -1)
                for counts in segment.places(_CHAR_CLASSES)[1:]
            )
            for centers, left, right in zip(segment.middles, *contexts):
                features[np.arange(len(indices)), centers] += (
                    left[:, :, None] * right[:, None, :]
                )
        norms = sum(
            segment.norms() for segment in _WordSegment.cut(code_points, shape.decay)
        )
        sums += np.tensordot(
            group_weights[:, indices] / norms**shape.power,
            math.prod([features] * shape.power),
            1,
        )
    return np.ascontiguousarray(
        sums.reshape(_N_ENVELOPES, -1).T ** (1 / shape.power), np.float32
    )


class _WordSegment:
    """A range of positions in a batch of equal-length words. `middles` holds their code points, one column per word."""

    def __init__(self, context: np.ndarray, positions: np.ndarray, decay: float):
        self._surroundings = context
        self.middles = context[positions]
        distances = np.arange(len(context)) - positions[:, None]
        weights = (decay ** (np.abs(distances) - 1.0)).astype(np.float32)
        self._sides = weights * (distances < 0), weights * (distances > 0)

    @classmethod
    def cut(cls, code_points: np.ndarray, decay: float) -> Iterator[_WordSegment]:
        padded = np.pad(code_points, [(1, 1), (0, 0)], constant_values=_BOUNDARY_MARKER)
        context_size = int(np.log(np.finfo(np.float32).eps) / np.log(decay)) + 1
        for start in range(1, len(padded) - 1, _SEGMENT_LENGTH):
            context_start = max(start - context_size, 0)
            end = min(start + _SEGMENT_LENGTH, len(padded) - 1)
            yield cls(
                padded[context_start : end + context_size],
                np.arange(start, end) - context_start,
                decay,
            )

    def places(self, alphabet: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each position's character and the decayed counts of `alphabet` characters to its left and right."""
        one_hot = (
            (self._surroundings[:, :, None] == alphabet)
            .reshape(len(self._surroundings), -1)
            .astype(np.float32)
        )
        return self.middles.ravel(), *(
            (weights @ one_hot).reshape(-1, len(alphabet)) for weights in self._sides
        )

    def norms(self) -> np.ndarray:
        """Return each word's feature norm over the subsequences centered in this segment."""
        words = self._surroundings.T.copy()
        centers = self.middles.T.copy()
        char_matches = (words[:, :, None] == words[:, None, :]).astype(np.float32)
        left, right = (weights @ char_matches @ weights.T for weights in self._sides)
        return np.sqrt(
            (left * right * (centers[:, :, None] == centers[:, None, :])).sum(
                axis=(1, 2)
            )
        )

    def least_norm(self) -> float:
        """Return the lower bound on `norms`, attained by a word whose subsequences are all distinct."""
        left, right = (np.square(weights).sum(axis=1) for weights in self._sides)
        return float(np.sqrt(left @ right))


def _group_by_character(code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(code_points)
    for indices in np.split(order, run_offsets(code_points[order])[1:-1]):
        yield int(code_points[indices[0]]), indices
