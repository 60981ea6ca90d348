"""TF-IDF profiles of word shingles, their weighted MinHash signatures and their weighted Jaccard similarity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitecast.llm import arrays
from sitecast.llm.texts import NOT_SPACE, find_masked_runs

# A profile is a sparse vector: an array of these entries with unique keys.
PROFILE_DTYPE = np.dtype([("key", "<u8"), ("weight", "<f4")])

_SAMPLING_BATCH_SIZE = 128
# The two multipliers of MurmurHash3's 32-bit finaliser.
_MURMUR_FACTORS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)


class ShingleCounts(NamedTuple):
    """The frequency of each shingle in each text, sorted by shingle key."""

    key: np.ndarray
    text: np.ndarray
    frequency: np.ndarray


def count_shingles(texts: pa.Array, width: int) -> ShingleCounts:
    """Count the 64-bit hashes of every `width` consecutive lower-cased words. A shorter text is one shingle."""
    data, offsets = arrays.unpack(pc.utf8_lower(texts))
    starts, ends, word_offsets = find_masked_runs(NOT_SPACE[data], offsets)
    n_words = np.diff(word_offsets)
    word_hashes = np.insert(
        _hash_words(data, starts, ends), np.repeat(word_offsets[1:], width - 1), 0
    )
    n_starts = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_starts, np.uint64)
    for pos in range(width):
        hashes = hashes * arrays.GOLDEN_RATIO_64 + word_hashes[pos : pos + n_starts]

    text_idx, pos = arrays.enumerate_rows(
        np.where(n_words < width, n_words > 0, n_words - width + 1)
    )
    keys = arrays.mix64(hashes[word_offsets[text_idx] + text_idx * (width - 1) + pos])
    order = np.argsort(keys, kind="stable")
    keys, text_idx = keys[order], text_idx[order]
    runs = arrays.run_offsets(keys, text_idx)
    return ShingleCounts(keys[runs[:-1]], text_idx[runs[:-1]], np.diff(runs))


def weighted_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the weighted Jaccard similarity: the sum of per-key minimum weights over the sum of maximum weights."""
    _, left_idx, right_idx = np.intersect1d(
        left["key"], right["key"], assume_unique=True, return_indices=True
    )
    intersection = np.minimum(left["weight"][left_idx], right["weight"][right_idx]).sum(
        dtype=float
    )
    return intersection / (
        left["weight"].sum(dtype=float)
        + right["weight"].sum(dtype=float)
        - intersection
    )


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two profiles collide on a sample with a probability equal to their weighted Jaccard similarity. A shingle's random
    variables are derived from its key, so no lookup table is needed.
    """

    def __init__(self, n_samples: int, seed: int):
        self._factors = (
            np.random.default_rng(seed).integers(
                0, 2**32, (2, 5, n_samples, 1), np.uint32
            )
            | 1
        )
        self._samples = np.arange(n_samples)

    def signature(self, profile: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: for each sample, a hash of the selected shingle and its weight level."""
        min_rank = np.full(len(self._samples), np.inf)
        signature = np.zeros(len(self._samples), np.uint64)
        for start in range(0, len(profile), _SAMPLING_BATCH_SIZE):
            batch = profile[start : start + _SAMPLING_BATCH_SIZE]
            uniform = self._uniforms(batch["key"])
            step = -np.log(uniform[0] * uniform[1])
            scale = -np.log(uniform[2] * uniform[3])
            phase = uniform[4]
            level = np.floor(np.log(batch["weight"]) / step + phase)
            rank = np.log(scale) - step * (level - phase + 1)

            min_idx = rank.argmin(axis=1)
            rank = rank[self._samples, min_idx]
            level = level[self._samples, min_idx].astype(np.int64).view(np.uint64)
            signature = np.where(
                rank < min_rank,
                batch["key"][min_idx] + level * arrays.GOLDEN_RATIO_64,
                signature,
            )
            min_rank = np.minimum(min_rank, rank)
        return signature

    def _uniforms(self, keys: np.ndarray) -> np.ndarray:
        """Five numbers strictly between 0 and 1 for each sample and key."""
        bits = keys.astype(np.uint32) * self._factors[0]
        bits += (keys >> 32).astype(np.uint32) * self._factors[1]
        for shift, factor in zip((16, 13), _MURMUR_FACTORS):
            bits ^= bits >> shift
            bits *= factor
        bits >>= 8
        bits |= 1
        return np.multiply(bits, np.float32(2**-24), dtype=np.float32)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of all its eight-byte chunks, each salted with its position."""
    n_chunks = (ends - starts + 7) // 8
    word_idx, chunk_idx = arrays.enumerate_rows(n_chunks)
    chunk_starts = starts[word_idx] + 8 * chunk_idx
    remaining = (ends[word_idx] - chunk_starts).view(np.uint64)
    chunks = arrays.sliding_uint64(data)[chunk_starts] << 8 * (
        8 - np.minimum(remaining, 8)
    )
    return arrays.reduce_rows(
        arrays.mix64(chunks + remaining * arrays.GOLDEN_RATIO_64),
        arrays.lengths_to_offsets(n_chunks),
    )
