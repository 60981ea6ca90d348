"""Depth-limited two-stage suffix sorting, based on Itoh and Tanaka (1999) and Ko and Aluru (2003)."""

from __future__ import annotations

import numpy as np

from sitecast.llm.arrays import sliding_uint64, lengths_to_offsets, run_offsets


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return all positions of a byte array, sorted by the first `depth` bytes of their suffixes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They fill the end of their first
    byte's bucket, and a single scan over the buckets induces the position of each L-type suffix from its successor.
    """
    order = np.empty(len(text), np.int64)
    if len(text) == 0:
        return order
    s_suffixes = _radix_sort_suffixes(text, np.flatnonzero(_s_type_mask(text)), depth)
    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    s_starts = bucket_offsets[1:] - np.bincount(text[s_suffixes], minlength=256)
    _append_to_buckets(order, s_starts.copy(), s_suffixes, text)

    next_free = bucket_offsets[:-1].copy()
    _append_to_buckets(order, next_free, np.array([len(text) - 1]), text)
    prev_bytes = np.concatenate([[-1], text[:-1]]).astype(np.int16)
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_pos = bucket_offsets[byte]
        # Within a run of identical bytes, suffixes are induced into the bucket currently being scanned.
        while next_free[byte] < s_starts[byte]:
            successors = order[scan_pos : next_free[byte]]
            scan_pos = next_free[byte]
            induced = successors[prev_bytes[successors] == byte] - 1
            next_free[byte] += len(induced)
            order[scan_pos : next_free[byte]] = induced
        successors = order[bucket_offsets[byte] : bucket_offsets[byte + 1]]
        _append_to_buckets(
            order, next_free, successors[prev_bytes[successors] > byte] - 1, text
        )
    return order


def lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, capped at `depth` bytes; 0 for the first."""
    words = sliding_uint64(text, beyond=depth)
    lcp = np.zeros(len(suffixes), np.int64)
    matching = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        diff_bits = (
            words[suffixes[matching] + offset] ^ words[suffixes[matching - 1] + offset]
        )
        lcp[matching] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        matching = matching[diff_bits == 0]
    min_lengths = len(text) - np.maximum(suffixes, np.roll(suffixes, 1))
    return np.minimum(lcp, np.minimum(min_lengths, depth))


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those whose leading run of identical bytes is followed by a larger byte."""
    runs = run_offsets(text)
    values = text[runs[:-1]]
    return np.repeat(np.append(values[:-1] < values[1:], False), np.diff(runs))


def _radix_sort_suffixes(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """MSD radix sort the suffixes a few bytes per pass, refining only the groups that are still tied."""
    words = sliding_uint64(text, ">", beyond=depth)
    # Start shortest first, so stable sorts keep an exhausted suffix ahead of one that continues with zero bytes.
    suffixes = suffixes[::-1].copy()
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        bits = (64 - int(group_ids[-1]).bit_length()) // 8 * 8
        keys = (group_ids << bits) | (words[suffixes[tied] + offset] >> (64 - bits))
        order = np.argsort(keys, kind="stable")
        suffixes[tied] = suffixes[tied[order]]
        sizes = np.diff(run_offsets(keys[order]))
        tied = tied[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        group_ids = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        offset = offset + bits // 8
    return suffixes


def _append_to_buckets(
    order: np.ndarray, next_free: np.ndarray, suffixes: np.ndarray, text: np.ndarray
) -> None:
    """Append suffixes to their first-byte buckets in input order, updating `order` and `next_free` in place."""
    first_bytes = text[suffixes]
    counts = np.bincount(first_bytes, minlength=256)
    slots = np.repeat(next_free - lengths_to_offsets(counts)[:-1], counts) + np.arange(
        len(suffixes)
    )
    order[slots] = suffixes[np.argsort(first_bytes, kind="stable")]
    next_free += counts
