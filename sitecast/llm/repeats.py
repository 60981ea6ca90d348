"""Exact substring deduplication across documents, using suffix arrays.

A *window* is `min_length` consecutive bytes of one document. Its *anchor* (minimizer) is the smallest hash among its
shorter substrings, so equal windows have equal anchors, and adjacent windows usually share one. A *fragment* is the
bytes of a run of windows with the same anchor. Partitioning fragments by anchor splits the corpus's suffix array into
independent shards:

1. Anchors are counted over the corpus. A fragment whose anchor occurs once cannot be a repeat and is not shuffled.
2. Each shard sorts the suffixes of its fragments. Adjacent suffixes with a common prefix of `min_length` are equal
   windows, and all but those of the earliest document are repeats.
3. Each fragment's repeat bitmask, one bit per window, is returned to its block, which removes the covered bytes.

Fragments are deduplicated before the shuffle. To avoid skew from common phrases, the windows of a hot anchor are
partitioned individually by their own hashes. Hashes are used only for partitioning; matches are compared byte by byte.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from sitecast.functions.columns import quoted
from sitecast.llm import arrays
from sitecast.llm.blocks import (
    map_blocks_with_responses,
    store_blocks,
    aggregate_key_counts,
)
from sitecast.llm.frames import columns_except
from sitecast.llm.packets import (
    ALL_BITS,
    SETTLED,
    Hop,
    MergedPackets,
    compute_packet_responses,
)
from sitecast.llm.suffix_sort import lcp_array, suffix_array
from sitecast.llm.texts import find_masked_runs

# An anchor with more fragments than this is a hot key and is spread over all shards. Affects the plan, not the result.
CROWDED_ANCHOR = 40_000

# A repeat bitmask has one bit for each window of a fragment.
_MAX_WINDOWS = 32
# Batch sizes for hashing and sorting, chosen to fit the CPU cache.
_HASHED_AT_ONCE = 1 << 15
_SORTED_AT_ONCE = 1 << 12

_PACKET_SCHEMA = "sender bigint, bucket bigint, keys binary, n_windows binary, owners binary, content binary"
_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least `min_length` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns every row with its text replaced by `n_bytes`, the maximal removed byte ranges `spans` (end exclusive) and
    the remaining bytes `kept`. Matches are found in the original input and never cross document boundaries. With
    `whole_characters`, a character is removed if any of its bytes is, so that `kept` is valid UTF-8.

    A null text has 0 bytes and stays null; a text shorter than `min_length` is unchanged. Rows with the same id, such
    as duplicate rows, are not deduplicated against each other. A null id is treated as the largest possible id. Texts
    are never truncated, and a task needs about twenty times a text's size in memory to process it.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    result_type = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_cols = columns_except(docs, [text_col, *result_type.names])
    owner = coalesce(col(quoted(id_col)).cast("bigint"), lit(np.iinfo(np.int64).max))
    rows = docs.select(owner, col(quoted(text_col)).cast("binary"), *passthrough_cols)
    rows = rows.toDF(
        "owner", "text", *(f"carried_{n}" for n in range(len(passthrough_cols)))
    )
    blocks = store_blocks(rows, "text")
    routes = blocks.routes
    skew_threshold = CROWDED_ANCHOR

    def count_anchors(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            _split_into_fragments(rows, min_length).key, return_counts=True
        )

    def build_packets(
        block: int, rows: pa.RecordBatch, anchor_counts: np.ndarray
    ) -> pa.Table:
        return _BlockPayload(
            rows, anchor_counts, min_length, skew_threshold
        ).parts.packets(routes.from_block(block))

    def deduplicate_block(
        _: int, rows: pa.RecordBatch, anchor_counts: np.ndarray, bitmasks: np.ndarray
    ) -> pa.Table:
        repeat_starts = _BlockPayload(
            rows, anchor_counts, min_length, skew_threshold
        ).repeated_windows(bitmasks)
        return _remove_repeated_spans(rows, repeat_starts, min_length, whole_characters)

    counts = aggregate_key_counts(blocks, count_anchors)
    packets = map_blocks_with_responses(blocks, [counts], build_packets, _PACKET_SCHEMA)
    find_repeats = partial(_find_shard_repeats, length=min_length)
    merge = partial(_merge_fragments, length=min_length)
    bitmasks = compute_packet_responses(packets, routes, find_repeats, merge)
    result = map_blocks_with_responses(
        blocks,
        [counts, bitmasks],
        deduplicate_block,
        StructType(rows.schema.fields[2:] + result_type.fields),
    )
    return result.toDF(*docs.select(*passthrough_cols).columns, *result_type.names)


class _Fragments(NamedTuple):
    """Runs of at most 32 windows in a byte array, with their partition keys and document ids."""

    start: np.ndarray
    n_windows: np.ndarray
    key: np.ndarray
    owner: np.ndarray

    def take(self, indices: np.ndarray | slice) -> _Fragments:
        return _Fragments(*(column[indices] for column in self))


class _DeduplicatedFragments:
    """The `distinct` fragments, sorted by key, each assigned to the earliest document that contains it.

    `slots` maps each input fragment to its index in `distinct`. A copy in a later document is marked `SETTLED`, since
    all its windows are already known to be repeats.
    """

    def __init__(self, data: np.ndarray, fragments: _Fragments, length: int):
        self._length = length
        width = length + _MAX_WINDOWS
        order = np.argsort(fragments.key, kind="stable")
        table = sliding_window_view(
            np.concatenate([data, np.zeros(width, np.uint8)]), width
        )[fragments.start[order]]
        self._in_fragment = (
            np.arange(width) < np.arange(_MAX_WINDOWS + 1)[:, None] + length - 1
        )
        table *= self._in_fragment[fragments.n_windows[order]]
        table[:, -1] = fragments.n_windows[order]
        encoded = pa.Array.from_buffers(
            pa.binary(width), len(table), [None, pa.py_buffer(table.ravel())]
        )
        encoded = encoded.dictionary_encode()
        slots = np.empty(len(order), np.int64)
        slots[order] = encoded.indices.to_numpy()

        distinct_idx = np.empty(len(encoded.dictionary), np.int64)
        distinct_idx[encoded.indices.to_numpy()] = np.arange(len(order))
        self._table = table[distinct_idx]
        self.distinct = fragments.take(order[distinct_idx])
        np.minimum.at(self.distinct.owner, slots, fragments.owner)
        self.slots = np.where(
            fragments.owner > self.distinct.owner[slots], SETTLED, slots
        )

    def content(self, selection: slice = slice(None)) -> np.ndarray:
        """Return the concatenated bytes of the selected distinct fragments."""
        return self._table[selection][
            self._in_fragment[self.distinct.n_windows[selection]]
        ]

    def spread(self, bitmasks: np.ndarray) -> np.ndarray:
        """Map the repeat bitmasks of the distinct fragments back to all input fragments."""
        return np.append(bitmasks, ALL_BITS)[self.slots]

    def packets(self, hop: Hop) -> pa.Table:
        """Serialize the distinct fragments into packets for the shuffle."""
        distinct = self.distinct
        address, offsets = hop.address(distinct.key)
        contents = arrays.pack_binary_rows(
            self.content(), _byte_offsets(distinct.n_windows, self._length)[offsets]
        ).to_pylist()
        payload = {
            "keys": arrays.pack_binary_rows(distinct.key.astype(np.uint32), offsets),
            "n_windows": arrays.pack_binary_rows(
                distinct.n_windows.astype(np.uint8), offsets
            ),
            "owners": arrays.pack_binary_rows(distinct.owner, offsets),
            # Use zstd because Spark's dictionary-only compression performs poorly on unrelated fragments.
            "content": pa.array(
                map(zstandard.ZstdCompressor(level=1).compress, contents), pa.binary()
            ),
        }
        return pa.table(address | payload)


class _BlockPayload:
    """The fragments that a block sends to the shards. Rebuilt deterministically to decode the returned bitmasks."""

    def __init__(
        self,
        rows: pa.RecordBatch,
        anchor_counts: np.ndarray,
        length: int,
        skew_threshold: int,
    ):
        data = arrays.unpack(rows["text"])[0]
        fragments = _split_into_fragments(rows, length)
        anchors, anchor_idx = np.unique(fragments.key, return_inverse=True)
        self._shared = fragments.take(anchor_counts[anchor_idx] > 1)
        self._copies = _DeduplicatedFragments(data, self._shared, length)

        distinct = self._copies.distinct
        is_hot = np.isin(distinct.key, anchors[anchor_counts > skew_threshold])
        self._whole, self._shift = arrays.enumerate_rows(
            np.where(is_hot, distinct.n_windows, 1)
        )
        self._is_single = is_hot[self._whole]
        parts = distinct.take(self._whole)
        parts.start[:] += self._shift
        parts.n_windows[self._is_single] = 1
        parts.key[self._is_single] = arrays.mix64(
            _hash_windows(
                arrays.sliding_uint64(data), parts.start[self._is_single], length
            )
        )
        self.parts = _DeduplicatedFragments(data, parts, length)

    def repeated_windows(self, bitmasks: np.ndarray) -> np.ndarray:
        """Return the start offsets, within the block's text, of windows that occur in an earlier document."""
        part_masks = self.parts.spread(bitmasks)
        part_masks[self._is_single] &= 1
        distinct_masks = np.bincount(self._whole, part_masks << self._shift).astype(
            np.uint32
        )
        fragment_masks = self._copies.spread(distinct_masks) & (
            ALL_BITS >> (_MAX_WINDOWS - self._shared.n_windows)
        )
        bits = np.flatnonzero(
            np.unpackbits(
                fragment_masks.astype("<u4").view(np.uint8), bitorder="little"
            ).view(bool)
        )
        return self._shared.start[bits // _MAX_WINDOWS] + bits % _MAX_WINDOWS


def _split_into_fragments(rows: pa.RecordBatch, length: int) -> _Fragments:
    """Split a block into fragments keyed by anchor, so that each window belongs to exactly one fragment."""
    data, offsets = arrays.unpack(rows["text"])
    words = arrays.sliding_uint64(data)
    n_windows = max(len(data) - length + 1, 0)
    n_hashes = min(length, length // 2 + 2, _MAX_WINDOWS)
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[offsets] = is_run_start[window_ends] = is_run_start[
        ::_HASHED_AT_ONCE
    ] = True

    anchors = [np.empty(0, np.uint64)]
    for start in range(0, n_windows, _HASHED_AT_ONCE):
        end = min(start + _HASHED_AT_ONCE, n_windows)
        min_hashes = _sliding_min(
            _hash_windows(
                words, slice(start, end + n_hashes - 1), length - n_hashes + 1
            ),
            n_hashes,
        )
        is_run_start[start + 1 : end] |= min_hashes[1:] != min_hashes[:-1]
        anchors.append(min_hashes[is_run_start[start:end]])

    starts = np.flatnonzero(is_run_start[:n_windows])
    doc_idx = np.repeat(np.arange(len(rows)), np.diff(np.searchsorted(starts, offsets)))
    sizes = np.where(
        starts < window_ends[doc_idx], np.diff(starts, append=n_windows), 0
    )
    run_idx, part_idx = arrays.enumerate_rows(-(-sizes // _MAX_WINDOWS))
    shift = part_idx * _MAX_WINDOWS
    keys = arrays.mix64(np.concatenate(anchors)[run_idx])
    owners = rows["owner"].to_numpy()[doc_idx[run_idx]]
    return _Fragments(
        starts[run_idx] + shift,
        np.minimum(sizes[run_idx] - shift, _MAX_WINDOWS),
        keys,
        owners,
    )


def _decode_fragments(
    packets: pa.Table, length: int
) -> tuple[_DeduplicatedFragments, np.ndarray]:
    """Decode packets into deduplicated fragments with rehashed keys. Also return each packet's fragment offset."""
    keys, offsets = arrays.unpack(packets["keys"], np.uint32)
    n_windows = arrays.unpack(packets["n_windows"])[0].astype(np.int64)
    owners = arrays.unpack(packets["owners"], np.int64)[0]
    received = _Fragments(
        _byte_offsets(n_windows, length)[:-1],
        n_windows,
        arrays.mix64(keys.astype(np.uint64)),
        owners,
    )
    content = b"".join(
        map(zstandard.ZstdDecompressor().decompress, packets["content"].to_pylist())
    )
    return (
        _DeduplicatedFragments(np.frombuffer(content, np.uint8), received, length),
        offsets,
    )


def _merge_fragments(packets: pa.Table, hop: Hop, length: int) -> MergedPackets:
    deduplicated, offsets = _decode_fragments(packets, length)
    return MergedPackets(deduplicated.packets(hop), deduplicated.slots, offsets)


def _find_shard_repeats(
    packets: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the repeat bitmasks for one bucket, building suffix arrays in small batches that never split a key."""
    deduplicated, offsets = _decode_fragments(packets, length)
    key_offsets = arrays.run_offsets(deduplicated.distinct.key)
    bitmasks = np.empty(key_offsets[-1], np.uint32)
    for key_slice in arrays.row_slices(key_offsets, _SORTED_AT_ONCE):
        batch = slice(key_offsets[key_slice.start], key_offsets[key_slice.stop])
        bitmasks[batch] = _find_repeats(
            deduplicated.content(batch), deduplicated.distinct.take(batch), length
        )
    return deduplicated.spread(bitmasks), offsets


def _find_repeats(text: np.ndarray, fragments: _Fragments, length: int) -> np.ndarray:
    """For each fragment concatenated in `text`, return a bitmask of its windows that occur in an earlier document."""
    fragment_idx, shift = arrays.enumerate_rows(fragments.n_windows)
    window_idx = np.full(len(text), -1, np.int32)
    window_idx[_byte_offsets(fragments.n_windows, length)[fragment_idx] + shift] = (
        np.arange(len(fragment_idx))
    )
    suffixes = suffix_array(text, length)
    suffixes = suffixes[window_idx[suffixes] >= 0]
    fragment_idx = fragment_idx[window_idx[suffixes]]
    shift = shift[window_idx[suffixes]]

    is_group_start = lcp_array(text, suffixes, length) < length
    owners = fragments.owner[fragment_idx]
    min_owners = np.minimum.reduceat(owners, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return np.bincount(fragment_idx, (min_owners < owners) << shift)


def _remove_repeated_spans(
    rows: pa.RecordBatch, repeat_starts: np.ndarray, length: int, whole_characters: bool
) -> pa.Table:
    """Remove the windows at `repeat_starts` from a block and return its passthrough and result columns."""
    data, offsets = arrays.unpack(rows["text"])
    is_original = np.ones(len(data) + length - 1, bool)
    is_original[repeat_starts + length - 1] = False
    is_removed = ~_sliding_min(is_original, length)
    if whole_characters:
        is_continuation = (data[1:] & 0xC0) == 0x80
        for _ in range(3):
            is_removed[:-1] |= is_removed[1:] & is_continuation
            is_removed[1:] |= is_removed[:-1] & is_continuation

    starts, ends, span_offsets = find_masked_runs(is_removed, offsets)
    remaining = arrays.pack_binary_rows(
        data[~is_removed],
        offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
    )
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    results = {
        "n_bytes": np.diff(offsets),
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": pc.if_else(rows["text"].is_valid(), remaining, None),
    }
    return pa.table({name: rows[name] for name in rows.column_names[2:]} | results)


def _byte_offsets(n_windows: np.ndarray, length: int) -> np.ndarray:
    return arrays.lengths_to_offsets(n_windows + length - 1)


def _hash_windows(
    words: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the `length` bytes at each start offset."""
    hashes = arrays.GOLDEN_RATIO_64
    for pos in range(0, length, 8):
        word = words[pos:][starts]
        hashes = (
            hashes ^ (word if pos + 8 <= length else word << 8 * (pos + 8 - length))
        ) * arrays.GOLDEN_RATIO_64
        hashes ^= hashes >> 29
    return hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding minimum over `width` values, computed by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
