"""Pack tokenized documents into training sequences by solving a cutting-stock problem.

Only the histogram of exact chunk lengths is collected to the driver, where the packing patterns are chosen. Chunks are
then ranked by length in a distributed sort, so each chunk's sequence id can be computed directly from its rank.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    desc,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
    when,
)

from sitecast.functions.columns import quoted, row_hash
from sitecast.llm.arrays import enumerate_rows, lengths_to_offsets, pack_binary_rows
from sitecast.llm.broadcasts import CloudpickleBroadcast
from sitecast.llm.cutting_stock import choose_patterns
from sitecast.llm.encoding import TextEncoder
from sitecast.llm.frames import columns_except, store, with_position
from sitecast.llm.texts import add_text_features

# Token ids compress poorly, so use small row groups to keep read batches small.
_TOKEN_ID_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}


def pack_texts(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_padding: float = 0.015,
) -> DataFrame:
    """Combine `tokenize_and_chunk` and `pack_chunks`, splitting documents only as needed to fill the sequences.

    Initially, only documents longer than a sequence are split. The chunk length is then halved for as long as a perfect
    packing would save more than a `max_padding` fraction of the sequences, as when most documents are just over half a
    sequence long. This is decided from the length histogram alone, so each text is tokenized only once.
    """
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, end_id, sequence_length, True, id_col, text_col
    )
    chunks = store(chunks, options=_TOKEN_ID_WRITE_OPTIONS)
    histogram = _compute_length_histogram(chunks, sequence_length)
    chunk_length = sequence_length
    while (
        plan := _PackingPlan(
            _rechunk_histogram(histogram, chunk_length), sequence_length
        )
    ).padding > max(max_padding, 0):
        chunk_length //= 2
    if chunk_length < sequence_length:
        chunks = _rechunk(chunks, chunk_length)
    return plan.apply(_store_chunks(chunks if with_ids else chunks.drop("ids")))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    piece_length: int = 2048,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text with a `tokenizers` file, append `end_id` and split into chunks of up to `piece_length` ids.

    Returns one row per chunk with the document id, `start`, `length`, `ids_crc32`, the document's `doc_tokens` and,
    if `with_ids` is set, `ids`. All other columns are dropped. Token ids are encoded and checksummed as little-endian
    uint32. A null or empty text yields only `end_id`. Rows are chunked independently, even with duplicate or null ids.
    """
    if piece_length < 1:
        raise ValueError("piece_length must be at least 1")
    encoder = CloudpickleBroadcast(docs.sparkSession, TextEncoder(tokenizer_path))

    def chunk_texts(texts: pa.Array) -> dict[str, pa.Array]:
        ids, offsets = encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        n_tokens = np.diff(offsets) + 1
        n_chunks = -(-n_tokens // piece_length)
        doc_idx, chunk_idx = enumerate_rows(n_chunks)
        lengths = np.minimum(n_tokens[doc_idx] - chunk_idx * piece_length, piece_length)
        packed_ids = pack_binary_rows(ids, lengths_to_offsets(lengths))
        checksums = [zlib.crc32(chunk.as_buffer()) for chunk in packed_ids]
        fields = {
            "start": chunk_idx * piece_length,
            "length": lengths,
            "ids_crc32": checksums,
            "doc_tokens": n_tokens[doc_idx],
        }
        chunks = pa.record_batch(
            fields | {"ids": packed_ids} if with_ids else fields
        ).to_struct_array()
        return {
            "pieces": pa.ListArray.from_arrays(lengths_to_offsets(n_chunks), chunks)
        }

    fields = (
        "start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint"
        + ", ids: binary" * with_ids
    )
    texts = docs.select(quoted(id_col), quoted(text_col)).toDF("id", "text")
    return add_text_features(
        texts, "text", chunk_texts, f"pieces array<struct<{fields}>>"
    ).select(col("id").alias(id_col), inline("pieces"))


def pack_chunks(chunks: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Pack chunks by `length`, adding a zero-based `sequence_id` and an `offset` within the sequence, without gaps.

    Chunks are never split further. Equal-length chunks are ranked by row hash, and adjacent ranks, such as duplicate
    rows, go to different sequences when their pattern is used more than once. Raises `ValueError` if a length is null,
    less than 1 or greater than `sequence_length`.
    """
    stored_chunks = _store_chunks(chunks)
    return _PackingPlan(
        _compute_length_histogram(stored_chunks, sequence_length), sequence_length
    ).apply(stored_chunks)


def _store_chunks(chunks: DataFrame) -> DataFrame:
    chunk_struct = struct(*columns_except(chunks, ["sequence_id", "offset"]))
    df = chunks.select(
        chunk_struct,
        col("length").cast("bigint"),
        row_hash(chunks),
        monotonically_increasing_id(),
    )
    return store(df.toDF("piece", "length", "draw", "serial"))


def _compute_length_histogram(
    chunks: DataFrame, sequence_length: int
) -> dict[int, int]:
    length = col("length")
    histogram = dict(
        chunks.groupBy(when(length.between(1, sequence_length), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {sequence_length}"
        )
    return histogram


def _rechunk_histogram(histogram: Mapping[int, int], piece_length: int) -> Counter:
    """Return the length histogram that `_rechunk` would produce."""
    rechunked = Counter()
    for length, count in histogram.items():
        n_full, remainder = divmod(length - 1, piece_length)
        rechunked[piece_length] += n_full * count
        rechunked[remainder + 1] += count
    return +rechunked


def _rechunk(chunks: DataFrame, piece_length: int) -> DataFrame:
    exploded = chunks.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {piece_length}L)) AS _skipped"
    )
    ids = expr(f"substring(ids, 4 * _skipped + 1, {4 * piece_length})")
    span_cols = {
        "start": expr("start + _skipped"),
        "length": expr(f"least(length - _skipped, {piece_length})"),
    }
    return exploded.withColumns(span_cols | {"ids_crc32": crc32(ids), "ids": ids}).drop(
        "_skipped"
    )


class _PackingPlan:
    """Packing patterns for a length histogram, and the fraction of sequences that a perfect packing would save."""

    def __init__(self, histogram: Mapping[int, int], sequence_length: int):
        lengths, self._demands = (
            np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
        )
        self._patterns, self._uses = choose_patterns(
            lengths, self._demands, sequence_length
        )
        min_sequences = -(-(lengths @ self._demands) // sequence_length)
        self.padding = (self._uses.sum() - min_sequences) / max(self._uses.sum(), 1)

    def apply(self, chunks: DataFrame) -> DataFrame:
        ranked = with_position(chunks, "length", "draw", "serial")
        sequence_id = _sequence_id_at(
            col("position"), self._demands, self._patterns, self._uses
        )
        end_offset = F.sum("length").over(
            Window.partitionBy("sequence_id").orderBy(desc("position"))
        )
        assigned = ranked.withColumn("sequence_id", sequence_id)
        return assigned.select(
            "piece.*", "sequence_id", (end_offset - col("length")).alias("offset")
        )


def _sequence_id_at(
    position: Column,
    demands: np.ndarray,
    patterns: np.ndarray,
    pattern_counts: np.ndarray,
) -> Column:
    """Map a chunk's sorted position to its sequence id. Chunks of each length fill the patterns' slots in order."""
    length_idx, pattern_idx = np.nonzero(patterns.T)
    slot_offsets = lengths_to_offsets(
        patterns[pattern_idx, length_idx] * pattern_counts[pattern_idx]
    )
    starts = slot_offsets[:-1] - slot_offsets[np.searchsorted(length_idx, length_idx)]
    length_idx, pattern_idx, starts = np.array([length_idx, pattern_idx, starts])[
        :, starts < demands[length_idx]
    ]
    first_position = lengths_to_offsets(demands)[length_idx] + starts
    first_sequence = lengths_to_offsets(pattern_counts)[pattern_idx]
    n_sequences = pattern_counts[pattern_idx]

    @arrow_udf("bigint")
    def lookup_sequence_ids(positions: pa.Array) -> pa.Array:
        ranks = positions.to_numpy()
        range_idx = np.searchsorted(first_position, ranks, "right") - 1
        return pa.array(
            first_sequence[range_idx]
            + (ranks - first_position[range_idx]) % n_sequences[range_idx]
        )

    return lookup_sequence_ids(position)
