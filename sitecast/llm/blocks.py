"""Store documents in compressed, size-bounded blocks and compute corpus-wide counts of their keys.

Documents are persisted once. Each block deduplicates its keys and requests their counts from buckets; see `packets`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from sitecast.llm.arrays import mix64, pack_binary_rows, unpack
from sitecast.llm.frames import WIDE_ROW_WRITE_OPTIONS, store
from sitecast.llm.packets import (
    ALL_BITS,
    Hop,
    MergedPackets,
    RoutingPlan,
    compute_packet_responses,
)
from sitecast.llm.texts import limit_arrow_batch_size, slice_by_bytes

# Bytes of text per block and per bucket. These only control the size of each unit of work.
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20

# Within a bucket, keys are truncated to this many bytes. Bucket size is independent of corpus size, so at any scale
# about one key in a million collides and shares its count. Relays receive full keys because they must reroute them.
_KEY_BYTES = 5
_WHOLE_KEY_BYTES = 8


@dataclass(frozen=True)
class Blocks:
    """Persisted documents: a table of `block` ids and Arrow-encoded `rows`."""

    table: DataFrame
    n_docs: int
    routes: RoutingPlan


def store_blocks(docs: DataFrame, text_col: str, folder: str | None = None) -> Blocks:
    """Persist documents in blocks as they are read, without a shuffle. A document is never split across blocks."""
    limit_arrow_batch_size(docs.sparkSession)
    block_bytes = BLOCK_BYTES

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            for row_slice in slice_by_bytes(batch[text_col], block_bytes):
                rows = batch[row_slice]
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                    writer.write_batch(rows)
                encoded = sink.getvalue().to_pybytes()
                yield pa.record_batch(
                    {
                        "rows": [encoded],
                        "n_docs": [len(rows)],
                        "n_bytes": [rows[text_col].nbytes],
                    }
                )

    encoded = docs.mapInArrow(
        encode_blocks, "rows binary, n_docs bigint, n_bytes bigint"
    )
    stored = store(
        encoded.withColumn("block", monotonically_increasing_id()),
        folder,
        WIDE_ROW_WRITE_OPTIONS,
    )
    n_docs, n_bytes = stored.selectExpr(
        "coalesce(sum(n_docs), 0)", "coalesce(sum(n_bytes), 0)"
    ).first()
    n_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism, -(-n_bytes // BUCKET_BYTES)
    )
    return Blocks(stored.select("block", "rows"), n_docs, RoutingPlan.to(n_buckets))


def aggregate_key_counts(
    blocks: Blocks,
    count_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    folder: str | None = None,
) -> DataFrame:
    """Return responses with each key's global count. `count_keys` returns a block's sorted distinct keys and counts."""
    routes = blocks.routes
    key_bytes = _WHOLE_KEY_BYTES if routes.is_relayed else _KEY_BYTES

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                yield _build_count_packets(
                    routes.from_block(block_id),
                    *count_keys(_decode_block(rows)),
                    key_bytes,
                )

    packets = blocks.table.mapInArrow(
        emit_packets, "sender bigint, bucket bigint, keys binary, counts binary"
    )
    return compute_packet_responses(
        packets, routes, _compute_entry_totals, _merge_counts, folder
    )


def map_blocks_with_responses(
    blocks: Blocks,
    responses: list[DataFrame],
    func: Callable[..., pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Call `func(block, rows, *values)` for each block, passing its values from each response table in key order."""
    n_tables = len(responses)
    all_responses = responses[0].withColumn("origin", lit(0))
    for table_idx in range(1, n_tables):
        all_responses = all_responses.unionByName(
            responses[table_idx].withColumn("origin", lit(table_idx))
        )

    def process_block(block: pa.Table, packets: pa.Table) -> pa.Table:
        packets = packets.sort_by([("origin", "ascending"), ("bucket", "ascending")])
        values, offsets = unpack(packets["answer"], np.uint32)
        split_offsets = offsets[
            np.searchsorted(packets["origin"].to_numpy(), np.arange(1, n_tables))
        ]
        return func(
            block["block"][0].as_py(),
            _decode_block(block["rows"][0]),
            *np.split(values, split_offsets),
        )

    return (
        blocks.table.groupBy("block")
        .cogroup(all_responses.groupBy("sender"))
        .applyInArrow(process_block, schema)
    )


def _build_count_packets(
    hop: Hop, keys: np.ndarray, counts: np.ndarray, key_bytes: int
) -> pa.RecordBatch:
    routing_cols, offsets = hop.address(keys)
    truncated_keys = (
        keys.astype("<u8")
        .view(np.uint8)
        .reshape(-1, _WHOLE_KEY_BYTES)[:, :key_bytes]
        .ravel()
    )
    payload_cols = {
        "keys": pack_binary_rows(truncated_keys, offsets * key_bytes),
        "counts": pack_binary_rows(counts.astype(np.uint32), offsets),
    }
    return pa.record_batch(routing_cols | payload_cols)


def _sum_by_key(packets: pa.Table, key_bytes: int) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct rehashed keys, their totals, each entry's index into them, and the packet offsets."""
    counts, offsets = unpack(packets["counts"], np.uint32)
    keys = np.zeros((len(counts), _WHOLE_KEY_BYTES), np.uint8)
    keys[:, :key_bytes] = unpack(packets["keys"])[0].reshape(-1, key_bytes)
    distinct_keys, inverse_idx = np.unique(
        mix64(keys.view("<u8").ravel()), return_inverse=True
    )
    return (
        distinct_keys,
        np.minimum(np.bincount(inverse_idx, counts), ALL_BITS),
        inverse_idx,
        offsets,
    )


def _compute_entry_totals(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    _, totals, inverse_idx, offsets = _sum_by_key(packets, _KEY_BYTES)
    return totals[inverse_idx], offsets


def _merge_counts(packets: pa.Table, hop: Hop) -> MergedPackets:
    keys, totals, inverse_idx, offsets = _sum_by_key(packets, _WHOLE_KEY_BYTES)
    return MergedPackets(
        pa.table(_build_count_packets(hop, keys, totals, _KEY_BYTES)),
        inverse_idx,
        offsets,
    )


def _decode_block(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        rows.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
