from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sitecast.llm import blocks, packets
from sitecast.llm.arrays import mix64
from sitecast.llm.packets import RoutingPlan
from tests.llm.corpora import make_numbered_documents

N_BLOCKS = 240


@pytest.mark.parametrize(
    ("max_direct", "busiest"),
    [(1000, range(N_BLOCKS, N_BLOCKS + 1)), (1, range(N_BLOCKS // 3))],
)
def test_key_counts_are_exact_and_relays_reduce_hot_key_skew(
    spark, monkeypatch, max_direct, busiest
):
    rng = random.Random(9)
    block_keys = [[0, *rng.choices(range(1, 900), k=12)] for _ in range(N_BLOCKS)]
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1)
    monkeypatch.setattr(blocks, "BUCKET_BYTES", 800)
    monkeypatch.setattr(packets, "MAX_DIRECT_BUCKETS", max_direct)
    packet_counts = []
    original_by_bucket = packets._by_bucket

    def by_bucket_spy(packets_df, routes):
        packet_counts.extend(
            row["count"] for row in packets_df.groupBy("bucket").count().collect()
        )
        return original_by_bucket(packets_df, routes)

    def count_keys(rows):
        keys = np.array(" ".join(rows["text"].to_pylist()).split(), np.uint64)
        return np.unique(mix64(keys), return_counts=True)

    def build_totals_table(_, rows, totals):
        return pa.table(
            {
                "key": count_keys(rows)[0].view(np.int64),
                "total": totals.astype(np.int64),
            }
        )

    monkeypatch.setattr(packets, "_by_bucket", by_bucket_spy)
    stored_blocks = blocks.store_blocks(
        make_numbered_documents(spark, [" ".join(map(str, row)) for row in block_keys]),
        "text",
    )
    totals_df = blocks.map_blocks_with_responses(
        stored_blocks,
        [blocks.aggregate_key_counts(stored_blocks, count_keys)],
        build_totals_table,
        "key bigint, total bigint",
    )
    expected = Counter(
        mix64(np.array(block_keys, np.uint64)).view(np.int64).ravel().tolist()
    )
    assert set(map(tuple, totals_df.collect())) == set(expected.items())
    assert max(packet_counts) in busiest


def test_routes_equal_keys_to_same_bucket_with_few_packets_at_scale():
    routes = RoutingPlan.to(10**14 // blocks.BUCKET_BYTES)
    keys = np.sort(mix64(np.arange(500_000, dtype=np.uint64)))
    relays, buckets = set(), set()
    for block in range(0, 100 << 33, 1 << 33):
        address, _ = routes.from_block(block).address(keys)
        assert len(address["bucket"]) < len(keys) / 100
        relays.add(relay := address["bucket"][-1])
        buckets.update(routes.from_relay(relay).address(mix64(keys[-1:]))[0]["bucket"])
    assert (
        len(relays) > 90
        and len(buckets) == 1
        and max(relays | buckets) < routes.n_buckets
    )
