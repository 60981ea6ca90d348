"""Batched lookups for keys too numerous to shuffle as one row each, such as every shingle of every document.

Each block of documents packs its distinct keys into packets and sends them to the buckets that own their hash ranges.
A bucket responds to each packet in entry order, so responses need to include neither keys nor positions.

In a very large corpus, each packet would contain a single key, and a hot key present in every block would skew its
bucket. In that case blocks are salted into groups, and a *relay* for each salt and hash range merges duplicate entries
before forwarding them. This limits the fan-in of any relay or bucket to about the square root of the number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sitecast.llm.arrays import mix64, pack_binary_rows, run_offsets, unpack
from sitecast.llm.frames import store
from sitecast.sources.scratch import short_lived_folder

# Above this bucket count, packets are routed through relays. This affects the execution plan but not the results.
MAX_DIRECT_BUCKETS = 1 << 14

# Sentinel slot for entries that a relay does not forward. Their response has all bits set.
SETTLED = -1
ALL_BITS = np.uint32(2**32 - 1)

_MAX_TASKS = 500_000
_ANSWER_SCHEMA = "sender bigint, bucket bigint, answer binary"


class Hop(NamedTuple):
    """A sender and the contiguous range of buckets or relays across which it partitions its keys."""

    sender: int
    first_bucket: int
    n_buckets: int

    def address(self, keys: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Partition sorted 64-bit keys into packets, returning their `sender`, `bucket` and offsets into `keys`."""
        buckets = self.first_bucket + (
            (keys >> 32) * np.uint64(self.n_buckets) >> 32
        ).astype(np.int64)
        offsets = run_offsets(buckets)
        return {
            "sender": np.full(len(offsets) - 1, self.sender),
            "bucket": buckets[offsets[:-1]],
        }, offsets


@dataclass(frozen=True)
class RoutingPlan:
    """The fan-out of each sender and whether packets are routed through relays (one relay per bucket)."""

    fan_out: int
    is_relayed: bool

    @classmethod
    def to(cls, n_buckets: int) -> RoutingPlan:
        """Create a routing plan with at least `n_buckets` buckets."""
        return (
            cls(n_buckets, False)
            if n_buckets <= MAX_DIRECT_BUCKETS
            else cls(math.isqrt(n_buckets - 1) + 1, True)
        )

    @property
    def n_buckets(self) -> int:
        return self.fan_out**2 if self.is_relayed else self.fan_out

    def from_block(self, block_id: int) -> Hop:
        salt = (
            mix64(np.array([block_id], np.uint64)).item() % self.fan_out
            if self.is_relayed
            else 0
        )
        return Hop(block_id, salt * self.fan_out, self.fan_out)

    def from_relay(self, relay_id: int) -> Hop:
        hash_range = relay_id % self.fan_out
        return Hop(relay_id, hash_range * self.fan_out, self.fan_out)


class MergedPackets(NamedTuple):
    """The result of a relay's merge step.

    `onward` holds the packets to forward, `slots` maps each incoming entry to its index among the forwarded entries,
    and `offsets` delimits the incoming packets.
    """

    onward: pa.Table
    slots: np.ndarray
    offsets: np.ndarray


def compute_packet_responses(
    packets: DataFrame,
    routes: RoutingPlan,
    evaluate_bucket: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    merge_packets: Callable[[pa.Table, Hop], MergedPackets],
    folder: str | None = None,
) -> DataFrame:
    """Compute and materialize the response (`answer`) to each packet, keyed by `sender` and `bucket`.

    `evaluate_bucket` returns a 32-bit value for each entry in a bucket's packets, along with the packet offsets.
    `merge_packets` combines the packets received by a relay.
    """

    def respond(incoming: pa.Table) -> pa.Table:
        values, offsets = evaluate_bucket(incoming)
        return _build_responses(incoming, "answer", values.astype(np.uint32), offsets)

    def forward(incoming: pa.Table) -> pa.Table:
        outgoing, slots, offsets = merge_packets(
            incoming, routes.from_relay(incoming["bucket"][0].as_py())
        )
        slot_mappings = _build_responses(
            incoming, "slots", slots.astype(np.int32), offsets
        )
        return pa.concat_tables([outgoing, slot_mappings], promote_options="default")

    if not routes.is_relayed:
        return store(
            _by_bucket(packets, routes).applyInArrow(respond, _ANSWER_SCHEMA), folder
        )
    with short_lived_folder(packets.sparkSession, "relays") as scratch_dir:
        schema = StructType(list(packets.schema)).add("slots", "binary")
        relayed = store(
            _by_bucket(packets, routes).applyInArrow(forward, schema), scratch_dir
        )
        responses = _by_bucket(
            relayed.filter("slots IS NULL").drop("slots"), routes
        ).applyInArrow(respond, _ANSWER_SCHEMA)
        slot_mappings = relayed.filter("slots IS NOT NULL").select(
            "sender", "bucket", "slots"
        )
        grouped_by_relay = slot_mappings.groupBy("bucket").cogroup(
            responses.groupBy("sender")
        )
        return store(
            grouped_by_relay.applyInArrow(_relay_responses, _ANSWER_SCHEMA), folder
        )


def _by_bucket(packets: DataFrame, routes: RoutingPlan) -> GroupedData:
    """Group packets by bucket. The equal-sized buckets are partitioned round-robin, as hashing would cause skew."""
    n_tasks = min(routes.n_buckets, _MAX_TASKS)
    partitioned = packets.withColumn(
        "task", (col("bucket") % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", "bucket")


def _relay_responses(receipts: pa.Table, answers: pa.Table) -> pa.Table:
    values = np.append(
        unpack(answers.sort_by("bucket")["answer"], np.uint32)[0], ALL_BITS
    )
    slots, offsets = unpack(receipts["slots"], np.int32)
    return _build_responses(receipts, "answer", values[slots], offsets)


def _build_responses(
    packets: pa.Table, name: str, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return packets.select(["sender", "bucket"]).append_column(
        name, pack_binary_rows(values, offsets)
    )
