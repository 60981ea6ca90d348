"""Count edges in dense clusters: groups of vectors with too many edges to store in adjacency lists.

Cluster members are compared exactly, in blocks. Each block pair emits one edge count and one spanning-forest edge per
member instead of all matching pairs. Large bundles are partitioned separately from the remaining nodes, so their
internal edges, and edges resolved by their radius bounds, need no pairwise comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from sitecast.llm import meetings
from sitecast.llm.frames import store
from sitecast.llm.vectors import as_unit_vectors
from sitecast.operators.joins import join_lookup


def link_dense_clusters(
    clusters: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    threshold: float,
    folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Find all edges between distinct nodes in the same cluster, identified by the `crowd` column.

    Return the fully connected bundle pairs as (`node`, `other`, `copies`), and the `count_links` result for the rest.
    """
    large_bundle_col = expr(
        f"if(n_members >= {meetings.MEETING_SIZE}, node, NULL) AS large_bundle"
    )
    clustered = store(
        nodes.join(clusters, "node").select("*", large_bundle_col), folder
    )
    parts = clustered.groupBy("crowd", "large_bundle").agg(
        F.min("node").alias("part"),
        F.sum("n_members").alias("n_members"),
        F.sum("copies").alias("copies"),
    )
    bundle_bounds = clustered.filter("large_bundle IS NOT NULL").selectExpr(
        "node AS part", "vector", "radius"
    )
    parts = store(parts.join(bundle_bounds, "part", "left"), folder)

    left, right = (
        parts.select("crowd", struct(*parts.columns).alias(side)) for side in ("a", "b")
    )
    cosine = "aggregate(zip_with(a.vector, b.vector, (x, y) -> coalesce(double(x) * y, 0)), 0D, (sum, x) -> sum + x)"
    pairs = left.join(right, "crowd").filter(
        "a.part != b.part OR a.large_bundle IS NULL"
    )
    pairs = pairs.selectExpr(
        "a.part AS one",
        "b.part AS other",
        "b.copies",
        f"acos(least(greatest({cosine}, -1), 1)) - {math.acos(threshold)!r}D AS excess",
        "a.radius + b.radius AS spread",
    )
    fully_connected = pairs.filter("excess < -spread").selectExpr(
        "one AS node", "other", "copies"
    )
    unresolved_pairs = pairs.filter("(abs(excess) > spread) IS NOT TRUE").select(
        "one", "other"
    )

    node_parts = join_lookup(
        clustered,
        parts.select("crowd", "large_bundle", "part"),
        ["crowd", "large_bundle"],
    )
    members = join_lookup(
        members,
        store(node_parts.selectExpr("node AS bundle", "part"), folder),
        ["bundle"],
        "inner",
    )
    return fully_connected, count_links(
        unresolved_pairs, parts.select("part", "n_members"), members, threshold
    )


def count_links(
    pairs: DataFrame, parts: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """For each pair of parts (`one`, `other`), count the ids in `other` adjacent to each member of `one` as `n_links`.

    `parts` holds each `part` and its `n_members`. `members` holds the distinct vectors with their `node`, `bundle` and
    `part`. Edges within a bundle are excluded. A member may appear in several rows, each with a reachable bundle as its
    `root`; members connected within a block pair share the same root. Rows with a zero count are omitted.
    """
    for side in ("one", "other"):
        block_counts = parts.selectExpr(
            f"part AS {side}", f"ceil(n_members / {meetings.MEETING_SIZE}) AS n_{side}"
        )
        pairs = join_lookup(pairs, block_counts.filter(f"n_{side} > 1"), [side]).fillna(
            {f"n_{side}": 1}
        )
    pairs = store(pairs)

    def assign_blocks(this_side: str, other_side: str) -> DataFrame:
        joined = join_lookup(
            members.withColumnRenamed("part", this_side), pairs, [this_side], "inner"
        )
        # Both sides share the same lineage, so alias the columns to avoid ambiguous references.
        return joined.selectExpr(
            *(
                f"{name} AS {name}"
                for name in ("one", "other", "node", "bundle", "copies", "vector")
            ),
            f"pmod(xxhash64(node), n_{this_side}) AS {this_side}_block",
            f"explode(sequence(0, n_{other_side} - 1)) AS {other_side}_block",
        )

    def count_block_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        if len(left) == 0 or len(right) == 0:
            return pa.table({})
        vectors = as_unit_vectors(
            pa.chunked_array(left["vector"].chunks + right["vector"].chunks)
        )
        left_ids = left["bundle"].to_numpy()
        right_ids = right["bundle"].to_numpy()
        edges = (vectors[: len(left)] @ vectors[len(left) :].T >= threshold) & (
            left_ids[:, None] != right_ids
        )
        result = {
            "n_links": edges @ right["copies"].to_numpy(),
            "root": min_reachable_labels(edges, left_ids, right_ids),
        }
        return pa.table({"node": left["node"], "bundle": left_ids, **result}).filter(
            result["n_links"] > 0
        )

    keys = ("one", "other", "one_block", "other_block")
    cogrouped = (
        assign_blocks("one", "other")
        .groupBy(*keys)
        .cogroup(assign_blocks("other", "one").groupBy(*keys))
    )
    counts = cogrouped.applyInArrow(
        count_block_edges, "node bigint, bundle bigint, n_links bigint, root bigint"
    )
    return counts.groupBy("node", "bundle", "root").agg(
        F.sum("n_links").alias("n_links")
    )


def min_reachable_labels(
    adjacency: np.ndarray, row_labels: np.ndarray, column_labels: np.ndarray
) -> np.ndarray:
    """Return the smallest row or column label in each row's connected component of a bipartite adjacency matrix."""

    def propagate_min(
        labels: np.ndarray, edges: np.ndarray, neighbour_labels: np.ndarray
    ) -> np.ndarray:
        order = np.argsort(neighbour_labels)
        min_idx = order[edges[:, order].argmax(axis=1)]
        return np.where(
            edges[np.arange(len(labels)), min_idx],
            np.minimum(labels, neighbour_labels[min_idx]),
            labels,
        )

    while True:
        column_labels = propagate_min(column_labels, adjacency.T, row_labels)
        previous_labels = row_labels
        row_labels = propagate_min(row_labels, adjacency, column_labels)
        if (previous_labels == row_labels).all():
            return row_labels
