"""Near-duplicate detection for embeddings, using a neighbour graph built by NN-descent (Dong et al., 2011).

Identical vectors are collapsed into one node, as are dense clusters of nearly identical ones; see `bundles`. Each node
keeps a list of its most similar nodes so far, which is refined by local joins within buckets; see `meetings`:

1. The initial buckets come from a few random-hyperplane LSH tables. The number of tables is independent of node count.
2. In each later pass, a node is assigned to the buckets of a few pivot neighbours, where it is compared with its
   neighbours' neighbours. All nodes rank pivots in the same order, so a dense cluster maps to a few buckets rather
   than one per member.
3. A list that contains only links is saturated and doubles in size, up to a maximum. Nodes that saturate the maximum
   form dense clusters, whose links are counted exactly but never materialized; see `crowds`. Each bucket emits a
   spanning forest that keeps such a cluster connected.
4. When a pass finds almost no new links, new hyperplanes are drawn. When those also find almost none, recall is checked
   on sampled probe nodes, which are compared with all vectors. The search continues if recall is too low.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    inline,
    lit,
    sha2,
    size,
    unhex,
    xxhash64,
)

from sitecast.functions.columns import quoted
from sitecast.llm import arrays, meetings
from sitecast.llm.bundles import bundle_dense_clusters, cosine_bounds
from sitecast.llm.crowds import count_links, link_dense_clusters, min_reachable_labels
from sitecast.llm.frames import attach, store
from sitecast.llm.vectors import IS_NONZERO, as_unit_vectors, select_valid_vectors
from sitecast.operators.components import connected_components
from sitecast.operators.joins import join_lookup
from sitecast.sources.scratch import short_lived_folder

_ARRANGEMENTS = 6
_HOSTS = 2
_AUDITED_AT_ONCE = 1 << 11
_MERGED_AT_ONCE = 1 << 18

# `cosine` is the maximum similarity between members of the two nodes. `copies` is 0 unless every member pair is linked.
_LIST_ENTRY = np.dtype([("node", "<i8"), ("cosine", "<f8"), ("copies", "<i8")])
_LIST_SCHEMA = "node bigint, neighbours binary, roots array<bigint>"
_FOUND_SCHEMA = "found array<struct<other: bigint, copies: bigint>>"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings: cosine threshold for links, initial and maximum neighbour list sizes, and recall checks."""

    threshold: float = 0.9
    list_size: int = 8
    max_list_size: int = 64
    min_recall: float = 0.97
    n_probes: int = 1024
    max_audits: int = 10
    seed: int = 0

    def __post_init__(self):
        if (
            not (0 < self.threshold <= 1 and 0 < self.min_recall < 1)
            or min(self.list_size, self.n_probes) < 1
        ):
            raise ValueError(
                "The threshold and the recall must lie between 0 and 1, and all sizes be at least 1"
            )
        if self.max_list_size < self.list_size:
            raise ValueError("The lists cannot start larger than they may grow")

    def room_for(self, n_links: np.ndarray) -> np.ndarray:
        """Return the list capacity: `list_size` doubled until it exceeds `n_links`, capped at `max_list_size`."""
        n_doublings = np.ceil(np.log2(n_links // self.list_size + 1)).astype(np.int64)
        return np.minimum(self.list_size << n_doublings, self.max_list_size)


def find_near_vectors(
    table: DataFrame,
    descent: NNDescentConfig = NNDescentConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Add `n_links`, `component_id` (the connected component's smallest id) and `kept` (whether that is the row's id).

    Two vectors are linked only if their cosine similarity, in double precision, is at least the threshold. The search
    is approximate; if it fails `max_audits` recall checks, it raises rather than returning a low-recall graph.

    Vectors that are null, empty, zero or contain a null or non-finite element have no links. Rows with a null id have
    no links and a null component. Each id identifies one vector: duplicate rows count once and get the same result,
    and if their vectors differ, the smallest is used. Shorter vectors are zero-padded.
    """
    with short_lived_folder(table.sparkSession, "neighbours") as folder:
        valid_df = select_valid_vectors(table, id_col, vector_col, IS_NONZERO)
        if dict(valid_df.dtypes)["vector"] != "array<float>":
            valid_df = valid_df.withColumn(
                "vector", col("vector").cast("array<double>")
            )
        valid_df = store(
            valid_df.withColumn(
                "digest", unhex(sha2(col("vector").cast("string"), 256))
            ),
            folder,
        )
        distinct_df = valid_df.groupBy("digest").agg(
            F.min("id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        results = _build_similarity_graph(
            store(distinct_df, folder), descent, folder
        ).drop("node")
        linked_df = store(
            join_lookup(valid_df, results, ["digest"], "inner").select(
                "id", "n_links", "component_id"
            )
        )

    row_id = col(quoted(id_col)).cast("bigint")
    defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", row_id),
    }
    labelled_df = attach(table, row_id, linked_df).withColumns(defaults)
    return labelled_df.withColumn("kept", row_id.eqNullSafe(col("component_id")))


def _build_similarity_graph(
    distinct_df: DataFrame, descent: NNDescentConfig, folder: str
) -> DataFrame:
    """Return `node`, `digest`, `n_links` and `component_id` for each distinct vector with at least one link."""
    n_nodes, width = distinct_df.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    singletons = distinct_df.selectExpr(
        "node", "copies", "1L AS n_members", "vector", "0D AS radius"
    )
    nodes, bundled = bundle_dense_clusters(
        singletons, n_nodes, width, descent.threshold, descent.seed, folder
    )
    members = store(
        join_lookup(distinct_df, bundled, ["node"]).withColumn(
            "bundle", coalesce("bundle", "node")
        ),
        folder,
    )
    true_links = store(_count_probe_links(members, descent, width), folder)
    for lists in itertools.islice(
        _run_nn_descent(nodes, n_nodes, width, descent, folder), descent.max_audits
    ):
        results = store(
            _add_link_counts_and_components(
                lists, nodes, members, descent, folder
            ).filter("n_links > 0"),
            folder,
        )
        recall = _estimate_recall(results, true_links)
        _log.info("The neighbour graph has a recall of %.4f on the probes", recall)
        if recall >= descent.min_recall:
            return results
    raise RuntimeError(
        f"The neighbour graph did not reach a recall of {descent.min_recall}"
    )


def _run_nn_descent(
    nodes: DataFrame, n_nodes: int, width: int, descent: NNDescentConfig, folder: str
) -> Iterator[DataFrame]:
    """Yield each `node` with its `neighbours`, `found` links and `roots` whenever the search appears to converge."""
    n_planes = meetings.n_hyperplanes(n_nodes)
    # New hyperplanes find a missing link with at least this probability, so their gain indicates how many are missing.
    collision_prob = (
        1
        - (1 - (1 - math.acos(descent.threshold) / math.pi) ** n_planes)
        ** _ARRANGEMENTS
    )
    lists, progress, salts = None, 0.0, itertools.count()

    def run_pass(invitations: DataFrame) -> float:
        """Run one pass of local joins and return the mean increase in log2(1 + link count) per linked node."""
        nonlocal lists, progress
        lists, previous_progress = (
            _improve_lists(nodes, invitations, lists, descent, folder),
            progress,
        )
        progress, n_linked = lists.selectExpr(
            "nvl(sum(log2(1 + size(found))), 0)", "count_if(size(found) > 0)"
        ).first()
        return (progress - previous_progress) / max(n_linked, 1)

    while True:
        buckets = meetings.hyperplane_cells(
            width, n_planes, _ARRANGEMENTS, [descent.seed, next(salts)]
        )
        if (
            run_pass(nodes.select("node", buckets.alias("meetings")))
            <= (1 - descent.min_recall) * collision_prob
        ):
            yield lists
        gain = math.inf
        while gain > (1 - descent.min_recall) / 2:
            gain = run_pass(
                lists.select(
                    "node", _preferred_pivots(descent, next(salts)).alias("meetings")
                )
            )


def _add_link_counts_and_components(
    lists: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    descent: NNDescentConfig,
    folder: str,
) -> DataFrame:
    """Compute `n_links` and `component_id` for `members`.

    Links known to hold for all members of both nodes are counted per node, and the rest per member.
    """
    links = lists.select("node", inline("found"))
    count_dfs = []
    saturated = lists.filter(size("found") >= descent.max_list_size)
    if not saturated.isEmpty():
        clusters = _find_dense_clusters(saturated, links)
        for endpoint in ("node", "other"):
            links = join_lookup(
                links, clusters.toDF(endpoint, f"{endpoint}_crowd"), [endpoint]
            )
        cluster_links, link_counts = link_dense_clusters(
            clusters, nodes, members, descent.threshold, folder
        )
        external_links = links.filter("(node_crowd = other_crowd) IS NOT TRUE")
        links = store(
            cluster_links.union(external_links.select(cluster_links.columns)), folder
        )
        count_dfs.append(link_counts)
    confirmed = links.filter("copies > 0")
    ambiguous = links.filter("copies = 0").selectExpr("node AS one", "other")
    if not ambiguous.isEmpty():
        parts = nodes.selectExpr("node AS part", "n_members")
        count_dfs.append(
            count_links(
                ambiguous,
                parts,
                members.withColumn("part", col("bundle")),
                descent.threshold,
            )
        )

    edges = confirmed.select("node", "other")
    if count_dfs:
        link_counts = store(reduce(DataFrame.union, count_dfs), folder)
        members = members.join(
            link_counts.groupBy("node").agg(F.sum("n_links").alias("n_own")),
            "node",
            "left",
        )
        edges = edges.union(link_counts.select("bundle", "root"))
    else:
        members = members.withColumn("n_own", lit(0))
    shared_counts = nodes.selectExpr("node", "copies - 1 AS copies").union(
        confirmed.select("node", "copies")
    )
    node_stats = shared_counts.groupBy("node").agg(F.sum("copies").alias("n_shared"))
    node_stats = node_stats.join(
        connected_components(edges), "node", "left"
    ).withColumnRenamed("node", "bundle")
    node_stats = store(
        node_stats.filter("n_shared > 0 OR component IS NOT NULL"), folder
    )
    return join_lookup(members, node_stats, ["bundle"]).selectExpr(
        "node",
        "digest",
        "nvl(n_shared, 0) + nvl(n_own, 0) AS n_links",
        "nvl(component, bundle) AS component_id",
    )


def _find_dense_clusters(saturated: DataFrame, links: DataFrame) -> DataFrame:
    """Assign a cluster id (`crowd`) to saturated nodes and their neighbours.

    Links truncated from a neighbour list never span two clusters.
    """
    outgoing = saturated.select(
        "node", explode(concat("found.other", "roots")).alias("other")
    )
    incoming = join_lookup(
        links.select("node", "other"),
        saturated.selectExpr("node AS other"),
        ["other"],
        "left_semi",
    )
    components = connected_components(outgoing.union(incoming)).toDF("node", "crowd")
    return store(components.union(components.select("crowd", "crowd").distinct()))


def _preferred_pivots(descent: NNDescentConfig, salt: int) -> Column:
    """Select each node's pivots, using a random order shared by all nodes in this pass.

    Takes the first `_HOSTS` among the node itself and its links, and the first `_HOSTS` among its other neighbours.
    """
    hash_seed = np.random.default_rng([descent.seed, salt]).integers(
        0, 2**63, dtype=np.uint64
    )

    @arrow_udf("array<bigint>")
    def select_pivots(nodes: pa.Array, neighbours: pa.Array) -> pa.Array:
        entries, offsets = arrays.unpack(neighbours, _LIST_ENTRY)
        hashes = arrays.mix64(
            np.insert(entries["node"], offsets[:-1], nodes.to_numpy()).view(np.uint64)
            + hash_seed
        )
        is_close = np.insert(entries["cosine"] >= descent.threshold, offsets[:-1], True)
        row_idx = arrays.enumerate_rows(np.diff(offsets) + 1)[0]
        order = np.lexsort((hashes, is_close, row_idx))
        selected = order[
            arrays.enumerate_rows(
                np.diff(arrays.run_offsets(row_idx, is_close[order]))
            )[1]
            < _HOSTS
        ]
        pivot_offsets = np.searchsorted(row_idx[selected], np.arange(len(nodes) + 1))
        return pa.ListArray.from_arrays(pivot_offsets, hashes[selected].view(np.int64))

    return select_pivots("node", "neighbours")


def _improve_lists(
    nodes: DataFrame,
    invitations: DataFrame,
    lists: DataFrame | None,
    descent: NNDescentConfig,
    folder: str,
) -> DataFrame:
    """Compare nodes within the buckets assigned by `invitations` and merge the candidates into the neighbour lists."""
    invitations = store(invitations, folder)
    skewed = meetings.find_skewed_buckets(
        invitations.select(explode("meetings").alias("meeting"))
    )
    bucketed = (
        nodes.join(invitations, "node")
        .withColumn("meeting", explode("meetings"))
        .drop("meetings", "n_members")
    )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in meetings.rebatch_by_key(batches, "node"):
            offsets = arrays.run_offsets(rows["node"].to_numpy())
            for chunk in arrays.row_slices(
                arrays.unpack(rows["neighbours"], _LIST_ENTRY)[1][offsets],
                _MERGED_AT_ONCE,
            ):
                yield _merge_neighbour_lists(
                    rows[offsets[chunk.start] : offsets[chunk.stop]], descent
                )

    candidates = meetings.map_buckets(
        bucketed, skewed, lambda rows: _propose_neighbours(rows, descent), _LIST_SCHEMA
    )
    if lists is not None:
        candidates = candidates.union(lists.drop("found"))
    partitioned = candidates.repartition("node").sortWithinPartitions("node")
    return store(
        partitioned.mapInArrow(merge_partition, f"{_LIST_SCHEMA}, {_FOUND_SCHEMA}"),
        folder,
    )


def _propose_neighbours(
    batch: pa.RecordBatch, descent: NNDescentConfig
) -> pa.RecordBatch:
    """Return each node's most similar candidates within its bucket, and the smallest node reachable via its links."""
    unit_vectors = as_unit_vectors(batch["vector"])
    radii = batch["radius"].to_numpy()
    entries = np.zeros(len(batch), _LIST_ENTRY)
    entries["node"], entries["copies"] = (
        batch["node"].to_numpy(),
        batch["copies"].to_numpy(),
    )
    candidates = []
    counts = []
    roots = entries["node"].copy()
    for start, end in itertools.pairwise(
        arrays.run_offsets(batch["meeting"].to_numpy())
    ):
        bucket = slice(start, end)
        lower, upper = cosine_bounds(
            unit_vectors[bucket] @ unit_vectors[bucket].T, radii[bucket], radii[bucket]
        )
        np.fill_diagonal(upper, -np.inf)
        cutoff, k = -2.0, descent.list_size
        if end - start > k + 1:
            cutoff = np.minimum(np.partition(upper, -k)[:, -k, None], descent.threshold)
        if max_degree := (may_link := upper >= descent.threshold).sum(axis=1).max():
            np.fill_diagonal(may_link, True)
            roots[bucket] = min_reachable_labels(may_link, roots[bucket], roots[bucket])
        if max_degree > descent.max_list_size:
            cutoff = np.maximum(
                cutoff,
                np.partition(upper, -descent.max_list_size)[
                    :, -descent.max_list_size, None
                ],
            )
        row_idx, neighbour_idx = np.nonzero(upper >= cutoff)
        candidates.append(entries[start + neighbour_idx])
        candidates[-1]["cosine"] = upper[row_idx, neighbour_idx]
        candidates[-1]["copies"] *= lower[row_idx, neighbour_idx] >= descent.threshold
        counts.append(np.bincount(row_idx, minlength=end - start))
    neighbours = arrays.pack_binary_rows(
        np.concatenate(candidates), arrays.lengths_to_offsets(np.concatenate(counts))
    )
    has_root = roots != entries["node"]
    roots = pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(has_root), roots[has_root]
    )
    return pa.record_batch(
        {"node": batch["node"], "neighbours": neighbours, "roots": roots}
    )


def _merge_neighbour_lists(
    candidates: pa.RecordBatch, descent: NNDescentConfig
) -> pa.RecordBatch:
    """Merge each node's candidate lists, deduplicating neighbours and roots and keeping the most similar neighbours."""
    entries, offsets = arrays.unpack(candidates["neighbours"], _LIST_ENTRY)
    node_offsets = arrays.run_offsets(candidates["node"].to_numpy())
    n_nodes = len(node_offsets) - 1
    node_idx = arrays.enumerate_rows(np.diff(offsets[node_offsets]))[0]
    order = np.lexsort((entries["node"], node_idx))
    order = order[arrays.run_offsets(node_idx[order], entries["node"][order])[:-1]]
    order = order[np.lexsort((-entries["cosine"][order], node_idx[order]))]
    entries = entries[order]
    node_idx = node_idx[order]

    may_link = entries["cosine"] >= descent.threshold
    sizes = np.bincount(node_idx, minlength=n_nodes)
    in_top_k = (
        arrays.enumerate_rows(sizes)[1]
        < descent.room_for(np.bincount(node_idx[may_link], minlength=n_nodes))[node_idx]
    )
    is_link = in_top_k & may_link
    links = pa.StructArray.from_arrays(
        [entries["node"][is_link], entries["copies"][is_link]], ["other", "copies"]
    )
    root_node_idx = arrays.enumerate_rows(np.diff(node_offsets))[0][
        candidates["roots"].value_parent_indices()
    ]
    root_node_idx, roots = np.unique(
        [root_node_idx, candidates["roots"].flatten().to_numpy()], axis=1
    )

    def compute_offsets(node_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(node_indices, np.arange(n_nodes + 1))

    merged = {
        "node": candidates["node"].take(node_offsets[:-1]),
        "neighbours": arrays.pack_binary_rows(
            entries[in_top_k], compute_offsets(node_idx[in_top_k])
        ),
        "roots": pa.ListArray.from_arrays(compute_offsets(root_node_idx), roots),
        "found": pa.ListArray.from_arrays(compute_offsets(node_idx[is_link]), links),
    }
    return pa.record_batch(merged)


def _count_probe_links(
    members: DataFrame, descent: NNDescentConfig, width: int
) -> DataFrame:
    """Count links by brute force for `n_probes` random nodes, returning `copies` and `n_true` for those with links."""
    representatives = members.filter("node = bundle")
    probes = (
        representatives.orderBy(xxhash64(lit(descent.seed), "node"))
        .limit(descent.n_probes)
        .toArrow()
    )
    probe_ids = probes["node"].to_numpy()
    copies = probes["copies"].to_numpy()
    probe_vectors = as_unit_vectors(probes["vector"], width)
    # Pairs within rounding error of the threshold may fall on either side, so they do not count against recall.
    strict_threshold = descent.threshold + 1e-12

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(probe_ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _AUDITED_AT_ONCE):
                rows = batch[start : start + _AUDITED_AT_ONCE]
                is_link = (
                    probe_vectors @ as_unit_vectors(rows["vector"], width).T
                    >= strict_threshold
                )
                counts += (
                    is_link & (probe_ids[:, None] != rows["node"].to_numpy())
                ) @ rows["copies"].to_numpy()
        yield pa.record_batch(
            {"node": probe_ids, "copies": copies, "n": counts}
        ).filter(counts > 0)

    counts_df = members.select("node", "copies", "vector").mapInArrow(
        count_partition_links, "node bigint, copies bigint, n bigint"
    )
    return counts_df.groupBy("node", "copies").agg(F.sum("n").alias("n_true"))


def _estimate_recall(results: DataFrame, true_links: DataFrame) -> float:
    """Return the lower of micro- and macro-averaged probe recall. Large clusters cannot dominate the macro average."""
    n_probes, n_true = true_links.selectExpr("count(*)", "sum(n_true)").first()
    hits = results.join(broadcast(true_links), "node").selectExpr(
        "least(n_links - copies + 1, n_true) n", "n_true"
    )
    n_hits, recall_sum = hits.selectExpr(
        "nvl(sum(n), 0)", "nvl(sum(n / n_true), 0)"
    ).first()
    return min(n_hits / n_true, recall_sum / n_probes) if n_probes else 1.0
