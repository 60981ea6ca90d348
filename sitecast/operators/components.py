"""Distributed connected components for graphs of any size.

Large graphs are contracted with the large-star and small-star operations of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Until the graph is a star forest, each iteration moves at least one edge to smaller node
ids and none to larger ones, so the algorithm always converges. Contracting each batch locally only saves iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sitecast.operators.joins import join_lookup
from sitecast.sources.scratch import materialize

# Once a graph has shrunk to this many edges, it is finished in a single task. This affects the plan, not the result.
LINKS_PER_TASK = 500_000

_LINK_SCHEMA = "node bigint, parent bigint"
_LINK_BYTES = 24


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node id in its connected component, as `component`.

    `links` is an undirected edge list with two integer columns; rows with a null are ignored. The smallest node of each
    component is omitted, so a node missing from the result is its own component id.
    """
    links = (
        links.toDF("node", "parent")
        .dropna()
        .selectExpr("bigint(node) AS node", "bigint(parent) AS parent")
    )
    while True:
        links = materialize(links.mapInArrow(_contract_each_batch, _LINK_SCHEMA))
        n_links = links.count()
        if n_links <= LINKS_PER_TASK:
            return materialize(
                links.coalesce(1).mapInArrow(_contract_partition, _LINK_SCHEMA)
            ).toDF("node", "component")
        if _is_star_forest(links):
            return materialize(links.distinct()).toDF("node", "component")
        links = _small_star(materialize(_large_star(links, n_links)), n_links)


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(links: DataFrame, n_links: int) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _min_parents(links).toDF("parent", "smallest")
    joined = join_lookup(
        links, grandparents, ["parent"], lookup_bytes=n_links * _LINK_BYTES
    )
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent")


def _small_star(links: DataFrame, n_links: int) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    joined = join_lookup(
        links, _min_parents(links), ["node"], lookup_bytes=n_links * _LINK_BYTES
    )
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    with_self_loops = links.unionByName(links.selectExpr("parent AS node", "parent"))
    return (
        with_self_loops.groupBy("node")
        .agg(expr("min(parent) < max(parent) AS torn"))
        .filter("torn")
        .isEmpty()
    )


def _contract_each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_contract_edges, batches)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield _contract_edges(pa.Table.from_batches(all_batches))


def _contract_edges(links: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    """Replace `links` with one edge from each non-root node to the smallest node reachable from it."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = nodes[root] < nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root][is_child]})
