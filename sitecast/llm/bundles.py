"""Collapse dense clusters of near-duplicate vectors into bundles: single nodes with a centroid and an angular radius.

The number of edges in a dense cluster is quadratic in its size. A bundle's radius is small enough that its members
form a clique, and the triangle inequality usually resolves edges to other nodes for all members at once. When the
bounds are inconclusive, members are compared in blocks and only edge counts are emitted; see `crowds`.

Node schema: `node` (smallest id), `copies` (number of ids), `n_members` (number of distinct vectors), `vector`
(floats or doubles) and `radius`.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from sitecast.llm import meetings
from sitecast.llm.arrays import run_offsets
from sitecast.llm.frames import store
from sitecast.llm.vectors import as_unit_vectors
from sitecast.operators.components import connected_components
from sitecast.operators.joins import join_lookup

# Only buckets with more than CROWD_SIZE nodes are bundled, and each bundle needs at least _MIN_BUNDLE nodes.
CROWD_SIZE = 400
_MIN_BUNDLE = 16

# Maximum radius as a fraction of the threshold angle. Below 0.5, a bundle's members always form a clique.
_RADIUS_SHARE = 0.45
# Angle added to each radius to absorb rounding error, including that of single-precision centroids.
_MARGIN = 1e-6


def bundle_dense_clusters(
    nodes: DataFrame, n_nodes: int, width: int, threshold: float, seed: int, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with dense clusters collapsed, and a mapping from each merged `node` to its `bundle`.

    Each pass builds bundles within skewed LSH buckets, and later passes can merge them into larger bundles. Iteration
    stops when no bucket is skewed or a pass removes fewer than half of the nodes it processes.
    """
    max_radius = _RADIUS_SHARE * math.acos(threshold)
    merges = []
    schema = ", ".join(map(" ".join, nodes.dtypes)) + ", parent bigint"
    for iteration in itertools.count():
        bucket_ids = meetings.hyperplane_cells(
            width, meetings.n_hyperplanes(n_nodes), 1, [seed, iteration, 1]
        )
        bucketed = nodes.withColumn("meeting", explode(bucket_ids))
        skewed_buckets = meetings.find_skewed_buckets(bucketed, CROWD_SIZE)
        if skewed_buckets.isEmpty():
            break
        dense, sparse = (
            join_lookup(bucketed, skewed_buckets, ["meeting"], how)
            for how in ("left_semi", "left_anti")
        )
        bundled = meetings.map_buckets(
            dense,
            skewed_buckets,
            lambda batch: _assign_bundles(batch, max_radius),
            schema,
        )
        combined = store(
            bundled.unionByName(sparse.drop("meeting"), allowMissingColumns=True),
            folder,
        )
        merges.append(combined.filter("parent != node").select("node", "parent"))
        nodes = combined.filter("parent IS NULL OR parent = node").drop("parent")
        if combined.selectExpr("avg(int(parent != node))").first()[0] < 0.5:
            break
    mapping = (
        connected_components(reduce(DataFrame.union, merges))
        if merges
        else nodes.select("node", "node").limit(0)
    )
    return nodes, mapping.toDF("node", "bundle")


def cosine_bounds(
    cosines: np.ndarray, row_radii: np.ndarray, column_radii: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return lower and upper bounds on the cosine similarity between members, given that between their centroids."""
    if not (row_radii.any() or column_radii.any()):
        return cosines, cosines
    angles = np.arccos(cosines.clip(-1, 1))
    radius_sum = row_radii[:, None] + column_radii
    max_angles = np.minimum(angles + radius_sum, np.pi)
    min_angles = np.maximum(angles - radius_sum, 0)
    return np.where(radius_sum > 0, np.cos(max_angles), cosines), np.where(
        radius_sum > 0, np.cos(min_angles), cosines
    )


def _assign_bundles(batch: pa.RecordBatch, max_radius: float) -> pa.RecordBatch:
    """Assign each node a `parent`. The first member of a new bundle is its own parent and represents the bundle."""
    unit_vectors = as_unit_vectors(batch["vector"])
    ids, copies, n_members, radii = (
        np.array(batch[name]) for name in ("node", "copies", "n_members", "radius")
    )
    parent = ids.copy()
    for start, end in itertools.pairwise(run_offsets(batch["meeting"].to_numpy())):
        is_neighbour = unit_vectors[start:end] @ unit_vectors[start:end].T >= math.cos(
            1.5 * max_radius
        )
        is_unassigned = np.ones(end - start, bool)
        for leader in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
            neighbours = start + np.flatnonzero(is_neighbour[leader] & is_unassigned)
            if not is_unassigned[leader] or len(neighbours) < _MIN_BUNDLE:
                continue
            centroid = n_members[neighbours] @ unit_vectors[neighbours]
            centroid /= np.linalg.norm(centroid)
            required_radii = (
                np.arccos((unit_vectors[neighbours] @ centroid).clip(-1, 1))
                + radii[neighbours]
                + _MARGIN
            )
            if len(members := neighbours[required_radii <= max_radius]) >= _MIN_BUNDLE:
                root, is_unassigned[members - start], parent[members] = (
                    members[0],
                    False,
                    ids[members[0]],
                )
                unit_vectors[root], radii[root] = (
                    centroid,
                    required_radii[required_radii <= max_radius].max(),
                )
                copies[root], n_members[root] = (
                    copies[members].sum(),
                    n_members[members].sum(),
                )

    # Pass unbundled vectors through unchanged to preserve their exact cosine similarities.
    centroids = pa.FixedSizeListArray.from_arrays(
        unit_vectors.ravel(), unit_vectors.shape[1]
    ).cast(batch["vector"].type)
    vectors = pa.concat_arrays([batch["vector"], centroids]).take(
        np.arange(len(ids)) + len(ids) * (radii > 0)
    )
    columns = {
        "node": ids,
        "copies": copies,
        "n_members": n_members,
        "vector": vectors,
        "radius": radii,
    }
    return pa.record_batch(columns | {"parent": parent})
