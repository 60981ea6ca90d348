"""Merkle manifests for datasets, with row-level inclusion proofs.

Each group of rows, such as a source, has its own Merkle tree, and the roots of those trees (subroots) are the leaves of
a top-level tree. Each level is built by hashing every `arity` consecutive nodes into a parent, including a final
partial chunk, until one node remains. The hash is SHA-256, and digests are concatenated as lowercase hex strings.

Proofs are generated as Octopus multiproofs (Aumasson and Endignoux, 2018). Each partition of adjacent leaves finds the
minimal set of nodes it cannot compute locally, fetches them once, computes the shared internal nodes and expands the
result into one proof per leaf. A partition of consecutive leaves only fetches a few nodes along its two boundaries.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    lit,
    octet_length,
    raise_error,
    sha2,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from sitecast.functions.columns import with_columns_evaluated_once, quoted
from sitecast.llm.frames import columns_except, store, with_position
from sitecast.operators.joins import join_lookup
from sitecast.sources.paths import SharedPath
from sitecast.sources.scratch import short_lived_folder
from sitecast.sources.tables import write_table

# Node coordinates: (tree, level above the leaves, index within the level). Group trees are numbered from 0.
Node = tuple[int, int, int]
TOP_TREE = -1

# Leaves per multiproof partition, and maximum input nodes per locally hashed subtree. Neither affects the result.
LEAVES_PER_PARTITION = 2048
NODES_PER_SUBTREE = 1024

_COORDINATES = ["tree", "level", "index"]
_DIGEST = re.compile("[0-9a-f]{64}")
_PROOF_STEP_TYPE = pa.struct(
    {"left": pa.list_(pa.string()), "right": pa.list_(pa.string())}
)
_PROOF_SCHEMA = "subroot string, root string, proof array<struct<left: array<string>, right: array<string>>>"


@dataclass(frozen=True)
class Manifest:
    """A dataset's rows with their `leaf` digest and tree position (`place`), all `nodes` above them, and the `root`.

    The root of an empty dataset is None.
    """

    leaves: DataFrame
    nodes: DataFrame
    arity: int
    n_trees: int
    root: str | None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        """Read a manifest from the output folder of a completed `write_manifest` call."""
        summary, leaves, nodes = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("summary", "leaves", "nodes")
        )
        return cls(leaves, nodes, *summary.first())


@dataclass(frozen=True)
class Multiproof:
    """A subset of a manifest's `leaves`, with the minimal `nodes` each partition needs to recompute the root.

    It can be shipped with an excerpt of the dataset, so the recipient only needs the root from a trusted source.
    """

    leaves: DataFrame
    nodes: DataFrame
    arity: int
    n_trees: int

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Multiproof:
        """Read a multiproof from the output folder of a completed `write` call."""
        summary, leaves, nodes = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("summary", "leaves", "nodes")
        )
        return cls(leaves, nodes, *summary.first())

    def write(self, folder: str) -> None:
        """Write the multiproof to a new folder."""
        spark = self.leaves.sparkSession
        SharedPath(spark, folder).require_new()
        summary = spark.sql(f"SELECT {self.arity} AS arity, {self.n_trees}L AS n_trees")
        for name, table in {
            "leaves": self.leaves,
            "nodes": self.nodes,
            "summary": summary,
        }.items():
            write_table(table, f"{folder}/{name}")

    def expand(self, root: str | None) -> DataFrame:
        """Return the leaves with `place` dropped and `subroot`, `root` and `proof` columns added or overwritten.

        A proof has one step per level from the leaf to the root, holding that level's `left` and `right` siblings.
        Fails if any leaf does not verify against `root`, regardless of the nodes and positions supplied with it.
        """
        proof_schema = StructType.fromDDL(_PROOF_SCHEMA)
        arity = self.arity
        n_trees = self.n_trees

        def expand_partition(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
            return (
                _expand_proofs(
                    leaves, nodes, _ProofSubtree(leaves, n_trees, arity), root
                )
                if len(leaves)
                else pa.table({})
            )

        row = struct(
            *columns_except(self.leaves, ["place", *proof_schema.names])
        ).alias("row")
        leaves_df = self.leaves.select(row, "place.*", _leaf_partition())
        cogrouped = leaves_df.groupBy("partition").cogroup(
            self.nodes.groupBy("partition")
        )
        return cogrouped.applyInArrow(
            expand_partition, StructType([leaves_df.schema["row"], *proof_schema])
        ).select("row.*", *proof_schema.names)


def leaf_digest(*fields: Column | str) -> Column:
    """Hash the fields as strings, each prefixed with its UTF-8 byte length and a colon. Null is encoded as a hyphen."""
    texts = [
        (col(quoted(field)) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    ]
    return sha2(concat(*encoded), 256)


def write_manifest(
    df: DataFrame,
    folder: str,
    arity: int = 3,
    group_col: str = "source",
    id_col: str = "doc_id",
) -> Manifest:
    """Build Merkle trees over rows whose `leaf` column holds a `leaf_digest`, and write them to a new folder.

    Groups are sorted bytewise and leaves by id, then digest. Nulls sort first, and a null group key forms its own
    group. Duplicate rows become separate leaves. A single leaf is its group's subroot, and a single subroot is the
    root. A null `leaf` raises an error. All other columns except `place` are stored with the leaves, so drop large
    text columns first.
    """
    if arity < 2:
        raise ValueError("A node must have room for at least two children")
    spark = df.sparkSession
    SharedPath(spark, folder).require_new()
    with short_lived_folder(spark, "manifest") as scratch:
        leaves = write_table(
            _assign_leaf_positions(df, group_col, id_col, scratch), f"{folder}/leaves"
        )
        n_trees, max_width = leaves.selectExpr(
            "max(place.tree) + 1", "max(place.width)"
        ).first()
        leaf_nodes = _to_leaf_nodes(leaves)
        group_levels = list(
            _build_tree_levels(leaf_nodes, max_width or 0, arity, scratch)
        )
        subroots = _union_all([leaf_nodes, *group_levels]).filter("width = 1")
        top_leaves = subroots.selectExpr(
            f"{TOP_TREE}L", "0L", "tree", f"{n_trees or 0}L", "digest"
        ).toDF(*leaf_nodes.columns)
        top_levels = [
            top_leaves := store(top_leaves, scratch),
            *_build_tree_levels(top_leaves, n_trees or 0, arity, scratch),
        ]
        nodes = write_table(_union_all(group_levels + top_levels), f"{folder}/nodes")
    root = nodes.filter(f"tree = {TOP_TREE} AND width = 1")
    write_table(
        root.selectExpr(
            f"{arity} arity", f"{n_trees or 0}L n_trees", "max(digest) root"
        ),
        f"{folder}/summary",
    )
    return Manifest.read(spark, folder)


def build_proofs(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Build an inclusion proof for each given row of `manifest.leaves` (default: all). See `Multiproof.expand`."""
    return build_multiproof(
        manifest, manifest.leaves if leaves is None else leaves
    ).expand(manifest.root)


def build_multiproof(manifest: Manifest, leaves: DataFrame) -> Multiproof:
    """Build a multiproof for a subset of `manifest.leaves` by fetching its `missing_nodes`."""
    # Nearly all partitions request the nodes near the root, so look up each node once and join it back to the requests.
    requests = store(missing_nodes(manifest, leaves))
    all_nodes = _to_leaf_nodes(manifest.leaves).union(manifest.nodes)
    proof_nodes = store(
        join_lookup(
            all_nodes,
            requests.select(_COORDINATES).distinct(),
            _COORDINATES,
            "left_semi",
        )
    )
    return Multiproof(
        leaves,
        join_lookup(requests, proof_nodes, _COORDINATES, "inner"),
        manifest.arity,
        manifest.n_trees,
    )


def missing_nodes(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Return the coordinates of the proof nodes that each `partition` cannot compute from its own leaves."""
    arity, n_trees = manifest.arity, manifest.n_trees
    output_cols = ["partition", *_COORDINATES]

    def find_missing(positions: pa.Table) -> pa.Table:
        rows = [
            (positions["partition"][0].as_py(), *node)
            for node in _ProofSubtree(positions, n_trees, arity).missing()
        ]
        return pa.Table.from_struct_array(
            pa.array(rows, pa.struct(dict.fromkeys(output_cols, pa.int64())))
        )

    partitions = leaves.select("place.*", _leaf_partition()).groupBy("partition")
    return partitions.applyInArrow(
        find_missing, ", ".join(f"{name} bigint" for name in output_cols)
    )


def compare_copy(
    manifest: Manifest, copy_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Compare a dataset copy with the manifest and return each id's `status`: verified, changed, missing or unlisted.

    The copy must have a `leaf` column. The manifest's leaves are first verified against its root. An id is verified if
    both sides have the same leaves with the same counts, so a duplicated row counts as changed. Null is a valid id.
    """
    return _compare_leaves(build_proofs(manifest), copy_df, id_col)


def compare_excerpt(
    proof: Multiproof, root: str, excerpt_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Like `compare_copy`, but using only a subset of rows, their multiproof and a trusted `root`.

    This proves inclusion in the dataset, not completeness: the sender may have omitted rows.
    """
    return _compare_leaves(proof.expand(root), excerpt_df, id_col)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat_ws("", step.left, node, step.right), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, ordered from the leaf level up and from left to right."""
    return sha2(
        concat_ws(
            "", flatten(transform(proof, lambda step: concat(step.left, step.right)))
        ),
        256,
    )


def _compare_leaves(
    expected_df: DataFrame, received_df: DataFrame, id_col: str
) -> DataFrame:
    inputs = expected_df, received_df
    sides = [
        df.select(quoted(id_col), "leaf", lit(i)).toDF("id", "leaf", "side")
        for i, df in enumerate(inputs)
    ]
    counts = (
        _union_all(sides)
        .groupBy("id", "leaf")
        .agg(expr("sum(1 - side) AS listed"), expr("sum(side) AS received"))
    )
    status = expr("""
        CASE WHEN bool_and(listed = received) THEN 'verified' WHEN sum(received) = 0 THEN 'missing'
             WHEN sum(listed) = 0 THEN 'unlisted' ELSE 'changed' END""")
    return counts.groupBy("id").agg(status).toDF(id_col, "status")


def _assign_leaf_positions(
    df: DataFrame, group_col: str, id_col: str, scratch: str
) -> DataFrame:
    """Add a `place` struct: global `position`, `tree`, `index` within the tree, and the tree's leaf count (`width`)."""
    leaf = coalesce("leaf", raise_error("Every row of a manifest needs a leaf digest"))
    keyed = df.select(
        quoted(group_col),
        quoted(id_col),
        leaf,
        struct(*columns_except(df, ["place", "leaf"])),
    )
    ranked = with_position(
        store(keyed.toDF("group", "id", "leaf", "row"), scratch), "group", "id", "leaf"
    )
    groups = ranked.groupBy("group").agg(
        F.min("position").alias("start"), count("*").alias("width")
    )
    trees = store(
        with_position(store(groups, scratch), "start").withColumnRenamed(
            "position", "tree"
        ),
        scratch,
    )
    place_expr = "struct(position, tree, position - start AS index, width) AS place"
    return join_lookup(ranked, trees, ["group"]).selectExpr("row.*", "leaf", place_expr)


def _to_leaf_nodes(leaves: DataFrame) -> DataFrame:
    return leaves.selectExpr(
        "place.tree", "0L AS level", "place.index", "place.width", "leaf AS digest"
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _build_tree_levels(
    nodes: DataFrame, max_width: int, arity: int, scratch: str
) -> Iterator[DataFrame]:
    """Yield the internal nodes above the given leaf nodes. Grouping by subtree builds several levels per shuffle."""
    height, level = 1, 0
    while arity ** (height + 1) <= NODES_PER_SUBTREE:
        height += 1
    while arity**level < max_width:
        subtrees = nodes.filter(f"level = {level} AND width > 1")
        subtrees = subtrees.groupBy(
            "tree", "width", expr(f"index div {arity**height} AS subtree")
        )
        subtrees = subtrees.agg(
            expr("sort_array(collect_list(struct(index, digest))).digest AS row_0")
        )
        level_exprs = []
        for step in range(1, height + 1):
            children = f"concat_ws('', slice(row_{step - 1}, first, {arity}))"
            parents = f"transform(sequence(1, size(row_{step - 1}), {arity}), first -> sha2({children}, 256))"
            has_parents = col("width") > arity ** (step - 1)
            subtrees = with_columns_evaluated_once(
                subtrees, {f"row_{step}": when(has_parents, expr(parents))}
            )
            level_exprs.append(
                f"struct({level + step}L AS level, subtree * {arity ** (height - step)} AS first, "
                f"(width - 1) div {arity**step} + 1 AS width, row_{step} AS digests)"
            )
        levels = subtrees.selectExpr("tree", f"inline(array({', '.join(level_exprs)}))")
        exploded = levels.selectExpr("*", "posexplode(digests) AS (at, digest)")
        nodes = store(
            exploded.selectExpr(
                "tree", "level", "first + at AS index", "width", "digest"
            ),
            scratch,
        )
        level += height
        yield nodes


def _leaf_partition() -> Column:
    return expr(f"place.position div {LEAVES_PER_PARTITION} AS partition")


class _ProofSubtree:
    """The subtree connecting a set of `leaves` to the root. `children` lists every parent after its descendants."""

    def __init__(self, positions: pa.Table, n_trees: int, arity: int):
        self.leaves: list[Node] = []
        self.children: dict[Node, list[Node]] = {}
        leaf_indices, widths = defaultdict(set), {}
        for tree, index, width in zip(
            *(positions[name].to_pylist() for name in ("tree", "index", "width"))
        ):
            if not (
                0 <= tree < n_trees
                and 0 <= index < width == widths.setdefault(tree, width)
            ):
                raise ValueError(
                    "The places of the leaves do not fit into one manifest"
                )
            self.leaves.append(_canonical_node(tree, 0, index, width))
            leaf_indices[tree, width].add(index)
        leaf_indices[TOP_TREE, n_trees] = {tree for tree, _ in leaf_indices}
        for (tree, width), indices in leaf_indices.items():
            level = 0
            while width > 1:
                indices, parent_width = {index // arity for index in indices}, -(
                    -width // arity
                )
                for index in indices:
                    child_indices = range(
                        index * arity, min((index + 1) * arity, width)
                    )
                    self.children[
                        _canonical_node(tree, level + 1, index, parent_width)
                    ] = [(tree, level, child) for child in child_indices]
                level, width = level + 1, parent_width

    def missing(self) -> list[Node]:
        """Return the siblings along the proof paths that cannot be computed from the leaves."""
        return sorted(
            {
                child for children in self.children.values() for child in children
            }.difference(self.children, self.leaves)
        )


def _canonical_node(tree: int, level: int, index: int, width: int) -> Node:
    """Return a node's coordinates, mapping a group's subroot to its leaf position in the top-level tree."""
    return (
        (TOP_TREE, 0, tree) if width == 1 and tree != TOP_TREE else (tree, level, index)
    )


def _expand_proofs(
    leaves: pa.Table, nodes: pa.Table, subtree: _ProofSubtree, root: str
) -> pa.Table:
    leaf_digests = list(
        zip(subtree.leaves, pc.struct_field(leaves["row"], "leaf").to_pylist())
    )
    node_digests = dict(
        zip(
            zip(*(nodes[name].to_pylist() for name in _COORDINATES)),
            nodes["digest"].to_pylist(),
        )
    )
    digests = {node: node_digests.get(node) for node in subtree.missing()} | dict(
        leaf_digests
    )
    # Require well-formed digests. With arbitrary siblings, a digest quoted inside a document could verify as a leaf.
    if not all(_DIGEST.fullmatch(digest or "") for digest in digests.values()):
        raise ValueError("Some leaves or nodes are missing, or are not SHA-256 digests")
    for parent, children in subtree.children.items():
        digests[parent] = sha256(
            "".join(digests[child] for child in children).encode()
        ).hexdigest()
    root_node = next(reversed(subtree.children), subtree.leaves[0])
    if digests[root_node] != root or any(
        digests[node] != digest for node, digest in leaf_digests
    ):
        raise ValueError(
            "The leaves and the stored nodes do not lead to the manifest's root"
        )

    # Build each step once and reference it by index from every proof that includes it.
    steps, paths = [], {root_node: []}
    for parent, children in reversed(subtree.children.items()):
        siblings = [digests[child] for child in children]
        for i, child in enumerate(children):
            paths[child] = [len(steps), *paths[parent]]
            steps.append((siblings[:i], siblings[i + 1 :]))
    leaf_paths = pa.array(
        [paths[leaf] for leaf in subtree.leaves], pa.list_(pa.int32())
    )
    proofs = pa.ListArray.from_arrays(
        leaf_paths.offsets, pa.array(steps, _PROOF_STEP_TYPE).take(leaf_paths.values)
    )
    subroots = [digests[TOP_TREE, 0, tree] for tree in leaves["tree"].to_pylist()]
    return pa.table(
        {
            "row": leaves["row"],
            "subroot": subroots,
            "root": pa.repeat(root, len(leaves)),
            "proof": proofs,
        }
    )
