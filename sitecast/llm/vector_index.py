"""An inverted file (IVF) index of rotated vectors, stored in column blocks for `nearest_vectors`.

Each vector is assigned to the inverted list of its nearest centroid. Long lists are split into shards, and each shard
is stored as pages. A page holds its vectors' residuals from the centroid, after a shared random rotation, in blocks of
dimensions, so the leading blocks can be compared without touching the rest. It also holds the original vectors.

Identical vectors are stored once, under their smallest id, and a narrow mapping table records the other ids.
Duplicates therefore increase neither list length nor search cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count

from sitecast.llm.arrays import mix64, lengths_to_offsets
from sitecast.llm.broadcasts import CloudpickleBroadcast
from sitecast.llm.frames import WIDE_ROW_WRITE_OPTIONS, store
from sitecast.llm.shards import vectors_per_shard
from sitecast.llm.vectors import (
    DIGEST_EXPR,
    IS_NONZERO,
    StoredVectors,
    as_matrix,
    store_vectors,
    select_valid_vectors,
)
from sitecast.operators.joins import join_lookup
from sitecast.sources.paths import SharedPath
from sitecast.sources.scratch import short_lived_folder, create_scratch_dir
from sitecast.sources.tables import write_table

PAGE_VECTORS = 1024

_DISTANCES_AT_ONCE = 1 << 21
_SAMPLED_PER_LIST = 64
_FEWEST_SAMPLED_PER_LIST = 16
_CLUSTERING_STEPS = 10
_PAGE_SCHEMA = "shard bigint, list bigint, n_vectors bigint, ids binary, radius double, blocks array<binary>, originals binary"


@dataclass(frozen=True)
class IndexConfig:
    """Index settings: the maximum k-means sample size, the maximum number of lists, and the column block width.

    `max_numbers` caps the elements of each collected or broadcast matrix. High-dimensional vectors get a smaller sample
    and fewer lists, and a rotation matrix over the cap is an error. The limits do not affect which vectors are indexed.
    """

    sample_size: int = 1 << 16
    max_lists: int = 1 << 12
    block_width: int = 16
    seed: int = 0
    max_numbers: int = 1 << 24

    def __post_init__(self):
        if (
            min(self.sample_size, self.max_lists, self.block_width, self.max_numbers)
            < 1
        ):
            raise ValueError("All sizes must be at least 1")

    def sizes(self, n_vectors: int, width: int) -> tuple[int, int]:
        """Return the number of lists and the k-means sample size for `n_vectors` vectors of `width` dimensions."""
        max_rows = self.max_numbers // width
        if max_rows < width:
            raise ValueError(
                f"Rotating vectors of {width} components needs max_numbers of {width**2} or more"
            )
        n_lists = max(
            1,
            min(
                math.isqrt(n_vectors),
                self.max_lists,
                max_rows // _FEWEST_SAMPLED_PER_LIST,
            ),
        )
        return n_lists, min(self.sample_size, _SAMPLED_PER_LIST * n_lists, max_rows)


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata broadcast to tasks. The shards of list n run from `shard_offsets[n]` up to the next offset."""

    centres: np.ndarray
    shard_offsets: np.ndarray
    rotation: np.ndarray
    block_width: int
    original_type: type

    @classmethod
    def of(cls, table: pa.Table) -> IndexLayout:
        """Deserialise a layout from the output of `as_table`."""
        centres, offsets, rotation = (
            table[name][0].values.to_numpy()
            for name in ("centres", "offsets", "rotation")
        )
        width, block_width, original_type = (
            table[name][0].as_py() for name in ("width", "block_width", "type")
        )
        matrices = centres.reshape(-1, width), offsets, rotation.reshape(-1, width)
        return cls(*matrices, block_width, np.dtype(original_type).type)

    def as_table(self) -> pa.Table:
        """Serialise the layout as a single-row Arrow table."""
        arrays = {
            "centres": self.centres.ravel(),
            "offsets": self.shard_offsets,
            "rotation": self.rotation.ravel(),
        }
        metadata = {
            "width": self.width,
            "block_width": self.block_width,
            "type": np.dtype(self.original_type).name,
        }
        return pa.Table.from_pylist([arrays | metadata])

    @property
    def width(self) -> int:
        return len(self.rotation)

    def column_blocks(self, vectors: np.ndarray, list_no: int) -> list[np.ndarray]:
        """Return the vectors' rotated residuals from a list's centroid, split into blocks of dimensions."""
        rotated = (vectors[:, : self.width] - self.centres[list_no]) @ self.rotation
        return np.split(
            rotated, range(self.block_width, self.width, self.block_width), axis=1
        )


@dataclass(frozen=True)
class VectorIndex:
    """A built index: its `pages`, the duplicate mapping `copies` (id, original), the `IndexLayout`, and list sizes."""

    pages: DataFrame
    copies: DataFrame
    layout: CloudpickleBroadcast
    list_sizes: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> VectorIndex:
        """Load a completed index that `build_index` wrote to `folder`."""
        layout = IndexLayout.of(spark.read.parquet(f"{folder}/layout").toArrow())
        pages = spark.read.schema(_PAGE_SCHEMA).parquet(f"{folder}/pages")
        sizes = dict(pages.groupBy("list").sum("n_vectors").collect())
        list_sizes = np.array(
            [sizes.get(list_no, 0) for list_no in range(len(layout.centres))]
        )
        return cls(
            pages,
            spark.read.parquet(f"{folder}/copies"),
            CloudpickleBroadcast(spark, layout),
            list_sizes,
        )


class Page:
    """The decoded vectors of a stored page."""

    def __init__(self, row: dict, layout: IndexLayout):
        def decode_matrix(buffer: bytes, dtype: type) -> np.ndarray:
            return (
                np.frombuffer(buffer, dtype).reshape(row["n_vectors"], -1).astype(float)
            )

        self.list_no = row["list"]
        self.radius = row["radius"]
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.blocks = [
            decode_matrix(block, np.float32) * self.radius
            for block in row.get("blocks", ())
        ]
        self.originals = decode_matrix(row["originals"], layout.original_type)


def build_index(
    table: DataFrame,
    config: IndexConfig = IndexConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    folder: str | None = None,
) -> VectorIndex:
    """Build an index over all vectors in a table, using about sqrt(n) lists for n distinct vectors.

    Only the centroids are fitted on a sample, which is selected by id hash. A row is dropped if its id is null, or its
    vector is null, empty, zero or has a null or non-finite component. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded.

    Pass a new `folder` to persist the index for later Spark applications.
    """
    spark = table.sparkSession
    folder = folder or f"{create_scratch_dir(spark, 'index')}/index"
    SharedPath(spark, folder).require_new()
    with short_lived_folder(spark, "index") as scratch_dir:
        valid_df = select_valid_vectors(
            table, id_col, vector_col, IS_NONZERO
        ).selectExpr("*", DIGEST_EXPR)
        vectors = _deduplicate_vectors(
            store_vectors(valid_df, scratch_dir), f"{folder}/copies", scratch_dir
        )
        n_lists, sample_size = config.sizes(vectors.count, vectors.width)
        sample = vectors.draw(sample_size, config.seed)
        layout = CloudpickleBroadcast(
            spark, _fit_layout(sample, vectors.count, vectors.width, n_lists, config)
        )

        @arrow_udf("bigint")
        def assign_shard(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
            offsets = layout.value.shard_offsets
            list_nos = _assign_centroids(
                as_matrix(embeddings, float, layout.value.width), layout.value.centres
            )
            hashes = (mix64(ids.to_numpy().view(np.uint64)) >> 1).astype(np.int64)
            return pa.array(offsets[list_nos] + hashes % np.diff(offsets)[list_nos])

        shards = vectors.rows.select(
            "id", "vector", assign_shard("id", "vector").alias("shard")
        ).groupBy("shard")
        pages = shards.applyInArrow(
            lambda rows: _build_pages(rows, layout.value), _PAGE_SCHEMA
        )
        pages.write.options(**WIDE_ROW_WRITE_OPTIONS).parquet(f"{folder}/pages")
    spark.createDataFrame(layout.value.as_table()).write.parquet(f"{folder}/layout")
    return VectorIndex.read(spark, folder)


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances in one matrix product. Rounding error scales with norms, not distances."""
    x_sq_norms, y_sq_norms = (
        np.einsum("ij,ij->i", vectors, vectors) for vectors in (x, y)
    )
    left = (x, x_sq_norms, np.ones(len(x)))
    right = (-2 * y, np.ones(len(y)), y_sq_norms)
    return np.column_stack(left) @ np.column_stack(right).T


def _deduplicate_vectors(
    vectors: StoredVectors, path: str, scratch_dir: str
) -> StoredVectors:
    """Deduplicate vectors, keeping the smallest id. Write each dropped id and its `original` id to `path`."""
    groups = vectors.rows.groupBy("digest").agg(
        F.min("id").alias("original"), count("*").alias("n_ids")
    )
    joined_df = join_lookup(
        vectors.rows,
        store(groups.filter("n_ids > 1").drop("n_ids"), scratch_dir),
        ["digest"],
    )
    n_duplicates = write_table(
        joined_df.filter("id > original").select("id", "original"), path
    ).count()
    return replace(
        vectors,
        rows=joined_df.filter("(id > original) IS NOT TRUE"),
        count=vectors.count - n_duplicates,
    )


def _assign_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batch_size = _DISTANCES_AT_ONCE // len(centres) + 1
    batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
    return np.concatenate(
        [squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _fit_layout(
    sample: pa.Table, n_vectors: int, width: int, n_lists: int, config: IndexConfig
) -> IndexLayout:
    """Fit the centroids with k-means, and allocate shards to each list in proportion to its share of the sample."""
    rng = np.random.default_rng(config.seed)
    points = (
        as_matrix(sample["vector"], float, width)
        if len(sample)
        else np.zeros((1, width))
    )
    centres = rng.permutation(np.unique(points, axis=0))[:n_lists]
    for _ in range(_CLUSTERING_STEPS):
        assignments = _assign_centroids(points, centres)
        sums = np.zeros(centres.shape)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centres))
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    list_fractions = np.bincount(
        _assign_centroids(points, centres), minlength=len(centres)
    ) / len(points)
    n_shards = (list_fractions * n_vectors // vectors_per_shard(width)).astype(
        np.int64
    ) + 1
    rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
    original_type = (
        np.float32 if sample["vector"].type.value_type == pa.float32() else np.float64
    )
    return IndexLayout(
        centres,
        lengths_to_offsets(n_shards),
        rotation,
        config.block_width,
        original_type,
    )


def _build_pages(shard_rows: pa.Table, layout: IndexLayout) -> pa.Table:
    shard_rows, shard = shard_rows.sort_by("id"), shard_rows["shard"][0].as_py()
    list_no = int(np.searchsorted(layout.shard_offsets, shard, "right")) - 1
    ids = shard_rows["id"].to_numpy()
    vectors = as_matrix(shard_rows["vector"], layout.original_type, layout.width)

    def encode_page(page_slice: slice) -> dict:
        blocks = layout.column_blocks(vectors[page_slice], list_no)
        # Scale by the page radius so that residuals of any magnitude fit in float32.
        radius = float(np.linalg.norm(np.hstack(blocks), axis=1).max())
        return {
            "shard": shard,
            "list": list_no,
            "n_vectors": len(ids[page_slice]),
            "ids": ids[page_slice].tobytes(),
            "radius": radius,
            "blocks": [
                (block / (radius or 1)).astype(np.float32).tobytes() for block in blocks
            ],
            "originals": vectors[page_slice].tobytes(),
        }

    return pa.Table.from_pylist(
        [
            encode_page(slice(i, i + PAGE_VECTORS))
            for i in range(0, len(ids), PAGE_VECTORS)
        ]
    )
