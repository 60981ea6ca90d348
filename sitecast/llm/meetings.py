"""Buckets of similar vectors, each small enough for one task to compare all pairs in a single matrix product."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64

from sitecast.llm.arrays import row_slices, run_offsets
from sitecast.llm.vectors import as_unit_vectors
from sitecast.operators.joins import fixed_row_bytes, join_lookup
from sitecast.sources.scratch import materialize

# Buckets with more rows than this are split by salting.
MEETING_SIZE = 1536

_CELL_SIZE = 128


def n_hyperplanes(n_vectors: int) -> int:
    """Return the number of hyperplanes needed to partition `n_vectors` into buckets of about `_CELL_SIZE`."""
    return max(0, round(math.log2(max(n_vectors, 1) / _CELL_SIZE)))


def hyperplane_cells(
    width: int, n_planes: int, n_tables: int, seed: Sequence[int]
) -> Column:
    """Return an array with the bucket ID of the `vector` column in each of `n_tables` random-hyperplane LSH tables."""
    rng = np.random.default_rng(seed)
    normals = rng.standard_normal((n_tables, width, n_planes))
    table_offsets = rng.integers(0, 2**62, (n_tables, 1))

    @arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        unit_vectors = as_unit_vectors(vectors, width)
        signatures = np.array(
            [
                (unit_vectors @ planes > 0) @ (1 << np.arange(n_planes))
                for planes in normals
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * n_tables,
            (table_offsets + signatures).T.ravel(),
        )

    return hash_vectors("vector")


def find_skewed_buckets(df: DataFrame, size_threshold: int | None = None) -> DataFrame:
    """Return the ID (`meeting`) and split count (`n_parts`) of buckets over `size_threshold` or else `MEETING_SIZE`."""
    skewed_df = (
        df.groupBy("meeting")
        .count()
        .filter(col("count") > (size_threshold or MEETING_SIZE))
    )
    return materialize(
        skewed_df.selectExpr("meeting", f"ceil(count / {MEETING_SIZE}) AS n_parts")
    )


def map_buckets(
    df: DataFrame,
    skewed_df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Split skewed buckets by salting, then apply `func` to batches of whole buckets sorted by `meeting` and `node`."""
    if n_skewed := skewed_df.count():
        salt = pmod(xxhash64("meeting", "node"), col("n_parts"))
        df = join_lookup(
            df,
            skewed_df,
            ["meeting"],
            lookup_bytes=n_skewed * fixed_row_bytes(skewed_df),
        )
        df = df.withColumn("meeting", xxhash64("meeting", salt)).drop("n_parts")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "meeting"):
            offsets = run_offsets(batch["meeting"].to_numpy())
            for chunk in row_slices(offsets, MEETING_SIZE):
                yield func(batch[offsets[chunk.start] : offsets[chunk.stop]])

    return (
        df.repartition("meeting")
        .sortWithinPartitions("meeting", "node")
        .mapInArrow(process_partition, schema)
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that all rows with the same key are in the same batch."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        last_key_start = run_offsets(rows[key].to_numpy())[-2]
        if last_key_start:
            yield rows[:last_key_start]
        pending = rows[last_key_start:]
    if pending is not None:
        yield pending
