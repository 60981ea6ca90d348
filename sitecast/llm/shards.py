"""Vector search over shards of bounded size. Each query probes only the shards that can still improve its result."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
    size,
)

from sitecast.llm.arrays import run_offsets
from sitecast.llm.frames import store, with_position
from sitecast.operators.joins import join_lookup, measure_table_bytes

# Number of elements per candidate shard and per query block. These affect the plan, not the result.
SHARD_NUMBERS = 2 << 20
BLOCK_NUMBERS = 2 << 20

# Each pass over the norm-ordered shards multiplies the total number of shards covered by this factor.
_SWEEP_GROWTH = 8
# Maximum number of shard norms collected to the driver. Other shards use the preceding norm as an upper bound.
_MAX_MARKS = 1024
# Tolerance applied to floating-point bounds, so that rounding never prunes a valid result.
SAFETY = 1e-6


def vectors_per_shard(width: int) -> int:
    return max(1, SHARD_NUMBERS // (width + 1))


def _assign_shards(vectors: DataFrame, width: int, *order: Column | str) -> DataFrame:
    """Add each vector's `position` in the given sort order, and its `shard`, a range of consecutive positions."""
    return with_position(vectors, *order).withColumn(
        "shard", expr(f"position div {vectors_per_shard(width)}")
    )


def _min_required_norm(threshold: Column) -> Column:
    """Return the minimum norm a vector needs for an inner product of `threshold` with a query of norm `length`."""
    return threshold / greatest("length", lit(0.5)) * (1 - SAFETY)


def _iter_sweep_ranges(n_steps: int) -> Iterator[range]:
    yield (steps := range(1))
    while steps.stop < n_steps:
        yield (steps := range(steps.stop, min(steps.stop * _SWEEP_GROWTH, n_steps)))


class LengthShards:
    """Vectors sharded by descending norm (`length`). `members` holds the vectors with their shard assignments."""

    def __init__(self, vectors: DataFrame, n_vectors: int, width: int):
        self.members = _assign_shards(vectors, width, desc("length"), "id")
        self.n_shards = -(-n_vectors // vectors_per_shard(width))
        self._stride = self.n_shards // _MAX_MARKS + 1
        bounds = self.members.filter(
            f"position % {self._stride * vectors_per_shard(width)} = 0"
        ).select("length")
        self._marks = [norm for (norm,) in bounds.collect()] or [0.0]

    def sweeps(self) -> Iterator[range]:
        """Yield exponentially growing shard ranges. Results from one pass prune many shards from the next."""
        return _iter_sweep_ranges(self.n_shards)

    def visits(self, queries: DataFrame, threshold: Column, shards: range) -> DataFrame:
        """Return one row per query and `shard` whose maximum norm allows an inner product of at least `threshold`."""
        bounds = expr(f"array({', '.join(f'{norm!r}D' for norm in self._marks)})")
        n_eligible = (
            size(
                F.filter(bounds, lambda norm: norm >= _min_required_norm(threshold))
            ).cast("bigint")
            * self._stride
        )
        active = queries.withColumn(
            "reach", least(n_eligible, lit(shards.stop))
        ).filter(f"reach > {shards.start}")
        return active.withColumn(
            "shard", expr(f"explode(sequence({shards.start}L, reach - 1))")
        ).drop("reach")


class LabelShards:
    """Like `LengthShards` within each `label`, for queries limited to their own label. Small labels share a shard."""

    def __init__(self, vectors: DataFrame, width: int):
        self.members = _assign_shards(vectors, width, "label", desc("length"), "id")
        shard_stats = self.members.groupBy("label", "shard").agg(
            F.max("length").alias("longest")
        )
        # A label may begin at the very end of a shard, so its first two shards are probed in the same step.
        step = greatest(
            col("shard") - F.min("shard").over(Window.partitionBy("label")) - 1, lit(0)
        )
        self._homes = store(shard_stats.withColumn("turn", step))

    def sweeps(self) -> Iterator[range]:
        """Yield exponentially growing ranges of steps through each label's shards."""
        return _iter_sweep_ranges(
            self._homes.selectExpr("coalesce(max(turn), 0) + 1").first()[0]
        )

    def visits(self, queries: DataFrame, threshold: Column, steps: range) -> DataFrame:
        """Return one row per query and `shard` where a vector with the same label could score at least `threshold`."""
        shard_stats = self._homes.filter(
            col("turn").between(steps.start, steps.stop - 1)
        ).drop("turn")
        return join_lookup(queries, shard_stats, ["label"], "inner").filter(
            col("longest") >= _min_required_norm(threshold)
        )


def meet(
    probes: DataFrame,
    candidates: DataFrame,
    width: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block of a `shard`'s probes, which need an `id`, with all its candidates and apply `func`.

    A shard is replicated once per query block, so shards with no probes are never shuffled.
    """
    block_size = max(1, BLOCK_NUMBERS // (width + 1))
    block_counts = store(
        probes.groupBy("shard").agg(expr(f"ceil(count(*) / {block_size}) AS n_blocks"))
    )
    n_bytes = measure_table_bytes(block_counts)

    def group_by_block(df: DataFrame, block_expr: str):
        assigned = join_lookup(
            df, block_counts, ["shard"], "inner", n_bytes
        ).withColumn("block", expr(block_expr))
        # Both sides may derive from the same table, so alias the columns to avoid ambiguous references.
        return assigned.selectExpr(
            *(f"{name} AS {name}" for name in [*df.columns, "block"])
        ).groupBy("shard", "block")

    probe_groups = group_by_block(probes, "pmod(xxhash64(id), n_blocks)")
    candidate_groups = group_by_block(candidates, "explode(sequence(0L, n_blocks - 1))")
    return probe_groups.cogroup(candidate_groups).applyInArrow(
        lambda block, shard: (
            func(block, shard) if len(block) and len(shard) else pa.table({})
        ),
        schema,
    )


def top_k_per_key(
    found: DataFrame, k: int, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the top `k` rows per key with their `rank`. Spark applies the limit in each task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return found.withColumn("rank", rank).filter(col("rank") <= k)


class TopKScores:
    """The running top `k` scores of each search, subject to its minimum score. Ties go to the smaller id."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self._floors = min_scores
        self._nothing = (
            -np.inf if min_scores.dtype.kind == "f" else np.iinfo(min_scores.dtype).min
        )
        self._scores = np.full((len(min_scores), k), self._nothing, min_scores.dtype)
        self._ids = np.full((len(min_scores), k), np.iinfo(np.int64).min)

    def bars(self) -> np.ndarray:
        """Return the score threshold that a new candidate must meet in each search."""
        return np.maximum(self._floors, self._scores[:, -1])

    def offer(
        self, search_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into the top `k`. A candidate must not be offered to the same search twice."""
        k = self._scores.shape[1]
        kth_scores = self._scores[search_idx, -1]
        qualifies = (scores >= self._floors[search_idx]) & (
            (scores > kth_scores)
            | (scores == kth_scores) & (ids < self._ids[search_idx, -1])
        )
        updated = np.unique(search_idx[qualifies])
        search_idx = np.concatenate([search_idx[qualifies], np.repeat(updated, k)])
        ids = np.append(ids[qualifies], self._ids[updated])
        scores = np.append(scores[qualifies], self._scores[updated])
        order = np.lexsort((~ids, scores, ~search_idx))[::-1]
        top_k_idx = order[run_offsets(search_idx[order])[:-1, None] + np.arange(k)]
        self._ids[updated], self._scores[updated] = ids[top_k_idx], scores[top_k_idx]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the search index, id and score of every current result."""
        is_filled = self._scores > self._nothing
        return np.nonzero(is_filled)[0], self._ids[is_filled], self._scores[is_filled]
