"""Approximate nearest neighbours by an adaptive dimension scan (ADSampling; Gao and Long, 2023).

A query probes the lists of a `vector_index` whose centres are nearest. After a random rotation, the distance over the
first d of D dimensions estimates the whole one. So after each column block a hypothesis test abandons the candidates
whose estimate exceeds the query's k-th distance so far by more than the factor 1 + confidence / sqrt(d). Those that
pass all tests are measured exactly, on the original vectors.

The very nearest lists are scanned first, so that the tests in all others start from a tight distance. The number of
lists is not guessed: a sample of the queries is also searched by brute force. Half of it tells how many lists hold the
true neighbours, and all of it then measures the recall that the search has reached.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, explode, lit

from sitecast.llm.arrays import enumerate_rows, sparse_nonzero, lengths_to_offsets
from sitecast.llm.frames import store
from sitecast.llm.shards import SAFETY, TopKScores, top_k_per_key, meet
from sitecast.llm.vector_index import IndexLayout, Page, VectorIndex, squared_distances
from sitecast.llm.vectors import (
    IS_NONZERO,
    as_matrix,
    store_vectors,
    select_valid_vectors,
)
from sitecast.operators.joins import join_lookup

# The first sweep scans the nearest lists until they hold this many times the neighbours asked for.
_FIRST_SWEEP = 32
_QUERIES_AT_ONCE = 256
_PAIRS_AT_ONCE = 1 << 14
# While more than this share of the pairs is left, a block is compared by one matrix product, and after that singly.
_DENSE_SHARE = 0.06
_FOUND_SCHEMA = "query_id bigint, id bigint, score double"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Probing:
    """The recall to reach, the most queries on which it is measured, and how sure a test must be to abandon."""

    min_recall: float = 0.95
    n_audited: int = 256
    confidence: float = 2.1
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.min_recall <= 1
            or self.n_audited < 1
            or not 0 < self.confidence < np.inf
        ):
            raise ValueError(
                "The recall must lie between 0 and 1, and the audit and the confidence be positive"
            )


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` found, the `recall` measured against brute force, and the number of lists probed for it."""

    neighbours: DataFrame
    recall: float
    n_probes: int


class Pairs(NamedTuple):
    """Pairs of a query and a member, ordered by query, with their squared distances."""

    query: np.ndarray
    member: np.ndarray
    squares: np.ndarray

    @classmethod
    def marked(cls, squares: np.ndarray, marks: np.ndarray) -> Pairs:
        cells = sparse_nonzero(marks)
        return cls(*cells, squares[cells])

    def within(self, limits: np.ndarray) -> Pairs:
        """The pairs that do not pass their query's limit."""
        kept = np.flatnonzero(self.squares <= limits[self.query])
        return Pairs(*(column[kept] for column in self))


def nearest_vectors(
    queries: DataFrame,
    index: VectorIndex,
    k: int,
    probing: Probing = Probing(),
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> SearchResult:
    """Each query's `k` nearest found: `query_id`, `rank`, the vector's id and `score`, the Euclidean distance.

    Distances are exact, in double precision. Ties go to the smaller id, and a query with fewer candidates gets them
    all. A search that misses `min_recall` is repeated with more lists and more cautious tests, until at worst it is
    exact. Queries follow the rules of `build_index` for odd and repeated rows. No other column is kept.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    asking = store_vectors(
        select_valid_vectors(queries, id_col, vector_col, IS_NONZERO)
    )
    width = max(asking.width, index.layout.value.width)
    layout = index.layout
    # One of the nearest may be the query itself.
    n_sought = k + skip_own_id
    first_copies = store(
        top_k_per_key(index.copies, n_sought, ["original"], "id").drop("rank")
    )

    def nearest(found: DataFrame, count: int = n_sought) -> DataFrame:
        return top_k_per_key(found, count, ["query_id"], "score", "id")

    def with_copies(paged: DataFrame) -> DataFrame:
        copies = join_lookup(
            paged.withColumnRenamed("id", "original"),
            first_copies,
            ["original"],
            "inner",
        )
        found = paged.unionByName(copies.drop("original"))
        return nearest(found.filter("id != query_id") if skip_own_id else found, k)

    def sweep(planned: DataFrame, shards: str, confidence: float) -> DataFrame:
        def scan(block: pa.Table, pages: pa.Table) -> pa.Table:
            return _scan_shard(
                _TopKNeighbours(block, width, n_sought), pages, layout.value, confidence
            )

        visits = planned.select(
            "id", "vector", "radius", explode(shards).alias("shard")
        )
        return meet(visits, index.pages, width, scan, _FOUND_SCHEMA)

    audited = asking.draw(probing.n_audited, probing.seed)
    truth = with_copies(
        store(nearest(_brute_force_search(audited, index, width, n_sought)))
    ).toArrow()
    n_probes = _probes_needed(
        audited[: (len(audited) + 1) // 2],
        truth,
        layout.value,
        (1 + probing.min_recall) / 2,
    )
    confidence = probing.confidence
    while True:
        planned = store(
            asking.rows.withColumn(
                "plan", _plan_shard_probes(index, n_probes, _FIRST_SWEEP * k)
            )
        )
        near = store(
            nearest(
                sweep(
                    planned.withColumn("radius", lit(np.inf)), "plan.near", confidence
                )
            )
        )
        radii = near.filter(col("rank") == n_sought).selectExpr(
            "query_id AS id", "score AS radius"
        )
        far = sweep(
            planned.join(radii, "id", "left").fillna({"radius": np.inf}),
            "plan.far",
            confidence,
        )
        best = store(with_copies(store(nearest(far.union(near.drop("rank"))))))
        recall = _recall(best, truth)
        _log.info(
            "Probing %d of %d lists has a recall of %.4f",
            n_probes,
            len(index.list_sizes),
            recall,
        )
        if recall >= probing.min_recall or confidence == np.inf:
            return SearchResult(
                best.select("query_id", "rank", col("id").alias(id_col), "score"),
                recall,
                n_probes,
            )
        confidence = 2 * confidence if n_probes < len(index.list_sizes) else np.inf
        n_probes = min(2 * n_probes, len(index.list_sizes))


def adaptive_scan(
    queries: list[np.ndarray], members: list[np.ndarray], limits: np.ndarray
) -> tuple[Pairs, int]:
    """The pairs that pass every test on two sides' column blocks, and how many blocks of pairs were compared.

    A pair is abandoned once its sum passes the query's limit for that block. As soon as few pairs are left, only those
    are touched again.
    """
    blocks = zip(queries, members, limits.T)
    own, theirs, limit = next(blocks)
    sums = squared_distances(own, theirs)
    alive = sums <= limit[:, None]
    n_compared = sums.size
    while np.count_nonzero(alive) > _DENSE_SHARE * alive.size and (
        block := next(blocks, None)
    ):
        own, theirs, limit = block
        sums += squared_distances(own, theirs)
        alive &= sums <= limit[:, None]
        n_compared += sums.size

    pairs = Pairs.marked(sums, alive)
    for own, theirs, limit in blocks:
        differences = own[pairs.query] - theirs[pairs.member]
        n_compared += len(differences)
        pairs = pairs._replace(
            squares=pairs.squares + np.einsum("ij,ij->i", differences, differences)
        ).within(limit)
    return pairs, n_compared


def tolerated_shares(block_widths: list[int], confidence: float) -> np.ndarray:
    """After each block, the greatest share of a distance that the tests expect in the dimensions seen so far."""
    seen = np.cumsum(block_widths)
    return np.minimum(np.sqrt(seen / seen[-1]) * (1 + confidence / np.sqrt(seen)), 1)


class _TopKNeighbours:
    """The nearest vectors so far of some queries, within their `radius` if they have one."""

    def __init__(self, queries: pa.Table, width: int, k: int):
        self.ids = queries["id"].to_numpy()
        self.vectors = as_matrix(queries["vector"], float, width)
        radii = (
            queries["radius"].to_numpy()
            if "radius" in queries.column_names
            else np.full(len(queries), np.inf)
        )
        self._k, self._best = k, TopKScores(-radii, k)

    def parts(self) -> list[np.ndarray]:
        return np.split(
            np.arange(len(self.ids)),
            range(_QUERIES_AT_ONCE, len(self.ids), _QUERIES_AT_ONCE),
        )

    def radii(self) -> np.ndarray:
        return -self._best.bars()

    def verify(
        self, some: np.ndarray, page: Page, pairs: Pairs, errors: np.ndarray
    ) -> None:
        """Measure exactly the pairs that may be results, by squared distances whose roots are off by `errors`."""
        n_pairs = np.bincount(pairs.query, minlength=len(some))
        cut = np.full(len(some), np.inf)
        if len(crowded := np.flatnonzero(n_pairs > self._k)):
            ascending = pairs.squares[np.lexsort((pairs.squares, pairs.query))]
            last = ascending[lengths_to_offsets(n_pairs)[crowded] + self._k - 1]
            cut[crowded] = np.square(np.sqrt(last.clip(0)) + 2 * errors[crowded])
        pairs = pairs.within(cut)
        for first in range(0, len(pairs.query), _PAIRS_AT_ONCE):
            query, member, _ = (
                column[first : first + _PAIRS_AT_ONCE] for column in pairs
            )
            differences = self.vectors[some[query]]
            differences[:, : page.originals.shape[1]] -= page.originals[member]
            self._best.offer(
                some[query],
                page.ids[member],
                -np.sqrt(np.square(differences).sum(axis=1)),
            )

    def found(self) -> pa.Table:
        query, ids, scores = self._best.found()
        return pa.table({"query_id": self.ids[query], "id": ids, "score": -scores})


def _scan_shard(
    neighbours: _TopKNeighbours, pages: pa.Table, layout: IndexLayout, confidence: float
) -> pa.Table:
    blocks = layout.column_blocks(neighbours.vectors, pages["list"][0].as_py())
    shares = tolerated_shares([block.shape[1] for block in blocks], confidence)
    from_centre = np.linalg.norm(np.hstack(blocks), axis=1)
    # Pages are taken in a fixed order, so that a repeated task tests against the same distances.
    for row in pages.sort_by("ids").to_pylist():
        page = Page(row, layout)
        radii = neighbours.radii()
        for some in neighbours.parts():
            errors = SAFETY * (from_centre[some] + page.radius)
            limits = np.square(radii[some, None] * shares + errors[:, None])
            pairs, _ = adaptive_scan(
                [block[some] for block in blocks], page.blocks, limits
            )
            neighbours.verify(some, page, pairs, errors)
    return neighbours.found()


def _lists_by_distance(
    vectors: pa.Array | pa.ChunkedArray, layout: IndexLayout
) -> np.ndarray:
    points = as_matrix(vectors, float, layout.width)[:, : layout.width]
    return np.argsort(squared_distances(points, layout.centres), axis=1, kind="stable")


def _plan_shard_probes(index: VectorIndex, n_probes: int, n_near: int) -> Column:
    """The shards of a `vector`'s nearest lists: `near` until they hold `n_near` vectors, `far` up to `n_probes`."""
    layout, sizes = index.layout, index.list_sizes

    def shards_of(lists: np.ndarray, chosen: np.ndarray) -> pa.Array:
        offsets = layout.value.shard_offsets
        n_shards = np.diff(offsets)[lists] * chosen
        entry, place = enumerate_rows(n_shards.ravel())
        return pa.ListArray.from_arrays(
            lengths_to_offsets(n_shards.sum(axis=1)),
            offsets[lists.ravel()[entry]] + place,
        )

    @arrow_udf("near array<bigint>, far array<bigint>")
    def plan(vectors: pa.Array) -> pa.Array:
        plans = []
        for first in range(0, len(vectors), _QUERIES_AT_ONCE):
            lists = _lists_by_distance(
                vectors[first : first + _QUERIES_AT_ONCE], layout.value
            )
            is_near = np.cumsum(sizes[lists], axis=1) - sizes[lists] < n_near
            is_far = ~is_near & (np.arange(len(sizes)) < n_probes)
            both = [shards_of(lists, is_near), shards_of(lists, is_far)]
            plans.append(pa.StructArray.from_arrays(both, ["near", "far"]))
        return pa.concat_arrays(plans)

    return plan("vector")


def _brute_force_search(
    queries: pa.Table, index: VectorIndex, width: int, k: int
) -> DataFrame:
    """Each task's true neighbours of a few queries, with their `list`, from one scan of all original vectors."""
    layout = index.layout

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neighbours, list_of = _TopKNeighbours(queries, width, k), {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            page = Page(row, layout.value)
            radii = neighbours.radii()
            centre = layout.value.centres[page.list_no]
            for some in neighbours.parts():
                offsets = neighbours.vectors[some, : len(centre)] - centre
                errors = SAFETY * (np.linalg.norm(offsets, axis=1) + page.radius)
                squares = squared_distances(offsets, page.originals - centre)
                pairs = Pairs.marked(
                    squares, squares <= np.square(radii[some] + errors)[:, None]
                )
                neighbours.verify(some, page, pairs, errors)
                list_of |= dict.fromkeys(
                    page.ids[np.unique(pairs.member)].tolist(), page.list_no
                )
        found = neighbours.found()
        lists = pa.array(
            [list_of[member] for member in found["id"].to_pylist()], pa.int64()
        )
        yield from found.append_column("list", lists).to_batches()

    return index.pages.drop("blocks").mapInArrow(
        search, f"{_FOUND_SCHEMA}, list bigint"
    )


def _probes_needed(
    queries: pa.Table, truth: pa.Table, layout: IndexLayout, coverage: float
) -> int:
    """How many of their nearest lists hold this share of some queries' true neighbours."""
    turns = dict(
        zip(
            queries["id"].to_pylist(),
            np.argsort(_lists_by_distance(queries["vector"], layout), axis=1),
        )
    )
    needed = [
        turns[row["query_id"]][row["list"]] + 1
        for row in truth.to_pylist()
        if row["query_id"] in turns
    ]
    return int(np.quantile(needed or [1], coverage, method="higher"))


def _recall(best: DataFrame, truth: pa.Table) -> float:
    """The share of the true neighbours that were found. One that is as near as the last of them stands in for it."""
    if len(truth) == 0:
        return 1.0
    farthest = truth.group_by("query_id").aggregate([("score", "max")])
    audited = best.join(
        broadcast(best.sparkSession.createDataFrame(farthest)), "query_id"
    )
    return audited.filter("score <= score_max * (1 + 1e-12)").count() / len(truth)
