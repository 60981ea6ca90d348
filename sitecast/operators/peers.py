"""Find each site's most highly correlated peers with an exact all-pairs search.

Sites are partitioned into blocks of bounded size, and each pair of blocks (a tile) is processed within one task. The
sufficient statistics for the correlations are computed per period by matrix multiplication, using only the sites with
readings in that period. Pairs of readings are never materialized as rows, and a tile emits only each site's top peers.

Blocks are written once to the shared folder, and each task reads the blocks for its tiles. Runtime is quadratic in the
number of sites, but readings are never replicated per tile. The folder must be accessible from every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from sitecast.operators.joins import join_lookup
from sitecast.operators.ordering import with_prefix_sum
from sitecast.sources.folders import resolve
from sitecast.sources.scratch import stash, create_scratch_dir

# Block size limits. They affect the execution plan, never the result.
SITES_PER_BLOCK = 1024
HOURS_PER_BLOCK = 2 << 20

_PERIOD_HOURS = 256
_TILES_PER_TASK = 8
_MAX_TASKS = 500_000
# If a variance is below this fraction of the sum of squares, rounding error may dominate, so the pair is recomputed
# individually.
_DOUBTFUL_SHARE = 1e-6
_PEER_SCHEMA = "site bigint, peer_site bigint, n_hours bigint, correlation double"


def find_correlated_sites(
    series: DataFrame, n_peers: int = 5, min_hours: int = 48
) -> DataFrame:
    """Return each site's top `n_peers` peers, ranked by Pearson `correlation` over their `n_hours` shared hours.

    `series` has one finite value per site and hour. Two sites qualify if they share at least `min_hours` hours and
    neither is constant over those hours. Ties are broken by lowest `peer_site`, and sites without peers are omitted.
    """
    if n_peers < 1 or min_hours < 2:
        raise ValueError("Ask for at least one peer and at least two shared hours")
    spark = series.sparkSession
    folder = f"{create_scratch_dir(spark, 'peers')}/blocks"
    block_ids = _write_blocks(series, min_hours, folder)
    file_system, root = resolve(folder)

    def load_block(index: int) -> _SeriesBlock:
        return _SeriesBlock(
            pq.read_table(
                f"{root}/block={block_ids[index]}",
                filesystem=file_system,
                partitioning=None,
            )
        )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_idx, right_start in zip(*batch.to_pydict().values()):
                left = load_block(left_idx)
                for right_idx in range(
                    right_start, min(right_start + _TILES_PER_TASK, len(block_ids))
                ):
                    yield from _search_tile(
                        left,
                        left if right_idx == left_idx else load_block(right_idx),
                        n_peers,
                        min_hours,
                    ).to_batches()

    right_starts_sql = (
        f"explode(sequence(id, {len(block_ids) - 1}L, {_TILES_PER_TASK}L)) AS first"
    )
    n_tasks = min(
        max(sum(-(-n // _TILES_PER_TASK) for n in range(len(block_ids) + 1)), 1),
        _MAX_TASKS,
    )
    tile_groups = spark.range(0, len(block_ids), numPartitions=1).selectExpr(
        "id AS low", right_starts_sql
    )
    candidates = tile_groups.repartition(n_tasks).mapInArrow(search_tiles, _PEER_SCHEMA)
    rank = row_number().over(
        Window.partitionBy("site").orderBy(desc("correlation"), "peer_site")
    )
    return candidates.select(
        "site", rank.alias("rank"), "peer_site", "n_hours", "correlation"
    ).filter(f"rank <= {n_peers}")


def _write_blocks(series: DataFrame, min_hours: int, folder: str) -> list[int]:
    """Write the series of eligible sites to Parquet, partitioned by block, and return the block ids."""
    readings = stash(series.select("site", "hour", "value"))
    site_stats = readings.groupBy("site").agg(
        expr("count(*) AS n_hours"), expr("min(value) < max(value) AS varies")
    )
    weight = f"greatest(n_hours, {HOURS_PER_BLOCK // SITES_PER_BLOCK}) AS weight"
    site_weights = site_stats.filter(f"n_hours >= {min_hours} AND varies").selectExpr(
        "site", weight
    )
    site_blocks = with_prefix_sum(site_weights, ["site"], "weight", "before")
    site_blocks = site_blocks.selectExpr(
        "site", f"before div {HOURS_PER_BLOCK} AS block"
    )
    block_ids = sorted(
        block_id for (block_id,) in site_blocks.select("block").distinct().collect()
    )
    partitioned = join_lookup(readings, site_blocks, ["site"], "inner").repartitionById(
        len(block_ids) or 1, col("block").cast("int")
    )
    partitioned.sortWithinPartitions("block", "site", "hour").write.parquet(
        folder, partitionBy="block"
    )
    return block_ids


class _SeriesBlock:
    """The concatenated series of a block of sites, with the indices of each period's readings."""

    def __init__(self, rows: pa.Table):
        sites, self._hours, self._values = (
            rows[name].to_numpy() for name in ("site", "hour", "value")
        )
        # A block may span several files, which can be read in any order.
        site_order = np.argsort(sites, kind="stable")
        sites, self._hours, self._values = (
            sites[site_order],
            self._hours[site_order],
            self._values[site_order],
        )
        self._offsets = np.concatenate(
            [[0], np.flatnonzero(sites[1:] != sites[:-1]) + 1, [len(sites)]]
        )
        self.sites = sites[self._offsets[:-1]]
        self._owners = np.repeat(np.arange(len(self.sites)), np.diff(self._offsets))
        self._centred = np.concatenate(
            [
                _centre_and_scale(values)
                for values in np.split(self._values, self._offsets[1:-1])
            ]
        )
        periods = self._hours // _PERIOD_HOURS
        period_order = np.argsort(periods, kind="stable")
        period_starts = np.flatnonzero(
            np.diff(periods[period_order], prepend=periods.min() - 1)
        )
        self.periods = dict(
            zip(
                periods[period_order[period_starts]],
                np.split(period_order, period_starts[1:]),
            )
        )

    def series(self, site: int) -> tuple[np.ndarray, np.ndarray]:
        site_slice = slice(*self._offsets[site : site + 2])
        return self._hours[site_slice], self._values[site_slice]

    def powers(self, period: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the sites present in a period, and their centred values raised to powers 0 to 2.

        The powers are indexed by (power, site, hour) and are 0 where a reading is missing.
        """
        reading_idx = self.periods[period]
        site_idx = self._owners[reading_idx]
        is_site_start = np.diff(site_idx, prepend=-1) > 0
        flat_idx = (np.cumsum(is_site_start) - 1) * _PERIOD_HOURS + self._hours[
            reading_idx
        ] % _PERIOD_HOURS
        powers = np.zeros((3, is_site_start.sum() * _PERIOD_HOURS))
        powers[0, flat_idx], powers[1, flat_idx] = 1, self._centred[reading_idx]
        np.square(powers[1], out=powers[2])
        return site_idx[is_site_start], powers.reshape(3, -1, _PERIOD_HOURS)


def _centre_and_scale(values: np.ndarray) -> np.ndarray:
    """Scale values by a power of two so that squaring cannot overflow, then centre them on their median."""
    scaled = np.ldexp(values, -np.frexp(np.abs(values).max())[1])
    return scaled - np.median(scaled)


def _search_tile(
    left: _SeriesBlock, right: _SeriesBlock, n_peers: int, min_hours: int
) -> pa.Table:
    n_hours, correlations = _correlate(left, right, min_hours)
    top_peers = [_top_k_peers(left.sites, right.sites, n_hours, correlations, n_peers)]
    if left is not right:
        top_peers.append(
            _top_k_peers(right.sites, left.sites, n_hours.T, correlations.T, n_peers)
        )
    return pa.concat_tables(top_peers)


def _correlate(
    left: _SeriesBlock, right: _SeriesBlock, min_hours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared hour count and correlation of each site pair. Ineligible pairs have a correlation of -inf."""
    sums = np.zeros((6, len(left.sites), len(right.sites)))
    for period in sorted(left.periods.keys() & right.periods.keys()):
        (rows, left_powers), (columns, right_powers) = left.powers(
            period
        ), right.powers(period)
        pair_idx = (rows[:, None] * len(right.sites) + columns).ravel()
        for total, (i, j) in zip(
            sums.reshape(6, -1), [(0, 0), (1, 0), (0, 1), (2, 0), (0, 2), (1, 1)]
        ):
            total[pair_idx] += (left_powers[i] @ right_powers[j].T).ravel()

    left_idx, right_idx = np.nonzero(
        (sums[0] >= min_hours) & (left.sites[:, None] != right.sites)
    )
    n, x, y, xx, yy, xy = sums[:, left_idx, right_idx]
    ss_x, ss_y = xx - x * x / n, yy - y * y / n
    is_stable = (
        (ss_x > _DOUBTFUL_SHARE * xx)
        & (ss_y > _DOUBTFUL_SHARE * yy)
        & (ss_x * ss_y > 1e-200)
    )
    correlations = np.full(sums[0].shape, -np.inf)
    correlations[left_idx, right_idx] = (xy - x * y / n) / np.sqrt(
        np.where(is_stable, ss_x * ss_y, 1)
    )
    for row, column in zip(left_idx[~is_stable], right_idx[~is_stable]):
        correlations[row, column] = _correlate_pair(
            *left.series(row), *right.series(column)
        )
    return sums[0].astype(np.int64), correlations


def _correlate_pair(
    hours: np.ndarray,
    values: np.ndarray,
    peer_hours: np.ndarray,
    peer_values: np.ndarray,
) -> float:
    _, shared_idx, peer_shared_idx = np.intersect1d(
        hours, peer_hours, assume_unique=True, return_indices=True
    )
    x = _centre_and_scale(values[shared_idx])
    y = _centre_and_scale(peer_values[peer_shared_idx])
    return np.corrcoef(x, y)[0, 1] if x.any() and y.any() else -np.inf


def _top_k_peers(
    sites: np.ndarray,
    peers: np.ndarray,
    n_hours: np.ndarray,
    scores: np.ndarray,
    count: int,
) -> pa.Table:
    top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    row, rank = np.nonzero(np.take_along_axis(scores, top_idx, 1) > -np.inf)
    column = top_idx[row, rank]
    metrics = {
        "n_hours": n_hours[row, column],
        "correlation": scores[row, column].clip(-1, 1),
    }
    return pa.table({"site": sites[row], "peer_site": peers[column], **metrics})
