"""Train/test splits with disjoint sites.

Sites are ordered reproducibly by a seeded hash, and an exact number of them is held out. The split is defined by
the hash of the last held-out site, so samples are labelled by a threshold comparison rather than a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from sitecast.operators.joins import join_lookup
from sitecast.operators.ordering import with_prefix_sum
from sitecast.sources.scratch import materialize

TRAIN, TEST = "train", "test"

# Each pass of the threshold search resolves this many more hash bits, so it collects at most 4,096 rows.
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class HoldOut:
    """The fraction of sites to hold out for testing, and the random seed."""

    share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1:
            raise ValueError(
                f"The test share must lie between 0 and 1, not {self.share}"
            )

    def quota(self, n_sites: int) -> int:
        """Return the number of test sites: `share` of the sites, rounded down, but at least one if any exist."""
        return min(n_sites, max(1, math.floor(n_sites * self.share)))


DEFAULT_HOLD_OUT = HoldOut()


@dataclass(frozen=True)
class SiteSplit:
    """A train/test assignment of sites. It applies to any table whose `site` values were included in the split."""

    n_sites: int
    n_test: int
    seed: int
    last_test_lot: int

    def is_test(self) -> Column:
        return _split_hash(self.seed) <= self.last_test_lot

    def split(self) -> Column:
        """Return the `split` column: 'test' or 'train'."""
        return when(self.is_test(), TEST).otherwise(TRAIN).alias("split")


def draw_test_sites(df: DataFrame, hold_out: HoldOut = DEFAULT_HOLD_OUT) -> SiteSplit:
    """Sample test sites uniformly from the distinct sites. The result depends only on the seed and the site set."""
    site_hashes = (
        df.select("site").distinct().select(_split_hash(hold_out.seed).alias("lot"))
    )
    shift = 64 - _BITS_PER_PASS
    buckets = _histogram(site_hashes, shift)
    n_sites = sum(bucket.n_sites for bucket in buckets)
    n_test = rank = hold_out.quota(n_sites)
    while buckets:
        for bucket in buckets:
            if rank <= bucket.n_sites:
                break
            rank -= bucket.n_sites
        if rank in (1, bucket.n_sites) or bucket.low == bucket.high:
            return SiteSplit(
                n_sites, n_test, hold_out.seed, bucket.low if rank == 1 else bucket.high
            )
        shift = max(0, shift - _BITS_PER_PASS)
        buckets = _histogram(
            site_hashes.filter(col("lot").between(bucket.low, bucket.high)), shift
        )
    return SiteSplit(0, 0, hold_out.seed, 0)


def split_by_site(
    samples: DataFrame, hold_out: HoldOut = DEFAULT_HOLD_OUT
) -> tuple[DataFrame, DataFrame]:
    """Split any table with a `site` column into (train, test) DataFrames."""
    is_test = draw_test_sites(samples, hold_out).is_test()
    return samples.filter(~is_test), samples.filter(is_test)


def split_by_group(sites: DataFrame, hold_out: HoldOut = DEFAULT_HOLD_OUT) -> DataFrame:
    """Add a `split` column to a table of distinct sites, assigning all sites with the same `group_id` to one split.

    Groups are selected greedily in a seeded random order: each is held out if it fits the remaining site quota. If
    none fits, one of the smallest is held out anyway. The result depends only on the seed, the sites and their groups.

    Each pass selects all groups before the first that exceeds the remaining quota. That group and all groups at
    least as large are then excluded, so only a few passes are needed.
    """
    group_sizes = sites.groupBy("group_id").agg(expr("count(*) AS size"))
    groups = materialize(
        group_sizes.withColumn("lot", _split_hash(hold_out.seed, "group_id"))
    )
    n_sites, smallest = groups.selectExpr(
        "coalesce(sum(size), 0)", "min(struct(size, lot))"
    ).first()
    remaining = hold_out.quota(n_sites)
    size = col("size")
    group_hash = col("lot")
    is_test = (
        group_hash == smallest.lot
        if smallest and smallest.size > remaining
        else lit(False)
    )
    is_candidate = size <= remaining
    while remaining:
        selected = with_prefix_sum(
            groups.filter(is_candidate), ["lot"], "size", "before"
        ).filter(col("before") + size <= remaining)
        n_selected, max_hash = selected.agg(F.sum(size), F.max(group_hash)).first()
        if not n_selected:
            break
        remaining -= n_selected
        is_test = is_test | (is_candidate & (group_hash <= max_hash))
        is_candidate = (size <= remaining) & (group_hash > max_hash)
    group_splits = groups.select(
        "group_id", when(is_test, TEST).otherwise(TRAIN).alias("split")
    )
    return join_lookup(sites, group_splits, ["group_id"])


def report_split(sites: DataFrame, hold_out: HoldOut = DEFAULT_HOLD_OUT) -> DataFrame:
    """Report site and sample counts, `quota` and `excess` per split, given sites with `split` and `n_windows`."""
    n_sites = sites.count()
    quotas = [
        (TEST, hold_out.quota(n_sites)),
        (TRAIN, n_sites - hold_out.quota(n_sites)),
    ]
    totals = sites.groupBy("split").agg(
        expr("count(*) AS n_sites"), expr("sum(n_windows) AS n_samples")
    )
    report = sites.sparkSession.createDataFrame(
        quotas, "split string, quota bigint"
    ).join(totals, "split", "left")
    return report.fillna(0).selectExpr(
        "split", "n_sites", "n_samples", "quota", "n_sites - quota AS excess"
    )


def summarise_split(site_counts: DataFrame, site_split: SiteSplit) -> DataFrame:
    """Return the site count, sample count and sorted site ids for each split, including empty splits."""
    placeholder_rows = site_counts.sparkSession.sql(
        f"SELECT explode(array('{TRAIN}', '{TEST}')) AS split, bigint(NULL) AS site, 0L AS n_windows"
    )
    return (
        site_counts.select(site_split.split(), "site", "n_windows")
        .unionByName(placeholder_rows)
        .groupBy("split")
        .agg(
            count("site").alias("n_sites"),
            F.sum("n_windows").alias("n_samples"),
            sort_array(collect_list("site")).alias("sites"),
        )
    )


def _split_hash(seed: int, id_column: str = "site") -> Column:
    """Return the seeded hash used to order sites. It is one-to-one on 64-bit ids, so there are no ties."""
    return xxhash64(lit(seed).cast("bigint"), id_column)


def _histogram(site_hashes: DataFrame, shift: int) -> list[Row]:
    buckets = site_hashes.groupBy(shiftright("lot", shift)).agg(
        expr("count(*) AS n_sites"),
        F.min("lot").alias("low"),
        F.max("lot").alias("high"),
    )
    return sorted(buckets.collect(), key=lambda bucket: bucket.low)
