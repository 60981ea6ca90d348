"""Tests for group-based train/test splits and feature scaling fitted on the training set."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from sitecast.catalogue import FEATURES
from sitecast.operators.scaling import FeatureScales, fit_scales
from sitecast.operators.splits import HoldOut, split_by_group
from sitecast.plans import archive_sql, samples, samples_sql
from tests.compare import assert_matches_sql, connect, collect_sorted_rows


@pytest.mark.parametrize("share, seed", [(0.2, 42), (0.2, 1), (0.5, 2), (0, 3), (1, 4)])
def test_groups_fill_holdout_quota_greedily_in_seeded_order(spark, share, seed):
    rng = random.Random(seed)
    groups = [
        group for group in range(60) for _ in range(rng.choice([1, 2, 3, 5, 9, 30]))
    ] + [99] * 300
    sites = spark.createDataFrame(
        rng.sample(list(enumerate(groups)), len(groups)), "site bigint, group_id bigint"
    )
    remaining_quota = HoldOut(share).quota(len(groups))
    expected = set()
    for _, group in sorted(
        set(
            collect_sorted_rows(
                sites.selectExpr(f"xxhash64({seed}L, group_id)", "group_id")
            )
        )
    ):
        if groups.count(group) <= remaining_quota:
            remaining_quota -= groups.count(group)
            expected.add(group)
    assignments = collect_sorted_rows(split_by_group(sites, HoldOut(share, seed)))
    assert assignments == [
        (site, group, "test" if group in expected else "train")
        for site, group in enumerate(groups)
    ]


def test_holds_out_one_smallest_group_when_all_exceed_quota(spark):
    sites = spark.range(14).selectExpr("id AS site", "least(id div 4, 2) AS group_id")
    test_sizes = Counter(
        collect_sorted_rows(split_by_group(sites).filter("split = 'test'"), "group_id")
    )
    assert list(test_sizes.values()) == [4]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_train_and_test_fires_are_disjoint(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    split_df = samples.fire_disjoint_split(spark, data_dir)
    expected_sql = f"""
        SELECT site, window_start_idx, coalesce(group_id, site) AS group_id, x, y
        FROM ({samples_sql.FORECAST_SAMPLES}) LEFT JOIN ({archive_sql.FIRE_LINKED_SITE_GROUPS}) USING (site)"""
    assert_matches_sql(split_df.drop("split"), expected_sql, data_dir)
    group_sizes = Counter(
        row[1:]
        for row in collect_sorted_rows(
            split_df.select("site", "group_id", "split").distinct()
        )
    )
    test_sizes, train_sizes = (
        [size for (_, split), size in group_sizes.items() if split == name]
        for name in ("test", "train")
    )
    remaining_quota = HoldOut().quota(group_sizes.total()) - sum(test_sizes)
    assert len(group_sizes) == len({group for group, _ in group_sizes}) and all(
        size > remaining_quota for size in train_sizes
    )
    assert remaining_quota >= 0 or test_sizes == [min(group_sizes.values())]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_scaling_is_fitted_on_train_rows_and_invertible(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scaled = samples.scaled_train_test(spark, data_dir)
    assignments = collect_sorted_rows(
        scaled.selectExpr("site", "split = 'test'").distinct()
    )
    assert assignments == collect_sorted_rows(
        samples.sample_test_sites(spark, data_dir), "site", "is_test"
    )

    ((means, stddevs),) = scaled.select("centre", "spread").distinct().collect()
    readings = connect(data_dir).table("logger_hours").df()
    readings = readings[
        readings.site.isin([site for site, is_test in assignments if not is_test])
    ]
    feature_values = [
        readings[name][np.isfinite(readings[name])].to_numpy() for name in FEATURES
    ]
    assert means == pytest.approx(
        [values.mean() if len(values) else 0 for values in feature_values]
    )
    assert stddevs == pytest.approx(
        [values.std() if len(set(values)) > 1 else 1 for values in feature_values]
    )

    scales = FeatureScales(FEATURES, means, stddevs)
    restored = scaled.withColumns({name: scales.undo(name) for name in "xy"}).drop(
        "split", "centre", "spread"
    )
    assert_matches_sql(restored, samples_sql.MULTIVARIATE_SAMPLES, data_dir)


def test_scaling_handles_constant_missing_and_infinite_values(spark):
    rows = [(0.1, None, 1.0), (0.1, float("nan"), 5.0), (0.1, None, float("-inf"))]
    readings = spark.createDataFrame(
        rows, "constant double, `not.there` double, wild double"
    )
    scales = FeatureScales.of(fit_scales(readings, readings.columns))
    assert (scales.centres, scales.spreads) == ((0.1, 0, 3), (1, 1, 2))
    assert collect_sorted_rows(scales.apply(readings), "constant", "wild") == [
        (0, float("-inf")),
        (0, -1),
        (0, 1),
    ]
