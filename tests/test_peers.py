from __future__ import annotations

import random
from statistics import correlation

import pytest

from sitecast.operators import peers
from tests.compare import collect_sorted_rows
from tests.measuring import describe_shuffle_schemas


def generate_synthetic_series() -> dict[int, dict[int, float]]:
    rng, series = random.Random(8), {}
    for site in range(40):
        starts = [rng.randrange(-600, 900) for _ in range(rng.randint(1, 3))]
        hours = {
            hour
            for start in starts
            for hour in range(start, start + 200)
            if rng.random() < 0.9
        }
        series[site] = {
            hour: (hour % 24) * (site % 5 - 2) + rng.gauss(0, 9) for hour in hours
        }
    series[50] = {hour: 7.5 for hour in range(900)}
    # Zero or near-zero variance in the hours that overlap with other sites.
    series[51] = {hour: 0.1 if hour < 1200 else float(hour) for hour in range(5000)}
    series[52] = {
        hour: 1e6 * (hour > -900) + value / 1000 for hour, value in series[1].items()
    }
    series[52] |= {hour: 0.0 for hour in range(-3000, -1000)}
    series[53] = {hour: float(hour) for hour in range(47)}
    series[54] = series[2] | {9000: 1e300}
    return series


@pytest.mark.parametrize("sites_per_block", [1024, 8])
def test_peers_match_brute_force(spark, monkeypatch, sites_per_block):
    monkeypatch.setattr(peers, "SITES_PER_BLOCK", sites_per_block)
    series = generate_synthetic_series()
    pair_stats = {}
    for site, site_values in series.items():
        for peer, peer_values in series.items():
            x, y = (
                [
                    values[hour]
                    for hour in sorted(site_values.keys() & peer_values.keys())
                ]
                for values in (site_values, peer_values)
            )
            if site != peer and len(x) >= 48 and len(set(x)) > 1 and len(set(y)) > 1:
                pair_stats.setdefault(site, {})[peer] = (len(x), correlation(x, y))

    rows = [
        (site, hour, value)
        for site, site_values in series.items()
        for hour, value in site_values.items()
    ]
    actual = collect_sorted_rows(
        peers.find_correlated_sites(
            spark.createDataFrame(rows, "site bigint, hour bigint, value double")
        )
    )
    top_scores = {
        site: sorted((score for _, score in scores.values()), reverse=True)[:5]
        for site, scores in pair_stats.items()
    }
    assert [row[:2] for row in actual] == [
        (site, rank + 1)
        for site in sorted(top_scores)
        for rank in range(len(top_scores[site]))
    ]
    for site, rank, peer, n_hours, score in actual:
        assert (n_hours, score) == pytest.approx(
            pair_stats[site][peer]
        ) and score == pytest.approx(top_scores[site][rank - 1])


def test_shuffle_does_not_replicate_readings_per_tile(spark, monkeypatch):
    monkeypatch.setattr(peers, "SITES_PER_BLOCK", 4)
    series = spark.range(40 * 50).selectExpr(
        "id div 50 AS site", "id % 50 AS hour", "sin(id * id) AS value"
    )
    result = peers.find_correlated_sites(series)
    shuffle_schemas = describe_shuffle_schemas(result)
    assert "correlation" in shuffle_schemas and "value" not in shuffle_schemas
    assert result.filter("n_hours = 50").count() == 40 * 5
