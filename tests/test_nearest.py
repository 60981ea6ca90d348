from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sitecast.jobs.acquire import write_manifest, write_matched_incidents
from sitecast.operators.incidents import CREATED, EXTINGUISHED
from sitecast.operators.nearest import find_nearest_sites
from tests.compare import collect_sorted_rows


def make_locations_df(spark, id_column, rows):
    return spark.createDataFrame(
        rows, f"{id_column} bigint, latitude double, longitude double"
    )


def test_nearest_sites_match_brute_force_across_antimeridian_and_at_long_range(spark):
    rng = np.random.default_rng(0)
    sites = rng.normal((60, 180), 4, (400, 2))
    sites = np.vstack([sites, sites[[0] * 50]])
    incidents = np.vstack(
        [rng.normal((60, -180), 5, (200, 2)), sites[0], (90, 0), (-60, 0)]
    )
    location_dfs = [
        make_locations_df(
            spark,
            id_column,
            [(n, *position) for n, position in enumerate(positions.tolist())],
        )
        for id_column, positions in [("incident_id", incidents), ("site", sites)]
    ]
    actual = np.array(collect_sorted_rows(find_nearest_sites(*location_dfs, 3)))

    (lat, lon), (site_lat, site_lon) = (
        np.radians(incidents).T[:, :, None],
        np.radians(sites).T,
    )
    lon_term = np.cos(lat) * np.cos(site_lat) * np.sin((lon - site_lon) / 2) ** 2
    distances = (
        2 * 6371 * np.arcsin(np.sqrt(np.sin((lat - site_lat) / 2) ** 2 + lon_term))
    )
    assert (actual[:, 2] == distances.argsort(kind="stable")[:, :3].ravel()).all()
    assert actual[:, 3] == pytest.approx(np.sort(distances)[:, :3].ravel(), abs=1e-6)


def test_download_manifest_is_built_from_matched_incidents(spark, tmp_path):
    incidents = make_locations_df(
        spark,
        "incident_id",
        [(1, 0.0, 0.0), (1, 0.0, 0.0), (None, 0.0, 0.0), (2, float("nan"), 0.0)],
    )
    sites = make_locations_df(
        spark,
        "site",
        [
            (7, 0.0, 180.0),
            (8, 1.0, 1.0),
            (8, 1.0, 1.0),
            (9, None, 0.0),
            (None, 0.0, 0.0),
        ],
    )
    dated_incidents = incidents.withColumns(
        {CREATED: lit("8/4/21"), EXTINGUISHED: lit("8/5/21")}
    )
    matches = write_matched_incidents(dated_incidents, sites, str(tmp_path / "list"))
    assert collect_sorted_rows(matches, "incident_id", "rank", "site") == [
        (1, 1, 8),
        (1, 2, 7),
    ]
    manifest = write_manifest(
        spark, str(tmp_path / "list"), "TEMP", str(tmp_path / "plan")
    )
    assert collect_sorted_rows(manifest, "file_name") == [
        (f"TEMP_{site}_20210804_to_20210805.csv",) for site in (7, 8)
    ]
    assert find_nearest_sites(incidents, sites.limit(0)).count() == 0
