"""Exact k-nearest-neighbour search for the sites closest to each fire, by great-circle distance.

Coordinates are converted to points on the unit sphere, so the poles and the antimeridian need no special handling.
Sites are indexed by cell in a 3D grid, and each fire is joined to its eight surrounding cells, which contain every site
within half a cell's edge length. The initial grid resolution depends on site density. Fires with too few sites within
the search radius are retried on a coarser grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asin,
    col,
    cos,
    count,
    explode,
    floor,
    least,
    lit,
    radians,
    row_number,
    sin,
    sqrt,
    struct,
    xxhash64,
)

from sitecast.operators.joins import fixed_row_bytes, join_lookup
from sitecast.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0

# Cells at level n have an edge of 2 ** -n Earth radii, from large enough to search the whole sphere down to six metres.
_LEVELS = range(-3, 21)
_CANDIDATES_PER_NEIGHBOUR = 4
_AXES = ("x", "y", "z")


def find_nearest_sites(fires: DataFrame, sites: DataFrame, k: int = 3) -> DataFrame:
    """Return (incident_id, rank, site, distance_km) for each fire's `k` nearest sites, breaking ties by lowest site id.

    Both tables have latitude and longitude in degrees. Rows without an id or finite coordinates are ignored. If an id
    has several positions, the minimum (latitude, longitude) is used.
    """
    if k < 1:
        raise ValueError("At least one site per fire must be asked for")
    # Among sites with identical coordinates, only the k lowest ids can be selected.
    colocated_rank = row_number().over(Window.partitionBy("spot").orderBy("site"))
    sites = (
        _to_cartesian(sites, "site")
        .toDF("site", "spot")
        .withColumn("n", colocated_rank)
        .filter(col("n") <= k)
        .drop("n")
    )
    sites = materialize(sites)
    unmatched = materialize(_to_cartesian(fires, "incident_id"))
    n_sites, level = _choose_initial_level(sites, k)

    chord = sqrt(sum((col("point")[axis] - col("spot")[axis]) ** 2 for axis in _AXES))
    distance = 2 * EARTH_RADIUS_KM * asin(least(chord / 2, lit(1.0)))
    incident_window = Window.partitionBy("incident_id")
    matches = None
    while True:
        cell_size = 2.0**-level
        site_cells = sites.select(
            "*", *(floor(col("spot")[axis] / cell_size).alias(axis) for axis in _AXES)
        )
        candidates = join_lookup(
            _explode_neighbour_cells(unmatched, cell_size),
            site_cells,
            _AXES,
            "inner",
            2 * n_sites * fixed_row_bytes(site_cells),
        )
        level_matches = materialize(
            candidates.filter(chord < cell_size / 2)
            .select("incident_id", "site", distance.alias("distance_km"))
            .withColumn(
                "rank",
                row_number().over(incident_window.orderBy("distance_km", "site")),
            )
            .filter(col("rank") <= k)
            .withColumn("n_found", count("*").over(incident_window))
            .filter(col("n_found") == min(k, n_sites))
            .select("incident_id", "rank", "site", "distance_km")
        )
        matches = level_matches if matches is None else matches.union(level_matches)
        unmatched = materialize(
            unmatched.join(level_matches, "incident_id", "left_anti")
        )
        if level <= _LEVELS[0] or unmatched.isEmpty():
            return matches
        level -= 1


def _to_cartesian(df: DataFrame, id_col: str) -> DataFrame:
    has_finite_coords = (
        "abs(latitude) < double('inf') AND abs(longitude) < double('inf')"
    )
    min_position = F.min(
        struct(radians("latitude").alias("north"), radians("longitude").alias("east"))
    ).alias("place")
    lat = col("place.north")
    lon = col("place.east")
    coordinates = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    point = struct(
        *(value.alias(axis) for value, axis in zip(coordinates, _AXES))
    ).alias("point")
    return (
        df.dropna(subset=[id_col])
        .filter(has_finite_coords)
        .groupBy(id_col)
        .agg(min_position)
        .select(id_col, point)
    )


def _choose_initial_level(sites: DataFrame, k: int) -> tuple[int, int]:
    """Return the site count and the finest grid level whose non-empty cells contain enough candidates on average."""
    cell_hash = xxhash64(
        *(floor(col("spot")[axis] * F.pow(lit(2.0), "level")) for axis in _AXES)
    )
    sites_by_level = sites.withColumn("level", explode(lit(list(_LEVELS))))
    level_stats = (
        sites_by_level.groupBy("level")
        .agg(count("*"), approx_count_distinct(cell_hash))
        .collect()
    )
    dense_levels = [
        level
        for level, n_sites, n_cells in level_stats
        if n_sites >= _CANDIDATES_PER_NEIGHBOUR * k * n_cells
    ]
    return level_stats[0][1] if level_stats else 0, max(
        dense_levels, default=_LEVELS[0]
    )


def _explode_neighbour_cells(fires: DataFrame, cell_size: float) -> DataFrame:
    """Explode each fire into eight rows, one for each cell that shares its nearest grid vertex."""
    for axis in _AXES:
        vertex = floor(col("point")[axis] / cell_size + 0.5)
        fires = fires.withColumn(axis, explode(array(vertex - 1, vertex)))
    return fires
