"""Build, join, audit and update the site name lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from sitecast.functions.text import empty_to_null, strip_space
from sitecast.operators.joins import join_lookup


def build_site_dimension(readings: DataFrame) -> DataFrame:
    """Return the distinct (site, name) pairs with names trimmed. A site with two spellings has two rows."""
    return readings.select("site", strip_space(col("name")).alias("name")).distinct()


def attach_site_names(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Left-join the lookup on `site` with null-safe equality. Overlapping columns get the suffixes _x and _y.

    A site with multiple lookup rows fans out its readings; `resolve_current_names` returns one row per site.
    """
    shared_cols = [
        name for name in readings.columns if name in sites.columns and name != "site"
    ]
    left = readings.withColumnsRenamed({name: f"{name}_x" for name in shared_cols})
    right = sites.withColumnsRenamed({name: f"{name}_y" for name in shared_cols})
    return join_lookup(left, right, ["site"])


def audit_lookup(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """For each site in the readings, count its lookup entries and the rows whose name is not in the lookup.

    Readings are pre-aggregated by site and name and unioned with the lookup, which avoids joining every reading
    and trimming the same name repeatedly.
    """
    name_counts = readings.groupBy("site", "name").agg(
        expr("count(*) AS n_rows"), expr("0 AS n_entries")
    )
    lookup_entries = sites.selectExpr("site", "name", "0 AS n_rows", "1 AS n_entries")
    totals = [F.sum(name).alias(name) for name in ("n_rows", "n_entries")]
    return (
        name_counts.unionByName(lookup_entries)
        .groupBy("site", strip_space(col("name")).alias("name"))
        .agg(*totals)
        .groupBy("site")
        .agg(
            *totals,
            expr(
                "sum(if(name IS NOT NULL AND n_entries = 0, n_rows, 0)) AS n_name_conflicts"
            ),
        )
        .filter("n_rows > 0")
        .selectExpr(
            "site",
            "n_rows",
            "n_entries",
            "CASE n_entries WHEN 0 THEN 'unlisted' WHEN 1 THEN 'ok' ELSE 'multiplied' END AS status",
            "n_name_conflicts",
        )
    )


def resolve_current_names(sites: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each site's `old_name` from the lookup, `name` from its latest named reading and upsert `action`.

    If the lookup has multiple names for a site, the minimum is used. A site with no named reading keeps its old name.
    """
    clean_name = empty_to_null(strip_space(col("name")))
    observed_names = (
        readings.groupBy("site", "name", "date")
        .agg(F.max("row_id").alias("row_id"))
        .select(
            "site", clean_name.alias("name"), struct("date", "row_id").alias("seen_at")
        )
    )
    existing_names = sites.select(
        "site", clean_name.alias("old_name"), lit(True).alias("listed")
    )
    return (
        observed_names.unionByName(existing_names, allowMissingColumns=True)
        .filter("site IS NOT NULL")
        .groupBy("site")
        .agg(
            F.min("old_name").alias("old_name"),
            expr(
                "coalesce(max_by(name, if(name IS NULL, NULL, seen_at)), min(old_name)) AS name"
            ),
            count("listed").alias("n_entries"),
        )
        .selectExpr(
            "site",
            "old_name",
            "name",
            "CASE WHEN n_entries = 0 THEN 'inserted' WHEN name <=> old_name THEN 'kept' ELSE 'updated' END AS action",
        )
    )
