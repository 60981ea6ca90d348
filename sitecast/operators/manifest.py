"""Build the manifest of exports to download. The portal serves one site, measure and calendar year per request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
    year,
)

from sitecast.catalogue import PM25_MEASURE, Measure
from sitecast.functions.file_names import format_download_name
from sitecast.functions.portal import DEFAULT_BASE_URL, request_url
from sitecast.operators.hourly import of_measure, filter_by_measure
from sitecast.operators.incidents import (
    incident_ranges,
    split_by_year,
    validate_incidents,
)
from sitecast.operators.joins import join_lookup

RANGE_KEY = ("site", "start_date", "end_date")
FILE_KEY = ["measure", "file_name"]


def build_manifest(
    ranges: DataFrame, measures: Sequence[Measure], base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Build one request per range, calendar year and measure, with its URL and file name.

    Duplicates are kept, and no shuffle is needed.
    """
    entry = col("entry")
    range_cols = [col(name) for name in RANGE_KEY]
    return (
        split_by_year(ranges)
        .select(*RANGE_KEY, explode(array(*map(_as_struct, measures))).alias("entry"))
        .select(
            "entry.measure",
            *RANGE_KEY,
            request_url(entry, *range_cols, base_url).alias("url"),
            format_download_name(entry["measure"], *range_cols).alias("file_name"),
            "entry.param",
            "entry.units",
            "entry.ptype",
        )
    )


def distinct_requests(
    ranges: DataFrame, measures: Sequence[Measure], base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Build a deduplicated manifest. Deduplication runs early so that only three narrow columns are shuffled."""
    return build_manifest(
        split_by_year(ranges.select(*RANGE_KEY)).distinct(), measures, base_url
    )


def build_file_requests(
    files: DataFrame, measures: Sequence[Measure], base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Add the request URL and portal codes to rows with a measure and a range. They are null for unknown measures."""
    entry = coalesce(
        *(when(col("measure") == spec.measure, _as_struct(spec)) for spec in measures)
    )
    url = when(
        col("entry").isNotNull(),
        request_url(col("entry"), *map(col, RANGE_KEY), base_url),
    ).alias("url")
    return files.withColumn("entry", entry).select(
        *files.columns, url, "entry.param", "entry.units", "entry.ptype"
    )


def exclude_known_requests(requests: DataFrame, known_requests: DataFrame) -> DataFrame:
    """Anti-join a small set of requests against a large table, which is filtered to their keys before any shuffle."""
    matched_keys = join_lookup(
        known_requests.select(*FILE_KEY),
        requests.select(*FILE_KEY),
        FILE_KEY,
        "left_semi",
    )
    return requests.join(matched_keys, FILE_KEY, "left_anti")


def pending_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return the requests whose file is missing from their measure's folder. Only file names are read."""
    return requests.join(
        files.selectExpr("folder AS measure", "file_name"), FILE_KEY, "left_anti"
    )


def summarise_manifest(incidents: DataFrame) -> DataFrame:
    """Return a single row with the counts of incident rows, complete incidents and resulting yearly requests."""
    incident_counts = validate_incidents(incidents).selectExpr(
        "1 AS n_rows", "int(verdict IN ('ok', 'reversed')) AS n_ranges"
    )
    yearly_ranges = (
        split_by_year(incident_ranges(incidents)).groupBy(*RANGE_KEY).count()
    )
    chunk_counts = yearly_ranges.selectExpr(
        "count AS n_chunks", "1 AS n_distinct_chunks"
    )
    counts = incident_counts.unionByName(chunk_counts, allowMissingColumns=True)
    return counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )


def coalesce_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each site's overlapping and adjacent ranges within each calendar year; `n_ranges` counts those merged.

    Ranges with the same start date are pre-aggregated, so each (site, year) window partition has at most 366 rows.
    """
    ranges_by_start = (
        split_by_year(ranges)
        .groupBy("site", "start_date")
        .agg(F.max("end_date").alias("end_date"), expr("count(*) AS n_ranges"))
        .withColumn("year", year("start_date"))
    )
    site_year_window = Window.partitionBy("site", "year").orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        site_year_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(datediff("start_date", prev_max_end) > 1, lit(True))
    return (
        ranges_by_start.withColumn("run_start", when(is_run_start, col("start_date")))
        .withColumn("run_start", F.max("run_start").over(site_year_window))
        .groupBy("site", "year", "run_start")
        .agg(F.max("end_date").alias("end_date"), F.sum("n_ranges").alias("n_ranges"))
        .selectExpr("site", "run_start AS start_date", "end_date", "n_ranges")
    )


def find_uncovered_ranges(
    ranges: DataFrame, observations: DataFrame, measure: str = PM25_MEASURE
) -> DataFrame:
    """Return the gaps in `ranges` that have no usable reading, per site and year, with their length and file name.

    Each merged range is split at the dates that have readings (at most 366), so ranges are never exploded into days.
    """
    covered_dates = (
        filter_by_measure(of_measure(observations, measure))
        .select("site", "date")
        .distinct()
        .groupBy("site", year("date").alias("year"))
        .agg(sort_array(collect_list("date")).alias("covered"))
    )
    requested_ranges = coalesce_ranges(ranges).withColumn("year", year("start_date"))
    gaps_sql = """
        zip_with(
            array_prepend(inside, start_date - 1),
            array_append(inside, end_date + 1),
            (before, after) -> struct(before + 1 AS start_date, after - 1 AS end_date))"""
    return (
        requested_ranges.join(covered_dates.hint("merge"), ["site", "year"], "left")
        .selectExpr(
            "*",
            "filter(coalesce(covered, array()), day -> day >= start_date AND day <= end_date) AS inside",
        )
        .selectExpr("site", f"inline({gaps_sql})")
        .filter("start_date <= end_date")
        .withColumns(
            {
                "n_days": datediff("end_date", "start_date") + 1,
                "file_name": format_download_name(lit(measure), *map(col, RANGE_KEY)),
            }
        )
    )


def _as_struct(entry: Measure) -> Column:
    return struct(*(lit(code).alias(name) for name, code in entry._asdict().items()))
