"""Validate the manually maintained incident list and join its date ranges to daily site data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    lower,
    sequence,
    shiftright,
    unix_date,
)

from sitecast.functions.dates import parse_incident_date
from sitecast.functions.text import strip_space
from sitecast.operators.joins import join_lookup, join_salted
from sitecast.sources.scratch import materialize

CREATED = "incident_dateonly_created"
EXTINGUISHED = "incident_dateonly_extinguished"

# Range joins run as equi-joins on periods of 2 ** 5 days, so the days of a period fit in a single bitmask.
_PERIOD_BITS = 5
_PERIOD_DAYS = 1 << _PERIOD_BITS


class MalformedDateError(ValueError):
    """Raised in strict mode when a date is present but is not a valid date in the expected format."""


def validate_incidents(incidents: DataFrame) -> DataFrame:
    """Add start_date, end_date and a `verdict`: malformed, incomplete, reversed or ok, in that order of precedence.

    A date is malformed if it is non-empty and cannot be parsed. This check also applies to rows without a site.
    """
    parsed = incidents.withColumns(
        {
            "start_date": parse_incident_date(col(CREATED)),
            "end_date": parse_incident_date(col(EXTINGUISHED)),
        }
    )
    verdict_sql = f"""
        CASE WHEN {CREATED} != '' AND start_date IS NULL OR {EXTINGUISHED} != '' AND end_date IS NULL THEN 'malformed'
             WHEN start_date IS NULL OR end_date IS NULL OR site IS NULL THEN 'incomplete'
             WHEN start_date > end_date THEN 'reversed'
             ELSE 'ok' END"""
    return parsed.withColumn("verdict", expr(verdict_sql))


def require_well_formed(validated: DataFrame) -> None:
    """Raise `MalformedDateError` if `validate_incidents` marked any row as malformed."""
    malformed_row = (
        validated.filter("verdict = 'malformed'").select(CREATED, EXTINGUISHED).first()
    )
    if malformed_row:
        raise MalformedDateError(
            f"Malformed incident dates, for example {malformed_row[0]!r} to {malformed_row[1]!r}"
        )


def filter_complete_incidents(incidents: DataFrame) -> DataFrame:
    """Return the incidents with a site and two valid dates, including those with a reversed range."""
    return (
        validate_incidents(incidents)
        .drop("verdict")
        .dropna(subset=["site", "start_date", "end_date"])
    )


def incident_ranges(incidents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `extra_cols` and (site, start_date, end_date) for each valid incident, without deduplicating."""
    return (
        filter_complete_incidents(incidents)
        .filter("start_date <= end_date")
        .select(*extra_cols, "site", "start_date", "end_date")
    )


def split_by_year(ranges: DataFrame) -> DataFrame:
    """Split each inclusive range into one inclusive range per calendar year. Reversed ranges are dropped."""
    years = expr(
        "explode(if(start_date <= end_date, sequence(year(start_date), year(end_date)), NULL))"
    )
    clipped_bounds = {
        "start_date": expr("greatest(start_date, make_date(_year, 1, 1))"),
        "end_date": expr("least(end_date, make_date(_year, 12, 31))"),
    }
    return ranges.withColumn("_year", years).withColumns(clipped_bounds).drop("_year")


def join_days_to_ranges(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join a table with one row per (site, date) to the ranges of that site that contain the date.

    A range is compared only with days in the periods it overlaps, rather than all days of its site. A period has at
    most 32 days but any number of ranges, so the join is salted to spread skewed periods across tasks.
    """
    joined = join_salted(
        _explode_periods(ranges),
        days.withColumn("_period", _period("date")),
        ["site", "_period"],
        "inner",
    )
    return joined.filter(
        "site IS NOT NULL AND date >= start_date AND date <= end_date"
    ).drop("_period")


def flag_days_in_ranges(df: DataFrame, ranges: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col`, flagging rows whose date falls in any range of their site. The row count is unchanged."""
    first_bit = f"greatest(unix_date(start_date) - _period * {_PERIOD_DAYS}, 0)"
    last_bit = (
        f"least(unix_date(end_date) - _period * {_PERIOD_DAYS}, {_PERIOD_DAYS - 1})"
    )
    coverage_masks = (
        _explode_periods(ranges)
        .groupBy("site", "_period")
        .agg(
            expr(
                f"bit_or(shiftleft(2L, {last_bit}) - shiftleft(1L, {first_bit})) AS _days"
            )
        )
    )
    is_covered = expr(
        f"bit_get(coalesce(_days, 0L), pmod(unix_date(date), {_PERIOD_DAYS})) = 1"
    )
    joined = join_lookup(
        df.withColumn("_period", _period("date")),
        materialize(coverage_masks),
        ["site", "_period"],
    )
    return joined.withColumn(output_col, is_covered).drop("_period", "_days")


def match_sites_by_name(incidents: DataFrame, sites: DataFrame) -> DataFrame:
    """For each incident without a site, count the sites matching its site_name and return the id of a unique match.

    Names are trimmed and lowercased before comparison.
    """
    candidates = (
        sites.select("site", lower(strip_space(col("name"))).alias("name"))
        .filter("site IS NOT NULL AND name != ''")
        .groupBy("name")
        .agg(
            count_distinct("site").alias("n_candidates"),
            F.min("site").alias("candidate"),
        )
    )
    incidents_without_site = incidents.filter("site IS NULL").select(
        "incident_id", "site_name", lower(strip_space(col("site_name"))).alias("name")
    )
    return join_lookup(
        incidents_without_site, materialize(candidates), ["name"]
    ).selectExpr(
        "incident_id",
        "site_name",
        "coalesce(n_candidates, 0) AS n_candidates",
        "if(n_candidates = 1, candidate, NULL) AS site",
    )


def _period(date_col: str) -> Column:
    return shiftright(unix_date(date_col), _PERIOD_BITS)


def _explode_periods(ranges: DataFrame) -> DataFrame:
    return ranges.withColumn(
        "_period", explode(sequence(_period("start_date"), _period("end_date")))
    )
