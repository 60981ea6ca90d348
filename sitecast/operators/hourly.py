"""Deduplicate raw readings and their revisions to one value per series and clock hour.

Every aggregation here starts with a map-side partial aggregation. The output has at most one row per series and hour,
regardless of how many input rows a site has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, when

from sitecast.catalogue import FEATURES, MEASURE_TO_FEATURE, PM25_MEASURE
from sitecast.functions.dates import to_hour_index
from sitecast.functions.values import is_finite

SITE_HOUR = ("site", "date", "start_hour")
READING_KEY = ("site", "date", "measure", "start_hour")


def load_order() -> Column:
    """Return a sort key that orders a reading's versions by loaded_at, then row_id, with nulls first.

    Both are packed into one exact decimal that reserves the full row id range for each microsecond. Unlike a struct, a
    numeric key lets Spark use hash aggregation instead of sorting all readings first.
    """
    epoch_seconds = "coalesce(CAST(loaded_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)), -999999999999BD)"
    return expr(
        f"{epoch_seconds} * {2**64}BD + coalesce(row_id, {-(2**63)}L) * 0.000001BD"
    )


def filter_valid_keys() -> Column:
    """Encode start_hour as one bit of a 24-bit mask, so that `bit_or` aggregates a day's distinct hours."""
    return expr("shiftleft(1, start_hour)")


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep rows with a non-null site and date, and a start_hour from 0 to 23."""
    return readings.filter(
        "site IS NOT NULL AND date IS NOT NULL AND start_hour >= 0 AND start_hour <= 23"
    )


def filter_by_measure(readings: DataFrame) -> DataFrame:
    """Keep rows with a valid site, date and start_hour, and a finite value."""
    return filter_valid_readings(readings).filter(is_finite("value"))


def of_measure(readings: DataFrame, measure: str = PM25_MEASURE) -> DataFrame:
    """Filter readings to a single measure."""
    return readings.filter(col("measure") == measure)


def hourly_values(observations: DataFrame) -> DataFrame:
    """Return the latest finite `value` for each measure, site, date and start_hour."""
    return (
        filter_by_measure(observations)
        .groupBy(*READING_KEY)
        .agg(max_by("value", load_order()).alias("value"))
    )


def latest_versions(observations: DataFrame) -> DataFrame:
    """Like `hourly_values`, but include the latest row's loaded_at and row_id so that results can be merged again."""
    latest = F.max(struct("loaded_at", "row_id", "value")).alias("latest")
    return (
        filter_by_measure(observations)
        .groupBy(*READING_KEY)
        .agg(latest)
        .select(
            "measure", *SITE_HOUR, "latest.value", "latest.row_id", "latest.loaded_at"
        )
    )


def hourly_series(observations: DataFrame, measure: str = PM25_MEASURE) -> DataFrame:
    """Return one measure's hourly values as (site, hour, value), where `hour` is the hour index."""
    return (
        filter_by_measure(of_measure(observations, measure))
        .groupBy("site", to_hour_index().alias("hour"))
        .agg(max_by("value", load_order()).alias("value"))
    )


def build_logger_series(
    logger_hours: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the features of the last logged row for each site and `hour` index, including missing values."""
    latest = [max_by(feature, "row_id").alias(feature) for feature in features]
    return (
        filter_valid_readings(logger_hours)
        .groupBy("site", to_hour_index().alias("hour"))
        .agg(*latest)
    )


def measures_side_by_side(
    observations: DataFrame, columns: Mapping[str, str] = MEASURE_TO_FEATURE
) -> DataFrame:
    """Pivot hourly values to one row per site, date and start_hour. `columns` maps each measure to its output column.

    Deduplication to the latest version and the pivot share a single aggregation.
    """
    values = [
        max_by("value", when(col("measure") == measure, load_order())).alias(name)
        for measure, name in columns.items()
    ]
    return (
        filter_by_measure(observations)
        .filter(col("measure").isin(*columns))
        .groupBy(*SITE_HOUR)
        .agg(*values)
    )
