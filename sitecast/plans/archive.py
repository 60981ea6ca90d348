"""Plans for data quality checks and smoke and fire analysis on the readings archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitecast.operators import fires, history, peers, quality, summaries
from sitecast.operators.hourly import hourly_series, hourly_values, build_logger_series
from sitecast.operators.site_groups import group_linked_sites
from sitecast.sources.scratch import create_scratch_dir
from sitecast.sources.tables import load_table, write_table


def repeated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours duplicated by overlapping downloads, and report whether their value was revised."""
    return quality.find_duplicate_hours(_load_observations(spark, data_dir))


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each hourly reading: one row per revision, with its validity period."""
    versions = history.build_reading_history(_load_observations(spark, data_dir))
    return write_table(versions, f"{create_scratch_dir(spark, 'history')}/versions")


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all gaps in each time series, from single missing hours to multi-year gaps between fires."""
    return quality.find_reading_gaps(_load_observations(spark, data_dir))


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to eight hours in each hourly series by linear interpolation, and flag the filled rows."""
    return write_table(
        quality.interpolate_gaps(_load_observations(spark, data_dir), 8),
        f"{create_scratch_dir(spark, 'filled')}/series",
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive hours in which a sensor reported the same non-zero value."""
    return quality.find_stuck_runs(_load_observations(spark, data_dir))


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise usable data coverage by measure, site and year, with subtotals."""
    return quality.coverage_rollup(_load_observations(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of sites and site-hours per measure, by year and overall."""
    return quality.approximate_coverage(_load_observations(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles per measure, by year and overall, with at most 0.1% rank error."""
    return summaries.approximate_quantiles(_load_observations(spark, data_dir))


def daily_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated hourly readings by measure, site and day."""
    return summaries.daily_summary(hourly_values(_load_observations(spark, data_dir)))


def rolling_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean and maximum of PM2.5 for each site and hour."""
    return summaries.rolling_summary(hourly_series(_load_observations(spark, data_dir)))


def smoke_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's high-PM2.5 hours into smoke episodes, with their duration and intensity."""
    return summaries.find_smoke_episodes(
        hourly_series(_load_observations(spark, data_dir))
    )


def weather_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate lagged weather features with PM2.5, by logger site and lag in hours."""
    return summaries.lag_correlations(
        build_logger_series(load_table(spark, data_dir, "logger_hours"))
    )


def correlated_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site, find the five other sites with the most highly correlated PM2.5 readings."""
    return peers.find_correlated_sites(
        hourly_series(_load_observations(spark, data_dir))
    )


def incident_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PM2.5 exposure at each incident's site while the fire was active."""
    incidents = load_table(spark, data_dir, "incidents")
    return fires.incident_exposure(
        hourly_series(_load_observations(spark, data_dir)), incidents
    )


def fire_day_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare air quality and weather at each site between fire days and non-fire days."""
    incidents = load_table(spark, data_dir, "incidents")
    return fires.compare_fire_days(
        hourly_values(_load_observations(spark, data_dir)), incidents
    )


def fire_linked_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of sites linked, directly or transitively, by shared fire incidents."""
    return group_linked_sites(load_table(spark, data_dir, "incidents"))


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "observations")
