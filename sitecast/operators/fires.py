"""Analyse readings and samples against the fire incidents active at their site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    expr,
    floor,
    greatest,
    least,
    lit,
    median,
    try_divide,
)

from sitecast.catalogue import SMOKE_THRESHOLD
from sitecast.functions.dates import from_hour_index
from sitecast.operators.incidents import (
    flag_days_in_ranges,
    incident_ranges,
    join_days_to_ranges,
)
from sitecast.operators.joins import join_lookup
from sitecast.operators.samples import SampleShape
from sitecast.operators.splits import TEST, TRAIN
from sitecast.operators.summaries import earliest_peak
from sitecast.operators.windows import tasks_for_windows
from sitecast.sources.scratch import materialize

_RANGE_CHUNK_SIZE = 256


def count_fires_per_sample(
    readings: DataFrame, incidents: DataFrame, shape: SampleShape
) -> DataFrame:
    """Return the count and lowest id of the fires active at each sample's site on its target start date.

    A day's rows have consecutive indexes, so row counts per site and day determine which targets start on that day.
    Fires are also counted per day before exploding to samples, so individual readings are never sorted or shuffled.
    """
    daily_counts = materialize(
        readings.filter("site IS NOT NULL")
        .groupBy("site", "date")
        .agg(count("*").alias("n_today"))
    )
    ranges = (
        incident_ranges(incidents, "incident_id")
        .filter("incident_id IS NOT NULL")
        .distinct()
    )
    daily_fires = (
        join_days_to_ranges(daily_counts, ranges)
        .groupBy("site", "date")
        .agg(
            count_distinct("incident_id").alias("n_incidents"),
            F.min("incident_id").alias("first_incident_id"),
        )
    )

    site_window = Window.partitionBy("site").orderBy(asc_nulls_last("date"))
    running_count = F.sum("n_today").over(
        site_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    n_rows = F.sum("n_today").over(
        site_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    first_sample = greatest(
        ceil((running_count - col("n_today") - shape.window) / shape.stride), lit(0)
    )
    last_sample = least(
        floor((running_count - 1 - shape.window) / shape.stride),
        shape.count(n_rows) - 1,
    )
    sample_ranges = daily_counts.join(
        daily_fires, ["site", "date"], "left"
    ).withColumns({"first": first_sample, "last": last_sample})
    n_tasks = tasks_for_windows(
        daily_counts.sparkSession,
        daily_counts.selectExpr("coalesce(sum(n_today), 0)").collect()[0][0],
    )
    return _explode_ranges(sample_ranges, "sample", n_tasks).selectExpr(
        "site",
        f"sample * {shape.stride} AS window_start_idx",
        "date AS y_start_date",
        "coalesce(n_incidents, 0) AS n_incidents",
        "first_incident_id",
    )


def audit_fire_leakage(site_splits: DataFrame, incidents: DataFrame) -> DataFrame:
    """For each test site in a (site, split) table, count its distinct fires and those shared with a training site.

    Shared fires can leak data: a model may score well on the test site only because it was trained on the same event.
    """
    site_fires = materialize(
        incidents.select("incident_id", "site").dropna().distinct()
    )
    site_fires = join_lookup(site_fires, site_splits, ["site"], "inner")
    train_fires = (
        site_fires.filter(col("split") == TRAIN)
        .selectExpr("incident_id", "true AS shared")
        .distinct()
    )
    return (
        join_lookup(site_fires, train_fires, ["incident_id"])
        .unionByName(site_splits, allowMissingColumns=True)
        .filter(col("split") == TEST)
        .groupBy("site")
        .agg(
            count("incident_id").alias("n_fires"),
            count("shared").alias("n_shared_fires"),
        )
    )


def incident_exposure(
    series: DataFrame, incidents: DataFrame, threshold: float = SMOKE_THRESHOLD
) -> DataFrame:
    """Compute hours measured, hours above `threshold`, mean, peak and peak time per distinct fire, site and date range.

    The (site, hour, value) series is pre-aggregated by day before the range join.
    """
    aggregations = (
        *(
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("n_hours", "smoky_hours")
        ),
        F.sum("total").alias("total"),
        F.max("peak_value").alias("peak_value"),
        earliest_peak("peak_value", "peak_at").alias("peak_at"),
    )
    hourly_stats = series.select(
        "site",
        from_hour_index(col("hour"))[0],
        lit(1).alias("n_hours"),
        (col("value") > threshold).cast("int").alias("smoky_hours"),
        col("value").alias("total"),
        col("value").alias("peak_value"),
        col("hour").alias("peak_at"),
    )
    ranges = incident_ranges(incidents, "incident_id").distinct()
    incident_days = join_days_to_ranges(
        hourly_stats.groupBy("site", "date").agg(*aggregations), ranges
    )
    return (
        incident_days.unionByName(ranges, allowMissingColumns=True)
        .groupBy(*ranges.columns)
        .agg(*aggregations)
        .select(
            *ranges.columns,
            "n_hours",
            "smoky_hours",
            try_divide("total", "n_hours").alias("mean_value"),
            "peak_value",
            *from_hour_index(col("peak_at"), "peak_date", "peak_hour"),
        )
    )


def compare_fire_days(hourly: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute the mean and exact median per measure and site, separately for fire days and non-fire days.

    The input is already hourly, so each group holds at most 8,784 values per year.
    """
    return (
        flag_days_in_ranges(hourly, incident_ranges(incidents), "fire_day")
        .groupBy("measure", "site", "fire_day")
        .agg(
            expr("count(*) AS n_hours"),
            avg("value").alias("mean_value"),
            median("value").alias("median_value"),
        )
    )


def _explode_ranges(ranges: DataFrame, output_column: str, n_tasks: int) -> DataFrame:
    """Explode each inclusive `first` to `last` range into one row per integer, splitting long ranges across tasks."""
    return (
        ranges.filter("first <= last")
        .withColumn(
            "first", expr(f"explode(sequence(first, last, {_RANGE_CHUNK_SIZE}))")
        )
        .repartition(n_tasks, "site", "first")
        .withColumn(
            output_column,
            expr(
                f"explode(sequence(first, least(last, first + {_RANGE_CHUNK_SIZE - 1})))"
            ),
        )
    )
