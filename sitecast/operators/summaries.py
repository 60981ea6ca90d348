"""Summary statistics: daily aggregates, rolling means, percentiles, smoke episodes and lagged weather correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    percentile_approx,
    year,
)

from sitecast.catalogue import SMOKE_THRESHOLD, WEATHER_FEATURES
from sitecast.functions.dates import from_hour_index
from sitecast.functions.values import is_finite
from sitecast.operators.runs import find_runs
from sitecast.operators.windows import assign_hour_blocks, hour_block_window

LAG_HOURS = (0, 1, 2, 3, 6, 12, 24)


def earliest_peak(value_col: str, hour_col: str) -> Column:
    """Return an aggregate expression for the hour of the maximum value, breaking ties by earliest hour."""
    return expr(f"max_by({hour_col}, struct({value_col}, -{hour_col}))")


def daily_summary(hourly: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and peak hour of the hourly values per measure, site and date."""
    aggregations = (
        expr("count(*) AS n_hours"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        earliest_peak("value", "start_hour").alias("peak_hour"),
    )
    daily = hourly.groupBy("site", "date", "measure").agg(*aggregations)
    return daily.select(
        "measure", *(name for name in daily.columns if name != "measure")
    )


def rolling_summary(hourly: DataFrame, span_hours: int = 24) -> DataFrame:
    """Compute the count, mean and max over the `span_hours` clock hours ending at each (site, hour, value) row."""
    rolling_window = hour_block_window("site").rangeBetween(1 - span_hours, 0)
    return (
        assign_hour_blocks(hourly, before=span_hours - 1)
        .withColumns(
            {
                "n_hours": count("*").over(rolling_window),
                "mean_value": avg("value").over(rolling_window),
                "max_value": F.max("value").over(rolling_window),
            }
        )
        .filter("_own")
        .select(
            "site", *from_hour_index(col("hour")), "n_hours", "mean_value", "max_value"
        )
    )


def find_smoke_episodes(
    hourly: DataFrame, threshold: float = SMOKE_THRESHOLD, max_step: int = 3
) -> DataFrame:
    """Find each site's runs of hours above `threshold`, with successive hours at most `max_step` apart."""
    exceedances = hourly.filter(col("value") > threshold).selectExpr(
        "site", "hour", "value AS total", "value AS peak_value"
    )
    return find_runs(
        exceedances, ["site"], max_step, totals={"total": F.sum, "peak_value": F.max}
    ).select(
        "site",
        *from_hour_index(col("first_hour"), "start_date", "start_hour"),
        *from_hour_index(col("last_hour"), "end_date", "end_hour"),
        "n_hours",
        expr("total / n_hours AS mean_value"),
        "peak_value",
    )


def approximate_quantiles(
    observations: DataFrame,
    percents: Sequence[int] = (50, 90, 98, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each measure's finite values by year. Rows with a null `year` cover all years.

    Each estimate is a value from its group whose rank is off by at most `rank_error` times the group size.
    """
    finite_values = observations.filter(
        col("date").isNotNull() & is_finite("value")
    ).withColumn("year", year("date"))
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percents], int(1 / rank_error)
    )
    return (
        finite_values.groupingSets(
            [["measure", "year"], ["measure"]], "measure", "year"
        )
        .agg(
            expr("count(*) AS n_values"),
            estimates.alias("estimate"),
            lit(list(percents)).alias("percent"),
        )
        .selectExpr(
            "measure", "year", "n_values", "inline(arrays_zip(percent, estimate))"
        )
        .select("measure", "year", "percent", "n_values", "estimate")
    )


def lag_correlations(
    hourly: DataFrame,
    target: str = "pm25",
    features: Sequence[str] = WEATHER_FEATURES,
    lags: Sequence[int] = LAG_HOURS,
) -> DataFrame:
    """Compute the per-site Pearson correlation of `target` with each feature, lagged by each of `lags` clock hours.

    `hourly` must have one row per site and hour. The correlation is null if either variable is constant.
    """
    target_leads = {
        lag: F.max(target).over(hour_block_window("site").rangeBetween(lag, lag))
        for lag in lags
    }
    pairs = (
        assign_hour_blocks(hourly, after=max(lags))
        .withColumns({f"later_{lag}": value for lag, value in target_leads.items()})
        .filter("_own")
        .select(
            "site",
            array(*features).alias("features"),
            array(*(f"later_{lag}" for lag in lags)).alias("later"),
        )
        .selectExpr("site", "features", "posexplode(later) AS (lag, y)")
        .filter(is_finite("y"))
        .selectExpr("site", "lag", "y", "posexplode(features) AS (feature, x)")
        .filter(is_finite("x"))
    )
    correlation = """
        if(min(x) < max(x) AND min(y) < max(y), try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL)"""
    return (
        pairs.groupBy("site", "feature", "lag")
        .agg(expr("count(*) AS n_pairs"), expr(correlation).alias("correlation"))
        .select(
            "site",
            get(lit(list(features)), col("feature")).alias("feature"),
            get(lit(list(lags)), col("lag")).alias("lag_hours"),
            "n_pairs",
            "correlation",
        )
    )
