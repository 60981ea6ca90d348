"""Baseline forecasts that need no training, used to benchmark models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from sitecast.functions.dates import HOURS_PER_DAY
from sitecast.functions.values import mean_of_slice
from sitecast.operators.windows import build_hour_segments, steps, contiguous_windows

# Exponentially smooths the array `values` with factor `alpha`, initialised to its first value. `decay` is the remaining
# weight of the initial level in the current level; the last three fields sum products of the errors and their decays.
_SMOOTH_BLOCK_SQL = """
    aggregate(
        values,
        struct(values[0] AS level, 1D AS decay, 0D AS error_error, 0D AS error_decay, 0D AS decay_decay),
        (s, value) -> struct(
            s.level + alpha * (value - s.level) AS level,
            s.decay * (1 - alpha) AS decay,
            s.error_error + (value - s.level) * (value - s.level) AS error_error,
            s.error_decay + (value - s.level) * s.decay AS error_decay,
            s.decay_decay + s.decay * s.decay AS decay_decay))"""

# Merges a site's `blocks` in time order, correcting each for the level carried over from the previous block.
_MERGE_BLOCKS_SQL = """
    aggregate(
        blocks,
        struct(blocks[0].first AS level, 0D AS squared_errors),
        (s, block) -> struct(
            block.alone.level + (s.level - block.first) * block.alone.decay AS level,
            s.squared_errors + block.alone.error_error
                - 2 * (s.level - block.first) * block.alone.error_decay
                + pow(s.level - block.first, 2) * block.alone.decay_decay AS squared_errors))"""


def naive_forecast_errors(series: DataFrame) -> DataFrame:
    """Return day-ahead MAE and RMSE by lead time for the last-value, seasonal naive and previous-day mean forecasts."""
    period = HOURS_PER_DAY
    targets = (
        contiguous_windows(series, ["site"], 2 * period, "value")
        .select(steps(0, period).alias("x"), steps(period, period).alias("y"))
        .withColumn("mean", mean_of_slice("x", 0, period))
        .selectExpr("x", "mean", "posexplode(y) AS (step, actual)")
    )
    errors = {
        "last": f"actual - x[{period - 1}]",
        "yesterday": "actual - x[step]",
        "mean": "actual - mean",
    }
    metrics = [
        expr(
            f"struct('{method}' AS method, avg(abs({error})) AS mae, sqrt(avg(({error}) * ({error}))) AS rmse)"
        )
        for method, error in errors.items()
    ]
    return (
        targets.groupBy(expr("step + 1 AS lead_hours"))
        .agg(count("*").alias("n_samples"), array(*metrics).alias("scores"))
        .selectExpr("*", "inline(scores)")
        .select("method", "lead_hours", "n_samples", "mae", "rmse")
    )


def exponential_smoothing(
    series: DataFrame, alpha_percents: Sequence[int] = (10, 30, 50, 70, 90)
) -> DataFrame:
    """Smooth each site's full series with each alpha, returning the final level as `forecast` and the one-step `rmse`.

    The recurrence is linear, so time blocks are smoothed independently, each initialised to its own first value.
    If a block's true initial level is higher by d, each of its errors is lower by d times a known decay. Three sums
    per block are enough to apply that correction when a site's few block summaries are merged.
    """
    blocks = (
        build_hour_segments(series, ["site"], span=1)
        .selectExpr(
            "site",
            "rows[0].hour AS hour",
            "rows[0].value AS first",
            "rows.value AS values",
        )
        .withColumn("alpha_percent", explode(lit(list(alpha_percents))))
        .withColumn("alpha", col("alpha_percent") / 100)
        .withColumns({"n_hours": size("values"), "alone": expr(_SMOOTH_BLOCK_SQL)})
    )
    return (
        blocks.groupBy("site", "alpha_percent")
        .agg(
            F.sum("n_hours").alias("n_hours"),
            sort_array(collect_list(struct("hour", "first", "alone"))).alias("blocks"),
        )
        .withColumn("fit", expr(_MERGE_BLOCKS_SQL))
        .selectExpr(
            "site",
            "alpha_percent",
            "n_hours",
            "fit.level AS forecast",
            "sqrt(try_divide(greatest(fit.squared_errors, 0), n_hours - 1)) AS rmse",
        )
    )
