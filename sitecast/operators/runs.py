"""Run detection (gaps and islands): maximal sequences of closely spaced clock hours."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, when

from sitecast.operators.windows import BLOCK_HOURS

Aggregations = Mapping[str, Callable[[str], Column]]


def find_runs(
    hourly: DataFrame,
    keys: Sequence[str],
    max_step: int = 1,
    min_hours: int = 1,
    totals: Aggregations | None = None,
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Find runs in which successive hours are at most `max_step` apart. Expects one row per `keys` and `hour`.

    Returns the keys, first_hour, last_hour and n_hours of each run with at least `min_hours` rows. `totals` maps
    additional columns to aggregate functions that can be reapplied to their partial results, such as sum or max.

    Runs are first detected within time blocks. Only those that reach a block boundary, at most two per block, are
    shuffled to a single task to be merged with adjacent runs.
    """
    totals = {
        "first_hour": F.min,
        "last_hour": F.max,
        "n_hours": F.sum,
        **(totals or {}),
    }
    single_hour_runs = hourly.selectExpr(
        "*",
        "hour AS first_hour",
        "hour AS last_hour",
        "1L AS n_hours",
        f"floor(hour / {block_hours}) AS _block",
    )
    at_boundary = f"first_hour - {max_step} < _block * {block_hours} OR last_hour + {max_step} >= (_block + 1) * {block_hours}"
    partial_runs = (
        _merge_adjacent_runs(single_hour_runs, [*keys, "_block"], max_step, totals)
        .filter(f"{at_boundary} OR n_hours >= {min_hours}")
        .withColumn("_block", expr(f"if({at_boundary}, NULL, _block)"))
    )
    return (
        _merge_adjacent_runs(partial_runs, [*keys, "_block"], max_step, totals)
        .filter(f"n_hours >= {min_hours}")
        .drop("_block")
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], max_step: int, aggregations: Aggregations
) -> DataFrame:
    time_window = Window.partitionBy(*keys).orderBy("first_hour")
    continues_run = col("first_hour") - lag("last_hour").over(time_window) <= max_step
    cumulative_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        runs.withColumn("_opens", when(continues_run, 0).otherwise(1))
        .withColumn("_run", F.sum("_opens").over(cumulative_window))
        .groupBy(*keys, "_run")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
        .drop("_run")
    )
