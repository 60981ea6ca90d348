"""Version history (SCD Type 2) of hourly readings, and point-in-time queries over it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
)

from sitecast.operators.hourly import SITE_HOUR, filter_by_measure
from sitecast.operators.joins import find_skewed_keys, join_lookup, join_null_safe
from sitecast.sources.scratch import materialize, stash

_DAY_KEY = ["site", "date", "measure"]
_HOUR_KEY = [*_DAY_KEY, "start_hour"]
_BLOCK_KEY = [*_HOUR_KEY, "minute"]
_HISTORY_COLUMNS = [
    "measure",
    *SITE_HOUR,
    "version",
    "value",
    "row_id",
    "valid_from",
    "valid_to",
]


def build_reading_history(observations: DataFrame) -> DataFrame:
    """Build numbered versions of each hour's finite value, from `valid_from` (load time) to `valid_to` (exclusive).

    Each load is deduplicated to its last row per hour. That row starts a new version only if its value differs from
    the previous one, which includes reverting to an older value. The current version has a null `valid_to`.

    Readings are shuffled once, by day, or by hour if any day is skewed. Skewed hours are split into one block per
    minute of load time, and only the block summaries are combined across the hour.
    """
    # Shuffle data compresses well when a day's rows stay together and their shared columns are adjacent.
    readings = filter_by_measure(observations).selectExpr(
        *_DAY_KEY, "loaded_at AS valid_from", "start_hour", "value", "row_id"
    )
    if find_skewed_keys(readings, _DAY_KEY).isEmpty():
        return _build_history_by_hour(readings.repartition(*_DAY_KEY))
    skewed_keys = find_skewed_keys(readings, _HOUR_KEY)
    non_skewed, skewed = (
        join_null_safe(readings, broadcast(skewed_keys), _HOUR_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    history = _build_history_by_hour(non_skewed.repartition(*_HOUR_KEY))
    return (
        history
        if skewed_keys.isEmpty()
        else history.unionByName(_build_history_by_block(skewed))
    )


def readings_as_of(history: DataFrame, timestamp: datetime | str) -> DataFrame:
    """Return the hourly values as of a timezone-naive timestamp, using only the output of `build_reading_history`."""
    as_of = lit(str(timestamp)).cast("timestamp_ntz")
    current = history.filter(
        (col("valid_from") <= as_of)
        & (col("valid_to").isNull() | (col("valid_to") > as_of))
    )
    return current.select(
        "measure", *SITE_HOUR, "value", "row_id", col("valid_from").alias("loaded_at")
    )


def _build_history_by_hour(readings: DataFrame) -> DataFrame:
    """Build the history for readings with each hour's rows in a single partition. All windows share one sort."""
    has_next = lead(lit(True), default=False).over(
        Window.partitionBy(*_HOUR_KEY, "valid_from").orderBy("row_id")
    )
    loads = readings.withColumn("has_next", has_next).filter("NOT has_next")
    # Match `max_by` in `_build_history_by_block`: a load whose row ids are all null gets a null value.
    loads = loads.withColumn("value", expr("if(row_id IS NULL, NULL, value)"))
    return _assign_versions(loads, _HOUR_KEY).select(*_HISTORY_COLUMNS)


def _build_history_by_block(readings: DataFrame) -> DataFrame:
    """Build the history for skewed hours. A single load may also be skewed, so loads are aggregated map-side first."""
    last_row = max_by("value", "row_id").alias("value"), F.max("row_id").alias("row_id")
    loads = readings.groupBy(*_HOUR_KEY, "valid_from").agg(*last_row)
    loads = loads.withColumn(
        "minute", expr("bigint(valid_from - TIMESTAMP_NTZ '1970-01-01') div 60")
    )
    return _merge_block_versions(stash(_assign_versions(loads, _BLOCK_KEY))).select(
        *_HISTORY_COLUMNS
    )


def _assign_versions(loads: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Keep the loads that change the value within each window partition, and assign `version` and `valid_to`."""
    window = Window.partitionBy(*partition_keys).orderBy("valid_from")
    return (
        loads.withColumn("before", lag("value").over(window))
        .filter("before IS NULL OR before != value")
        .drop("before")
        .withColumns(
            {
                "version": row_number().over(window),
                "valid_to": lead("valid_from").over(window),
            }
        )
    )


def _merge_block_versions(changes: DataFrame) -> DataFrame:
    """Merge per-block versions into per-hour versions, dropping a block's first version if the value is unchanged."""
    blocks = changes.filter("minute IS NOT NULL").groupBy(*_BLOCK_KEY)
    blocks = blocks.agg(
        expr("count(*) AS n_versions"),
        expr("min_by(value, version) AS first_value"),
        expr("max_by(value, version) AS last_value"),
        expr("min(valid_from) AS first_from"),
        expr("min(valid_to) AS second_from"),
    )
    hour_window = Window.partitionBy(*_HOUR_KEY)
    preceding = hour_window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    following = hour_window.orderBy(desc("minute")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_unchanged = (
        col("first_value").eqNullSafe(last("last_value").over(preceding)).cast("int")
    )
    block_boundaries = blocks.withColumn("n_repeats", is_unchanged).select(
        *_BLOCK_KEY,
        "n_repeats",
        expr("sum(n_versions - n_repeats)").over(preceding).alias("n_earlier"),
        expr("min(if(n_repeats = 0, first_from, second_from))")
        .over(following)
        .alias("next_from"),
    )
    joined = join_lookup(changes, materialize(block_boundaries), _BLOCK_KEY).fillna(
        {"n_repeats": 0, "n_earlier": 0}
    )
    return joined.filter("version > n_repeats").withColumns(
        {
            "version": expr("int(version - n_repeats + n_earlier)"),
            "valid_to": coalesce("valid_to", "next_from"),
        }
    )
