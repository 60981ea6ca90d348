"""Streaming jobs that join PM2.5 with wind readings and assemble hourly readings into samples.

Both store the latest version of each hour in one table and their results in another. Each micro-batch reads only
the affected days and upserts the recomputed results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from sitecast.catalogue import MEASURE_TO_FEATURE, PM25_MEASURE, WIND_SPEED_MEASURE
from sitecast.functions.dates import HOURS_PER_DAY, to_hour_index
from sitecast.operators.hourly import (
    SITE_HOUR,
    filter_valid_readings,
    filter_by_measure,
)
from sitecast.operators.samples import (
    TWO_HOURS_AHEAD,
    SampleShape,
    build_contiguous_samples,
)
from sitecast.sources.stored import AggregateTable, KeyedTable
from sitecast.streaming.monitors import latest_readings
from sitecast.streaming.runner import start_stream

LIVE_FEATURES = ("pm25", "temperature", "wind_speed")

_SAMPLE_KEY = ["site", "x_start_date", "x_start_hour"]


def smoke_wind_pairs(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of `join_pm25_with_wind`."""
    schema = "site bigint, date date, start_hour int, pm25 double, wind_speed double"
    return KeyedTable(spark, f"{output}/pairs", SITE_HOUR, schema)


def join_pm25_with_wind(
    pm25: DataFrame, wind: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain an inner join of the latest PM2.5 and wind readings by site and hour, regardless of arrival order."""
    readings_table = latest_readings(wind.sparkSession, output)
    pairs_table = smoke_wind_pairs(wind.sparkSession, output)
    readings_df = pm25.withColumn("measure", lit(PM25_MEASURE)).unionByName(
        wind.withColumn("measure", lit(WIND_SPEED_MEASURE))
    )
    pivot_exprs = [
        F.max(when(col("measure") == measure, col("value"))).alias(
            MEASURE_TO_FEATURE[measure]
        )
        for measure in (PM25_MEASURE, WIND_SPEED_MEASURE)
    ]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        readings_table.add(batch_df, label)
        pairs_table.append(
            _read_affected_days(readings_table, batch_df)
            .groupBy(*SITE_HOUR)
            .agg(*pivot_exprs)
            .dropna(),
            label,
        )

    return start_stream(filter_by_measure(readings_df), output, process_batch, every)


def live_samples(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of `emit_samples`."""
    schema = "site bigint, x_start_date date, x_start_hour int, x array<array<double>>, y array<array<double>>"
    return KeyedTable(spark, f"{output}/samples", _SAMPLE_KEY, schema)


def emit_samples(
    logger_hours: DataFrame,
    output: str,
    features: Sequence[str] = LIVE_FEATURES,
    shape: SampleShape = TWO_HOURS_AHEAD,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each contiguous sample once all of its hours have arrived, and again whenever one is updated."""
    spark = logger_hours.sparkSession

    def deduplicate_hours(df: DataFrame) -> DataFrame:
        return df.groupBy(*SITE_HOUR).agg(
            *(max_by(name, "row_id").alias(name) for name in ("row_id", *features))
        )

    valid_df = filter_valid_readings(logger_hours).select(
        *SITE_HOUR, "row_id", *features
    )
    hours_table = AggregateTable(
        spark, f"{output}/hours", deduplicate_hours, valid_df.schema, by_date=True
    )
    samples_table = live_samples(spark, output)
    padding_days = math.ceil((shape.span - 1) / HOURS_PER_DAY)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        hours_table.add(batch_df, label)
        updated_days_df = batch_df.select("site", "date").distinct()
        affected_days_df = updated_days_df.withColumn(
            "date",
            expr(f"explode(sequence(date - {padding_days}, date + {padding_days}))"),
        )
        hours_df = _read_affected_days(hours_table, affected_days_df).withColumn(
            "hour", to_hour_index()
        )
        samples_table.append(
            build_contiguous_samples(hours_df, features, shape).select(
                *_SAMPLE_KEY, "x", "y"
            ),
            label,
        )

    return start_stream(valid_df, output, process_batch, every)


def _read_affected_days(table: AggregateTable, days: DataFrame) -> DataFrame:
    """Read the days affected by the latest commit. The first commit affects every row, so it needs no filter."""
    return table.read() if table.n_changes == 1 else table.read_days(days)
