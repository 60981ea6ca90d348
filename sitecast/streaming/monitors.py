"""Streaming jobs that maintain running aggregates over readings: latest values, daily peaks, alerts and freshness.

Each aggregate is independent of arrival order, so the cost of a micro-batch depends only on its own size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from sitecast.catalogue import SMOKE_THRESHOLD
from sitecast.functions.dates import to_hour_index, from_hour_index
from sitecast.operators.hourly import (
    filter_valid_keys,
    latest_versions,
    of_measure,
    filter_valid_readings,
    filter_by_measure,
)
from sitecast.operators.incidents import incident_ranges, join_days_to_ranges
from sitecast.operators.summaries import earliest_peak
from sitecast.sources.stored import AggregateTable, KeyedTable
from sitecast.streaming.runner import start_stream

LATE_AFTER_HOURS = 720

_READING_SCHEMA = "measure string, site bigint, date date, start_hour int, value double, row_id bigint, loaded_at timestamp_ntz"
_DAY_SCHEMA = "site bigint, date date, measure string, n_rows bigint, hours int, n_hours bigint, peak_value double, peak_hour int"
_ALERT_SCHEMA = (
    "incident_id bigint, site bigint, date date, first_hour int, peak_value double"
)
_STATUS_SCHEMA = (
    "measure string, site bigint, n_rows bigint, last_date date, last_hour int, last_loaded_at timestamp_ntz, "
    "n_late bigint"
)


def latest_readings(spark: SparkSession, output: str) -> AggregateTable:
    """Return the output table of `track_latest_readings`: the latest reading per measure, site and hour."""
    return AggregateTable(
        spark, f"{output}/readings", latest_versions, _READING_SCHEMA, by_date=True
    )


def track_latest_readings(
    observations: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming readings, keeping the most recently loaded version regardless of arrival order."""
    readings_table = latest_readings(observations.sparkSession, output)
    return start_stream(
        filter_by_measure(observations), output, readings_table.add, every
    )


def daily_peaks(spark: SparkSession, output: str) -> AggregateTable:
    """Return the output table of `track_daily_peaks`. `hours` is a bitmask, so distinct hour counts can be merged."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy("site", "date", "measure").agg(
            F.sum("n_rows").alias("n_rows"),
            bit_or("hours").alias("hours"),
            expr("bigint(bit_count(bit_or(hours))) AS n_hours"),
            F.max("peak_value").alias("peak_value"),
            earliest_peak("peak_value", "peak_hour").alias("peak_hour"),
        )

    return AggregateTable(spark, f"{output}/days", combine, _DAY_SCHEMA)


def track_daily_peaks(
    observations: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain counts and the peak value per measure, site and day, including duplicate and superseded readings."""
    readings_df = filter_by_measure(observations).withColumns(
        {
            "n_rows": lit(1),
            "hours": filter_valid_keys(),
            "peak_value": col("value"),
            "peak_hour": col("start_hour"),
        }
    )
    return start_stream(
        readings_df, output, daily_peaks(observations.sparkSession, output).add, every
    )


def incident_alerts(spark: SparkSession, output: str) -> AggregateTable:
    """Return the output table of `raise_incident_alerts`."""
    combine = partial(_aggregate_daily_alerts, keys=["incident_id", "site", "date"])
    return AggregateTable(spark, f"{output}/alerts", combine, _ALERT_SCHEMA)


def raise_incident_alerts(
    observations: DataFrame,
    incidents: DataFrame,
    output: str,
    threshold: float = SMOKE_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per incident, site and day with a PM2.5 reading above `threshold`. `incidents` is static."""
    alerts_table = incident_alerts(observations.sparkSession, output)
    ranges_df = (
        incident_ranges(incidents, "incident_id")
        .filter("incident_id IS NOT NULL")
        .distinct()
    )
    exceedances_df = (
        filter_by_measure(of_measure(observations))
        .filter(col("value") > threshold)
        .selectExpr("site", "date", "start_hour AS first_hour", "value AS peak_value")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        alerts_table.add(
            join_days_to_ranges(
                _aggregate_daily_alerts(batch_df, ["site", "date"]), ranges_df
            ),
            label,
        )

    return start_stream(exceedances_df, output, process_batch, every)


def feed_status(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of `track_feed_freshness`."""
    return KeyedTable(spark, f"{output}/status", ["measure", "site"], _STATUS_SCHEMA)


def track_feed_freshness(
    observations: DataFrame,
    output: str,
    late_after_hours: int = LATE_AFTER_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Track each feed's latest event hour, latest load time and count of late-arriving rows.

    State is bounded at one row per measure and site regardless of archive size, so it is kept in Spark's state store.
    """
    deadline_sql = f"timestampadd(HOUR, start_hour + {late_after_hours}, CAST(date AS timestamp_ntz))"
    latest_hour_columns = from_hour_index(col("newest"), "last_date", "last_hour")
    status_df = (
        filter_valid_readings(observations)
        .groupBy("measure", "site")
        .agg(
            expr("count(*) AS n_rows"),
            F.max(to_hour_index()).alias("newest"),
            F.max("loaded_at").alias("last_loaded_at"),
            expr(f"count_if(loaded_at > {deadline_sql}) AS n_late"),
        )
        .select(
            "measure",
            "site",
            "n_rows",
            *latest_hour_columns,
            "last_loaded_at",
            "n_late",
        )
    )
    return start_stream(
        status_df,
        output,
        feed_status(observations.sparkSession, output).append,
        every,
        mode="update",
    )


def _aggregate_daily_alerts(rows: DataFrame, keys: list[str]) -> DataFrame:
    agg_exprs = F.min("first_hour").alias("first_hour"), F.max("peak_value").alias(
        "peak_value"
    )
    return rows.groupBy(*keys).agg(*agg_exprs)
